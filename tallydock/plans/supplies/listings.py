"""Marketplace supply listings and their comparison with the stored supplies table."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.times import seconds_between
from tallydock.operators.joins import join_lookup
from tallydock.operators.picking import last_per_key
from tallydock.operators.quantiles import compute_exact_quantiles
from tallydock.sources.inputs import InputReader
from tallydock.sources.responses import ARRIVAL_ORDER
from tallydock.sources.supplies import (
    SUPPLY_FIELDS,
    get_current_supplies,
    parse_supplies,
)
from tallydock.workspace import materialize

_WAIT_QUANTILES = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}


def supply_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per supply in the ingested pages.

    Pagination ends at the last page or the tenth consecutive failure. A fatal HTTP status discards
    all of the account's pages for that run.
    """
    supplies = parse_supplies(InputReader(spark, data_dir).read("supply_responses"))
    return supplies.select(*ARRIVAL_ORDER, "run_id", *SUPPLY_FIELDS.columns, "account")


def supplies_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by classifying each supply as insert, update (with changed columns), unchanged or unlisted."""
    inputs = InputReader(spark, data_dir)
    compare_columns = sorted({*SUPPLY_FIELDS.columns, "account"} - {"id"})
    struct_expr = f"struct({', '.join(compare_columns)})"
    latest_supplies = last_per_key(
        parse_supplies(inputs.read("supply_responses")), ["id"], ARRIVAL_ORDER
    )
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_columns
    )
    return (
        inputs.read("supplies_data")
        .selectExpr("id", f"{struct_expr} AS old")
        .join(latest_supplies.selectExpr("id", f"{struct_expr} AS new"), "id", "full")
        .withColumn(
            "changed_columns",
            F.expr(f"if(old IS NULL OR new IS NULL, '', concat_ws(',', {diff_exprs}))"),
        )
        .selectExpr(
            "id",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'unlisted'
                    WHEN changed_columns != '' THEN 'update'
                    ELSE 'unchanged' END AS change""",
            "changed_columns",
        )
    )


def supply_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open and rejected supply counts and exact close-to-scan time quantiles per destination office."""
    inputs = InputReader(spark, data_dir)
    office_key = ["destination_office_id"]
    supplies = get_current_supplies(
        inputs.read("supply_responses"),
        inputs.read("supplies_data"),
        [*office_key, "closed_at", "scan_dt", "reject_dt"],
    )
    closed_at = F.col("closed_at")
    scanned_at = F.col("scan_dt")
    wait_seconds = F.when(
        scanned_at >= closed_at, seconds_between(closed_at, scanned_at).cast("bigint")
    ).alias("wait")
    histogram = materialize(
        supplies.groupBy(*office_key, wait_seconds).agg(
            F.count("*").alias("supplies"),
            F.expr("count_if(closed_at IS NULL) AS still_open"),
            F.count("reject_dt").alias("rejected"),
        ),
        "waits",
    )
    counts = histogram.groupBy(*office_key).agg(
        *(F.sum(name).alias(name) for name in ("supplies", "still_open", "rejected")),
        F.expr("sum(if(wait IS NULL, 0, supplies)) AS timed"),
    )
    quantiles = compute_exact_quantiles(
        histogram.where("wait IS NOT NULL"),
        office_key,
        "wait",
        "supplies",
        _WAIT_QUANTILES,
    )
    return join_lookup(counts, quantiles, office_key, nulls_match=True)
