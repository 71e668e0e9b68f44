"""Data quality metrics for ingested API responses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.joins import join_lookup
from tallydock.operators.ordered_groups import OrderedGroups
from tallydock.sinks.outputs import overwrite_output
from tallydock.sources.inputs import InputReader
from tallydock.sources.orders import ORDER_FIELDS, trace_order_pagination
from tallydock.sources.responses import (
    COUNT_ONLY_ARRAY_TYPE,
    with_parsed_page,
    with_parsed_pages,
)
from tallydock.sources.supplies import (
    SUPPLY_FIELDS,
    SUPPLY_FATAL_HTTP_STATUSES,
    trace_supply_pagination,
)
from tallydock.workspace import materialize, resolve_output_folder

_API_LOGS = ("order_responses", "supply_responses", "document_responses")

# JSON path to the record array in each endpoint's response body.
_LIST_JSON_PATHS = {
    "orders": "orders",
    "statuses": "orders",
    "supplies": "supplies",
    "supply_orders": "orders",
    "reshipments": "orders",
    "list": "data.documents",
    "categories": "data.categories",
}

_OUTCOME_EXPR = f"""
    CASE WHEN pages IS NOT NULL THEN 'ok'
         WHEN http_status = 200 THEN 'unreadable'
         WHEN http_status = 0 THEN 'network'
         WHEN http_status = 429 THEN 'rate_limited'
         WHEN http_status IN (400, 401) THEN 'fatal'
         WHEN http_status IN {SUPPLY_FATAL_HTTP_STATUSES} AND endpoint IN ('supplies', 'supply_orders') THEN 'fatal'
         WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
         WHEN http_status >= 500 THEN 'server_error'
         ELSE 'other' END
"""


def fetch_outcome_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count responses and records per account, endpoint and outcome, and write the result to ``fetch_quality``."""
    inputs = InputReader(spark, data_dir)
    responses = _union_response_tables(inputs, [*_API_LOGS, "act_downloads"]).fillna(
        "download", ["endpoint"]
    )
    schema = (
        "orders {0}, supplies {0}, data struct<documents {0}, categories {0}>".format(
            COUNT_ONLY_ARRAY_TYPE
        )
    )
    size_cases = " ".join(
        f"WHEN '{endpoint}' THEN array_size(page.{path})"
        for endpoint, path in _LIST_JSON_PATHS.items()
    )
    record_count_expr = f"aggregate(pages, 0L, (total, page) -> total + coalesce(CASE endpoint {size_cases} END, 0))"
    counts = (
        with_parsed_pages(responses, schema)
        .selectExpr(
            "source",
            "response_id",
            "account",
            "endpoint",
            "fetched_at",
            f"{_OUTCOME_EXPR} AS outcome",
            f"coalesce({record_count_expr}, 0) AS records",
        )
        .distinct()
        .groupBy("account", "endpoint", "outcome")
        .agg(
            F.count("*").alias("responses"),
            F.sum("records").alias("records"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return overwrite_output(
        counts, resolve_output_folder(spark, out_dir), "fetch_quality"
    )


def pagination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how pagination ended for each order or supply fetch, with its response and entry counts."""
    inputs = InputReader(spark, data_dir)

    def summarize_pagination(traced_responses: DataFrame, endpoint: str) -> DataFrame:
        entry_count_expr = (
            f"array_size(array_compact(page.{_LIST_JSON_PATHS[endpoint]}.id))"
        )
        return traced_responses.groupBy("endpoint", "run_id", "account", "ending").agg(
            F.expr("count_if(used) AS responses_used"),
            F.expr("count_if(NOT used) AS responses_ignored"),
            F.expr(
                f"coalesce(sum(if(kept, {entry_count_expr}, 0)), 0) AS entries_kept"
            ),
        )

    order_audit = summarize_pagination(
        trace_order_pagination(
            inputs.read("order_responses"), ORDER_FIELDS.only(["id"])
        ),
        "orders",
    )
    return order_audit.unionByName(
        summarize_pagination(
            trace_supply_pagination(
                inputs.read("supply_responses"), SUPPLY_FIELDS.only(["id"])
            ),
            "supplies",
        )
    )


def fetch_failure_streaks(
    spark: SparkSession, data_dir: str, *, shortest: int = 3
) -> DataFrame:
    """Find streaks of at least ``shortest`` consecutive failures per account and endpoint, with recovery times."""
    keys = ["source", "account", "endpoint"]
    responses = _union_response_tables(InputReader(spark, data_dir), _API_LOGS).select(
        *keys, "response_id", "http_status", "fetched_at"
    )
    ordered_responses = OrderedGroups.of(
        responses, keys, ["response_id"], copies_share=["response_id"]
    )
    success_flag = F.expr("int(http_status = 200)")
    # Group by the number of preceding successes, which is the same for a streak and the success that ends it.
    return (
        ordered_responses.with_running_sum("successes", success_flag)
        .rows()
        .groupBy(*keys, (F.col("successes") - success_flag).alias("streak"))
        .agg(
            F.expr("min(response_id) AS first_response_id"),
            F.expr("count_if(http_status != 200) AS failures"),
            F.expr("count_if(http_status = 429) AS rate_limited"),
            F.expr("min_by(fetched_at, response_id) AS started_at"),
            F.expr("max(if(http_status = 200, fetched_at, NULL)) AS recovered_at"),
        )
        .where(F.col("failures") >= max(shortest, 1))
        .select(
            "source",
            "first_response_id",
            *keys[1:],
            "failures",
            "rate_limited",
            "started_at",
            "recovered_at",
        )
    )


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each observed field's present, null and absent counts, and when it was first and last seen.

    Declared schemas ignore new fields and read removed ones as null; this report exposes both changes.
    """
    responses = _union_response_tables(
        InputReader(spark, data_dir), ["order_responses", "supply_responses"]
    ).where(
        """http_status = 200 AND (source = 'order_responses' AND endpoint IN ('orders', 'statuses')
                               OR source = 'supply_responses' AND endpoint IN ('supplies', 'supply_orders'))"""
    )
    entries_type = "array<map<string,string>>"
    # Reduce each entry to its shape (field names and null fields) before any shuffle. There are few
    # distinct shapes, so aggregate them before exploding into one row per field.
    shapes_expr = """transform(
        array_compact(if(endpoint = 'supplies', page.supplies, page.orders)),
        entry -> struct(map_keys(entry) AS fields,
                        map_keys(map_filter(entry, (name, value) -> value IS NULL)) AS nulls))"""
    shape_counts = materialize(
        with_parsed_page(responses, f"orders {entries_type}, supplies {entries_type}")
        .selectExpr("response_id", "endpoint", "fetched_at", f"{shapes_expr} AS shapes")
        .dropDuplicates(["response_id", "endpoint"])
        .selectExpr("endpoint", "fetched_at", "explode(shapes) AS shape")
        .groupBy("endpoint", "shape")
        .agg(
            F.count("*").alias("entries"),
            F.min("fetched_at").alias("since"),
            F.max("fetched_at").alias("until"),
        ),
        "shapes",
    )
    field_stats = (
        shape_counts.selectExpr("*", "explode(array_distinct(shape.fields)) AS field")
        .groupBy("endpoint", "field")
        .agg(
            F.sum("entries").alias("present"),
            F.expr(
                "sum(if(array_contains(shape.nulls, field), entries, 0)) AS null_values"
            ),
            F.min("since").alias("first_seen"),
            F.max("until").alias("last_seen"),
        )
    )
    endpoint_totals = shape_counts.groupBy("endpoint").agg(
        F.sum("entries").alias("entries")
    )
    return join_lookup(field_stats, endpoint_totals, ["endpoint"], "inner").selectExpr(
        "endpoint",
        "field",
        "present",
        "null_values",
        "entries - present AS absent",
        "first_seen",
        "last_seen",
    )


def _union_response_tables(
    inputs: InputReader, table_names: Sequence[str]
) -> DataFrame:
    """Union the given response tables, recording each row's table name in ``source``."""
    tables = (
        inputs.read(name).withColumn("source", F.lit(name)) for name in table_names
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
