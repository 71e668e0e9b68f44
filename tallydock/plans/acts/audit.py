"""Audit reports for issues not visible in the act tables: later corrections and invalid source lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import truncate_to_int, parse_integer
from tallydock.operators.upsert import SURROGATE_KEY, deduplicate_for_upsert
from tallydock.plans.acts.accepted import (
    FBO_DEFAULTS,
    FBO_NUMERIC_TYPES,
    extract_fbo_lines,
    extract_fbs_lines,
    cast_fbo_lines,
)
from tallydock.sinks.catalog import FBO_ACTS, FBS_ACTS
from tallydock.sources import acts
from tallydock.sources.inputs import InputReader

# Columns that identify a line within an act, taken from the FBS and FBO table keys.
_ITEM_KEY_COLUMNS = [
    name for name in (*FBS_ACTS.key, *FBO_ACTS.key) if name != "document_number"
]


def act_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that differ between an act's latest version and the rows loaded from all earlier versions.

    Changes are labelled 'added', 'recounted' or 'withdrawn'. Upserts never delete rows, so withdrawn lines remain
    in the tables as if they were accepted. A line with a null key column is labelled 'repeated': the table stores
    it once per version.
    """
    workbooks = acts.get_ranked_workbooks(
        InputReader(spark, data_dir).read("act_downloads")
    )
    earlier = _build_table_rows(workbooks.where("NOT is_latest")).withColumnRenamed(
        "quantity", "earlier_quantity"
    )
    latest = _build_table_rows(
        workbooks.where("is_latest AND NOT is_first")
    ).withColumnRenamed("quantity", "latest_quantity")
    change_type = """CASE WHEN earlier_quantity IS NULL THEN 'added'
                     WHEN latest_quantity IS NULL THEN 'withdrawn'
                     WHEN keyless > 0 THEN 'repeated'
                     WHEN earlier_quantity != latest_quantity THEN 'recounted' END"""
    totals = [
        F.sum(name).alias(name) for name in ("earlier_quantity", "latest_quantity")
    ]
    return (
        earlier.unionByName(latest, allowMissingColumns=True)
        .groupBy(*acts.ACT_KEY, *_ITEM_KEY_COLUMNS)
        .agg(*totals, F.count(SURROGATE_KEY).alias("keyless"))
        .withColumn("change", F.expr(change_type))
        .where("change IS NOT NULL")
        .drop("keyless")
    )


def act_line_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per defect for lines in each act's latest version that are dropped or loaded with defaults.

    Numeric validation matches the corresponding load: lenient for sticker (FBS) lines, strict for box (FBO) lines.
    """
    latest = acts.get_ranked_workbooks(
        InputReader(spark, data_dir).read("act_downloads")
    ).where("is_latest")
    is_fbs_line = F.col("sticker") != acts.TOTALS_LABEL
    is_fbo_line = F.col("box_barcode").isNotNull()
    fbo_parse_failures = {
        name: is_fbo_line
        & parse_integer(
            F.coalesce(name, F.lit(FBO_DEFAULTS.get(name))), data_type
        ).isNull()
        for name, data_type in FBO_NUMERIC_TYPES.items()
    }
    defect_conditions = {
        "no_sticker_or_box": parse_integer("num", "int").isNotNull()
        & F.col("sticker").isNull()
        & ~is_fbo_line,
        "no_order_number": is_fbs_line & F.col("order_number").isNull(),
        "no_vendor_code": is_fbo_line & F.col("vendor_code").isNull(),
        "bad_line_number": fbo_parse_failures["num"]
        | is_fbs_line & truncate_to_int("num").isNull(),
        "bad_quantity": fbo_parse_failures["fbo_quantity"]
        | is_fbs_line & truncate_to_int("fbs_quantity").isNull(),
        "bad_item_code": fbo_parse_failures["shk_id"],
    }
    defects = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in defect_conditions.items())
        )
    )
    return (
        acts.lines(latest)
        .withColumn("quantity", F.coalesce("fbs_quantity", "fbo_quantity"))
        .select(
            *acts.ACT_KEY,
            "workbook",
            "sheet_row",
            F.explode(defects).alias("defect"),
            "num",
            *_ITEM_KEY_COLUMNS,
            "quantity"
        )
    )


def _build_table_rows(workbooks: DataFrame) -> DataFrame:
    """Build the FBS and FBO table rows for ``workbooks``, deduplicating each act independently."""
    fbs = deduplicate_for_upsert(
        extract_fbs_lines(workbooks), [*acts.ACT_KEY, *FBS_ACTS.key], FBS_ACTS.origin
    )
    fbo = deduplicate_for_upsert(
        cast_fbo_lines(extract_fbo_lines(workbooks)),
        [*acts.ACT_KEY, *FBO_ACTS.key],
        FBO_ACTS.origin,
    )
    return fbs.unionByName(fbo, allowMissingColumns=True)
