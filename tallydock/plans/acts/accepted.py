"""Extract the goods confirmed by acceptance acts as typed line items.

The marketplace sometimes files an act under the wrong category, so FBS lines are identified by
their sticker and FBO lines by their box barcode.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import truncate_to_int_or_zero, parse_integer
from tallydock.functions.text import (
    FBS_DOCUMENT_NUMBER_PATTERN,
    document_number,
    extract_product_code,
)
from tallydock.functions.times import get_lookback_range
from tallydock.operators.upsert import deduplicate_for_upsert
from tallydock.sinks.catalog import FBO_ACTS, FBS_ACTS
from tallydock.sinks.table import get_table_if_exists
from tallydock.sources import acts
from tallydock.sources.documents import (
    FBO_ACT,
    FBS_ACT,
    filter_created_between,
    parse_documents,
)
from tallydock.sources.inputs import InputReader

# FBS acts arrive late and get corrected, so every load looks back this many days.
BACKFILL_DAYS = 29

# Default values for empty act cells. The FBO schema has changed over time: the quantity column was
# removed and the item code column was added.
MISSING_KEY = "None"
NO_MARKING_CODE = "Нет КИЗов"
FBO_DEFAULTS = {"kiz": NO_MARKING_CODE, "fbo_quantity": "1", "shk_id": "0"}

FBO_NUMERIC_TYPES = {"num": "int", "fbo_quantity": "int", "shk_id": "bigint"}

_LISTED_NEXT_DAY = "cast(created_at AS date) = cast(fetched_at AS date) - 1"


def get_fbs_listings(
    document_responses: DataFrame, as_of: date, days: int = BACKFILL_DAYS
) -> DataFrame:
    """Return (account, document, day) for each listing of an FBS act created in the ``days`` before ``as_of``."""
    listings = filter_created_between(
        parse_documents(document_responses), [FBS_ACT], *get_lookback_range(as_of, days)
    )
    return listings.select(*acts.ACT_KEY, "day")


def extract_fbs_lines(unpacked: DataFrame) -> DataFrame:
    """Extract candidate rows for the FBS table: the sticker lines from every version of the unpacked acts."""
    workbooks = acts.extract_workbooks(unpacked).withColumn(
        "document_number", document_number("document", FBS_DOCUMENT_NUMBER_PATTERN)
    )
    return (
        acts.lines(workbooks)
        .where(F.col("sticker") != acts.TOTALS_LABEL)
        .fillna(MISSING_KEY, ["order_number", "document_number"])
        .withColumns(
            {
                "num": truncate_to_int_or_zero("num"),
                "quantity": truncate_to_int_or_zero("fbs_quantity"),
            }
        )
        .select(*FBS_ACTS.types)
    )


def get_accepted_fbs_lines(
    inputs: InputReader, as_of: date, out_dir: str | None
) -> DataFrame:
    """Read the FBS table from ``out_dir`` if it exists; otherwise compute the result of an initial load."""
    if table := get_table_if_exists(inputs.spark, out_dir, FBS_ACTS):
        return table.read()
    return build_fbs_table(
        inputs, get_fbs_listings(inputs.read("document_responses"), as_of)
    )


def build_fbs_table(inputs: InputReader, listings: DataFrame) -> DataFrame:
    """Build the rows that loading the listed acts into an empty FBS table would produce."""
    return deduplicate_for_upsert(
        extract_fbs_lines(acts.unpack(inputs.read("act_downloads"), listings)),
        FBS_ACTS.key,
        FBS_ACTS.origin,
    )


def get_fbo_listings(document_responses: DataFrame) -> DataFrame:
    """Return (account, document) for each FBO act listing fetched the day after the act was created."""
    return (
        parse_documents(document_responses)
        .where(f"category = '{FBO_ACT}' AND {_LISTED_NEXT_DAY}")
        .select(*acts.ACT_KEY)
    )


def find_missed_fbo_acts(document_responses: DataFrame) -> DataFrame:
    """Return (account, document, created_on) for each listed FBO act that ``get_fbo_listings`` omits."""
    listings = (
        parse_documents(document_responses)
        .where(f"category = '{FBO_ACT}'")
        .groupBy(*acts.ACT_KEY)
    )
    next_day_count = F.count_if(F.expr(_LISTED_NEXT_DAY)).alias("taken")
    return (
        listings.agg(F.expr("date(min(created_at)) AS created_on"), next_day_count)
        .where("taken = 0")
        .drop("taken")
    )


def extract_fbo_lines(unpacked: DataFrame) -> DataFrame:
    """Extract the lines with a box barcode from every version of the unpacked acts.

    Numeric columns remain strings; ``is_valid`` indicates whether ``cast_fbo_lines`` can cast them.
    """
    parsed_numbers = F.array(
        *(
            parse_integer(name, data_type)
            for name, data_type in FBO_NUMERIC_TYPES.items()
        )
    )
    lines = (
        acts.lines(acts.extract_workbooks(unpacked))
        .where("box_barcode IS NOT NULL")
        .fillna(FBO_DEFAULTS)
    )
    return lines.drop("order_number", "sticker", "fbs_quantity").withColumn(
        "is_valid", F.forall(parsed_numbers, F.isnotnull)
    )


def cast_fbo_lines(lines: DataFrame) -> DataFrame:
    """Cast the numeric columns of valid ``extract_fbo_lines`` rows to produce candidate rows for the FBO table."""
    typed = lines.where("is_valid").withColumns(
        {
            name: parse_integer(name, data_type)
            for name, data_type in FBO_NUMERIC_TYPES.items()
        }
    )
    return typed.withColumnRenamed("fbo_quantity", "quantity").select(*FBO_ACTS.types)


def fbo_receipts_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the goods accepted by marketplace warehouses by day, account and product."""
    inputs = InputReader(spark, data_dir)
    unpacked = acts.unpack(
        inputs.read("act_downloads"),
        get_fbo_listings(inputs.read("document_responses")),
    )
    return (
        deduplicate_for_upsert(
            cast_fbo_lines(extract_fbo_lines(unpacked)), FBO_ACTS.key, FBO_ACTS.origin
        )
        .groupBy(
            "date",
            "account",
            extract_product_code("vendor_code").alias("local_vendor_code"),
        )
        .agg(
            F.sum("quantity").alias("quantity"),
            F.count_distinct("box_barcode").alias("boxes"),
            F.count_distinct("document").alias("documents"),
            F.count_if(F.col("kiz") != NO_MARKING_CODE).alias("marked_lines"),
        )
    )
