"""Order metrics by product. Orders are deduplicated to their latest record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.components import group_connected_members
from tallydock.operators.picking import top_per_key
from tallydock.sources.inputs import InputReader
from tallydock.sources.orders import (
    CANCELED,
    SOLD,
    TASK_KEY,
    clean_tasks,
    get_current_statuses,
    get_latest_tasks,
    parse_orders,
)


def daily_orders_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales, cancellations and sold value by date (Moscow time), account and product."""
    responses = InputReader(spark, data_dir).read("order_responses")
    orders = get_latest_tasks(responses, ["article", "created_at", "converted_price"])
    is_sold = F.col("wb_status") == SOLD
    return (
        orders.join(get_current_statuses(responses), TASK_KEY, "left")
        .groupBy("date", "account", "local_vendor_code")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_sold).alias("sold"),
            F.count_if(F.col("wb_status").isin(*CANCELED)).alias("canceled"),
            _total(F.when(is_sold, F.col("converted_price"))).alias("sold_value"),
        )
    )


def top_products_by_account(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return each account's top ``places`` products by total order value."""
    orders = get_latest_tasks(
        InputReader(spark, data_dir).read("order_responses"),
        ["article", "converted_price"],
    )
    product_totals = (
        orders.where("local_vendor_code IS NOT NULL")
        .groupBy("account", "local_vendor_code")
        .agg(
            F.count("*").alias("order_count"),
            _total(F.col("converted_price")).alias("ordered_value"),
        )
    )
    top_products = top_per_key(
        product_totals,
        ["account"],
        [F.desc("ordered_value"), "local_vendor_code"],
        places,
        "place",
    )
    return top_products.select(
        "account", "place", "local_vendor_code", "order_count", "ordered_value"
    )


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product codes into connected components, linked by shared product cards in the catalogue or orders.

    A card's code can change over time, so these families let stock under old and new codes be reported together.
    """
    inputs = InputReader(spark, data_dir)
    orders = clean_tasks(
        parse_orders(inputs.read("order_responses"), ["nm_id", "article"])
    )
    card_codes = inputs.read("article").unionByName(
        orders.select("nm_id", "local_vendor_code")
    )
    families = group_connected_members(
        card_codes.where("local_vendor_code != ''"), "local_vendor_code", "nm_id"
    )
    return families.toDF(
        "local_vendor_code", "family_code", "family_codes", "family_cards"
    )


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,3)")
