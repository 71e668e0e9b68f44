"""Orders awaiting fulfillment. An order's current status is its most recently logged one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.defaults import AS_OF
from tallydock.functions.times import get_lookback_range, start_of_day, seconds_between
from tallydock.sources import orders, status_log
from tallydock.sources.inputs import InputReader
from tallydock.sources.status_log import PENDING_STATUSES, PENDING_SUMS, per_product

_AGE_BUCKETS = {
    "under_1d": "hours < 24",
    "from_1d_to_5d": "hours >= 24 AND hours < 120",
    "from_5d": "hours >= 120",
}


def latest_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows with the latest timestamp for each order, keeping all ties."""
    return status_log.get_latest_rows(
        InputReader(spark, data_dir).read("order_status_log")
    )


def pending_by_product(inputs: InputReader) -> DataFrame:
    """Count the latest log rows per product code and pending status, excluding orders without a task or product card."""
    return per_product(
        status_log.get_current_pending_counts(inputs.read("order_status_log")),
        inputs,
        PENDING_SUMS,
    )


def pending_orders_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that are new or in a technical supply per product code, sorted by ``new_count`` descending."""
    counts = pending_by_product(InputReader(spark, data_dir)).selectExpr(
        "local_vendor_code",
        "new_count + in_technical_supply_count AS total_orders",
        "in_technical_supply_count",
        "new_count",
    )
    return counts.orderBy(F.desc("new_count"), "local_vendor_code")


def pending_order_ageing(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Count pending orders per product and status, bucketed by their age at the start of ``as_of``."""
    inputs = InputReader(spark, data_dir)
    bucketed_orders = (
        status_log.get_orders_by_current_status(
            inputs.read("order_status_log"), PENDING_STATUSES
        )
        .withColumn(
            "hours", seconds_between(F.col("since"), start_of_day(as_of)) / 3600
        )
        .selectExpr(
            "*",
            "since AS oldest_since",
            *(
                f"int({condition}) AS {bucket}"
                for bucket, condition in _AGE_BUCKETS.items()
            ),
        )
    )
    aggregations = dict.fromkeys(_AGE_BUCKETS, F.sum) | {"oldest_since": F.min}
    return per_product(bucketed_orders, inputs, aggregations, ["status"], "left")


def daily_pending_backlog(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF, days: int = 29
) -> DataFrame:
    """Compute end-of-day pending counts per product for each of the ``days`` days before ``as_of``.

    The log is scanned once. Each order is reduced to its end-of-day state on the days it changed, with
    events before the window assigned to the first day, so an order has at most one row per day.
    """
    inputs = InputReader(spark, data_dir)
    first_day, last_day = get_lookback_range(as_of, days)
    events = inputs.read("order_status_log").where(
        F.col("created_at") < start_of_day(as_of)
    )
    counts_by_timestamp = status_log.pending_tallies(
        events, ["order_id", "created_at"]
    ).withColumn(
        "from_day", F.greatest(F.col("created_at").cast("date"), F.lit(first_day))
    )
    next_change_day = F.lead("from_day").over(
        Window.partitionBy("order_id").orderBy("from_day")
    )
    pending_periods = (
        status_log.get_latest_counts(counts_by_timestamp, ["order_id", "from_day"])
        .withColumn(
            "to_day", F.coalesce(F.date_sub(next_change_day, 1), F.lit(last_day))
        )
        .where("new_count + in_technical_supply_count > 0")
    )
    return (
        per_product(pending_periods, inputs, PENDING_SUMS, ["from_day", "to_day"])
        .withColumn("day", F.expr("explode(sequence(from_day, to_day))"))
        .groupBy("day", "local_vendor_code")
        .agg(*(F.sum(name).alias(name) for name in PENDING_SUMS))
    )


def stale_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that the marketplace has closed but that still reserve stock according to the seller's log."""
    inputs = InputReader(spark, data_dir)
    closed_orders = orders.get_current_statuses(inputs.read("order_responses")).where(
        (F.col("supplier_status") == orders.CANCELED_BY_SELLER)
        | F.col("wb_status").isin(*orders.CLOSED_STATUSES)
    )
    return (
        status_log.get_orders_by_current_status(
            inputs.read("order_status_log"), PENDING_STATUSES
        )
        .join(closed_orders.withColumnRenamed("id", "order_id"), "order_id")
        .selectExpr(
            "account",
            "order_id",
            "status",
            "since AS pending_since",
            "supplier_status",
            "wb_status",
        )
    )
