"""Approximate metrics for very large status logs, computed cheaply from fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.sources import status_log
from tallydock.sources.inputs import InputReader

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def approx_daily_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct orders per status for each day and its trailing seven-day window.

    The log is scanned once; weekly counts come from the union of the daily HyperLogLog sketches.
    """
    events = (
        InputReader(spark, data_dir)
        .read("order_status_log")
        .where("status IS NOT NULL AND created_at IS NOT NULL")
    )
    daily_sketches = events.groupBy(
        F.expr("cast(created_at AS date) AS logged_on"), "status"
    ).agg(
        F.count("*").alias("logged"),
        F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("sketch"),
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(F.expr("logged_on + days_later AS day"), "status")
        .agg(
            F.expr("max(logged) FILTER (WHERE days_later = 0) AS log_rows"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE days_later = 0) AS day_orders"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_orders"),
        )
        .where("log_rows IS NOT NULL")
    )


def approx_status_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time spent in each status, by the date the status was entered."""
    return (
        status_log.moves(InputReader(spark, data_dir).read("order_status_log"))
        .groupBy(F.expr("cast(valid_from AS date) AS day"), "status")
        .agg(
            F.count("*").alias("periods"),
            F.percentile_approx(
                F.col("seconds").cast("double"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
            ).alias("waits"),
        )
        .selectExpr(
            "day",
            "status",
            "periods",
            "waits[0] AS p50_seconds",
            "waits[1] AS p90_seconds",
            "waits[2] AS p99_seconds",
        )
    )


def approx_heavy_hitter_orders(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find stuck orders that account for at least ``share`` of the log's rows.

    A frequent-items sketch finds at most 2 / ``share`` candidates without shuffling the log and
    has no false negatives. Only those candidates are then counted.
    """
    events = InputReader(spark, data_dir).read("order_status_log")
    (candidate_ids,) = events.freqItems(["order_id"], share / 2).first()
    counts = (
        events.where(F.col("order_id").isin(candidate_ids))
        .groupBy("order_id")
        .agg(F.count("*").alias("estimated_rows"))
    )
    return counts.where(F.col("estimated_rows") / max(events.count(), 1) >= share)
