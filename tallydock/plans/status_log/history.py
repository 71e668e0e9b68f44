"""Order status history and transition metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators.absorption import compute_absorption_probabilities
from tallydock.sources import status_log
from tallydock.sources.inputs import InputReader


def order_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the status log into validity periods, each with a start time, end time and next status."""
    return status_log.periods(InputReader(spark, data_dir).read("order_status_log"))


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, distinct order count, and mean and maximum wait for each status transition."""
    return (
        status_log.moves(InputReader(spark, data_dir).read("order_status_log"))
        .groupBy("status", "next_status")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("order_id").alias("order_count"),
            F.expr("double(sum(seconds)) / count(*) AS mean_seconds"),
            F.expr("double(max(seconds)) AS max_seconds"),
        )
    )


def status_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an order is delivered before it is canceled, per product and status.

    This is the fraction of the stock reserved in that status that is expected to leave inventory.
    Each product's observed transitions are modeled as a Markov chain.
    """
    inputs = InputReader(spark, data_dir)
    transition_keys = ["status", "next_status"]
    order_transitions = (
        status_log.moves(inputs.read("order_status_log"))
        .groupBy("order_id", *transition_keys)
        .count()
    )
    product_transitions = status_log.per_product(
        order_transitions, inputs, {"count": F.sum}, transition_keys
    ).where("local_vendor_code IS NOT NULL")
    probabilities = compute_absorption_probabilities(
        product_transitions, status_log.DELIVERED, status_log.CANCELED
    )
    return probabilities.toDF(
        "local_vendor_code", "status", "moves_out", "delivery_chance"
    )
