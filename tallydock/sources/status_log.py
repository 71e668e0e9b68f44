"""Derive order status and history from the seller's append-only status log.

One stuck order can account for a large share of the log. To handle this skew, every transformation here
either aggregates before shuffling or processes hot keys separately.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.times import seconds_between
from tallydock.operators.joins import join_lookup
from tallydock.operators.key_sets import KeySet
from tallydock.operators.ordered_groups import OrderedGroups
from tallydock.operators.picking import all_last_per_key
from tallydock.sources.inputs import InputReader

# Pending statuses (the order is still waiting for its goods), followed by terminal statuses.
NEW = "NEW"
IN_TECHNICAL_SUPPLY = "IN_TECHNICAL_SUPPLY"
PENDING_STATUSES = (NEW, IN_TECHNICAL_SUPPLY)
DELIVERED = "DELIVERED"
CANCELED = "CANCELED"

# Maps each count column to the pending status that it counts.
PENDING_COUNTS = {"new_count": NEW, "in_technical_supply_count": IN_TECHNICAL_SUPPLY}
PENDING_SUMS = dict.fromkeys(PENDING_COUNTS, F.sum)

ORDER_TIMESTAMP_KEY = ["order_id", "created_at"]

_PERIOD_EXPRS = [
    "status",
    "created_at AS valid_from",
    "next.created_at AS valid_to",
    "next.status AS next_status",
]


def get_latest_rows(status_log: DataFrame) -> DataFrame:
    """Return all rows at each order's latest timestamp, including ties and duplicates."""
    return all_last_per_key(status_log, "order_id", "created_at")


def get_current_pending_counts(status_log: DataFrame) -> DataFrame:
    """Return the ``PENDING_COUNTS`` of the latest rows for each pending order.

    Both sides of the join are aggregated to one row per key, so a stuck order cannot skew it.
    """
    is_pending = F.col("status").isin(*PENDING_STATUSES)
    latest_timestamps = status_log.groupBy("order_id").agg(
        F.max("created_at").alias("created_at"),
        F.max(F.when(is_pending, F.col("created_at"))).alias("last_pending"),
    )
    # Most orders are no longer pending, so this side of the join is small.
    pending_orders = latest_timestamps.where("created_at = last_pending")
    return pending_tallies(status_log.where(is_pending), ORDER_TIMESTAMP_KEY).join(
        pending_orders, ORDER_TIMESTAMP_KEY, "left_semi"
    )


def get_orders_by_current_status(
    status_log: DataFrame, statuses: Sequence[str]
) -> DataFrame:
    """Return distinct (order_id, status, since) for the latest rows that match ``statuses``, in one shuffle."""
    last_seen = F.array(
        *(
            F.struct(
                F.lit(status).alias("status"),
                F.max(F.when(F.col("status") == status, F.col("created_at"))).alias(
                    "since"
                ),
            )
            for status in statuses
        )
    )
    per_order_df = status_log.groupBy("order_id").agg(
        F.max("created_at").alias("last"), last_seen.alias("last_seen")
    )
    return (
        per_order_df.selectExpr("order_id", "last", "inline_outer(last_seen)")
        .where("since = last")
        .drop("last")
    )


def pending_tallies(status_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the log rows for each status in ``PENDING_COUNTS``, grouped by ``keys``."""
    return status_log.groupBy(*keys).agg(
        *(
            F.expr(f"count_if(status = '{status}') AS {name}")
            for name, status in PENDING_COUNTS.items()
        )
    )


def get_latest_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest counts per ``keys``. The input must have one row per ``keys`` and ``created_at``."""
    return counts.groupBy(*keys).agg(
        F.max("created_at").alias("created_at"),
        *(F.max_by(name, "created_at").alias(name) for name in PENDING_COUNTS),
    )


def get_order_placement_times(status_log: DataFrame) -> DataFrame:
    """Return each order's earliest log timestamp as ``placed_at``."""
    timestamped_df = status_log.where("created_at IS NOT NULL")
    return timestamped_df.groupBy("order_id").agg(
        F.min("created_at").alias("placed_at")
    )


def periods(status_log: DataFrame) -> DataFrame:
    """Return each order's history as numbered status periods, without gaps or overlaps."""
    return (
        _get_status_changes(status_log)
        .with_position("period_no")
        .rows()
        .selectExpr("order_id", "period_no", *_PERIOD_EXPRS)
    )


def moves(status_log: DataFrame) -> DataFrame:
    """Return the closed status periods, unnumbered, with their exact duration in ``seconds``."""
    closed_periods = (
        _get_status_changes(status_log)
        .rows()
        .selectExpr("order_id", *_PERIOD_EXPRS)
        .where("next_status IS NOT NULL")
    )
    return closed_periods.withColumn(
        "seconds", seconds_between(F.col("valid_from"), F.col("valid_to"))
    )


def _get_status_changes(status_log: DataFrame) -> OrderedGroups:
    """Return the log rows that change an order's status, each with the following change in ``next``.

    Timestamp ties are broken by status in descending order, which puts NEW before
    IN_TECHNICAL_SUPPLY.
    """
    events = OrderedGroups.of(
        status_log.where("status IS NOT NULL AND created_at IS NOT NULL"),
        ["order_id"],
        ["created_at"],
        then_by=[F.desc("status")],
        copies_share=["created_at", "status"],
    )
    changes = events.with_previous("status_before", F.col("status")).where(
        "NOT status <=> status_before"
    )
    return changes.with_next("next", F.struct("created_at", "status"))


def with_product(
    orders: DataFrame, inputs: InputReader, how: str = "inner"
) -> DataFrame:
    """Join orders to their assembly task (task_id, article_id) and product card (nm_id, local_vendor_code)."""
    return join_lookup(
        _with_task(orders, inputs, how),
        _read_product_cards(inputs),
        ["article_id"],
        how,
    )


def per_product(
    orders: DataFrame,
    inputs: InputReader,
    measures: Mapping[str, Callable],
    keys: Sequence[str] = (),
    how: str = "inner",
    scope: KeySet | None = None,
) -> DataFrame:
    """Aggregate order rows by ``local_vendor_code`` and ``keys``.

    ``measures`` maps each column to its aggregate function: sum, min or max. Rows are pre-aggregated per
    product card so that best sellers do not skew the join with the cards. If ``scope`` is given, only the
    assembly tasks for those order ids are read.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    per_card_df = (
        _with_task(orders, inputs, how, scope)
        .groupBy("article_id", *keys)
        .agg(*agg_exprs)
    )
    return (
        per_card_df.join(_read_product_cards(inputs), "article_id", how)
        .groupBy("local_vendor_code", *keys)
        .agg(*agg_exprs)
    )


def _with_task(
    orders: DataFrame, inputs: InputReader, how: str, scope: KeySet | None = None
) -> DataFrame:
    tasks = inputs.read("assembly_task").selectExpr("*", "task_id AS order_id")
    return orders.join(scope.rows_in(tasks) if scope else tasks, "order_id", how)


def _read_product_cards(inputs: InputReader) -> DataFrame:
    return inputs.read("article").selectExpr("*", "nm_id AS article_id")
