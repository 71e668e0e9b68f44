"""Streaming jobs that consume the order status log.

Orders never expire, so per-order state is kept in a table. Each micro-batch is reduced to one
row per order and merged with the existing rows for only those orders.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.operators.key_sets import KeySet
from tallydock.operators.picking import first_per_key
from tallydock.plans.stock.ledger import build_ledger
from tallydock.sinks.outputs import get_output_table, get_state_table
from tallydock.sinks.versioned import BatchId
from tallydock.sources.inputs import InputReader
from tallydock.sources.status_log import (
    ORDER_TIMESTAMP_KEY,
    PENDING_COUNTS,
    PENDING_SUMS,
    get_latest_counts,
    pending_tallies,
    per_product,
)
from tallydock.streaming.runner import run_stream
from tallydock.workspace import materialize, resolve_output_folder

_ORDER_KEY = ["order_id"]
_HAS_PENDING = " OR ".join(f"{column} != 0" for column in PENDING_COUNTS)


def stream_latest_order_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``current_order_status``: each order's latest timestamp and the statuses logged at that time."""
    name = "current_order_status"
    out_dir = resolve_output_folder(spark, out_dir)
    # The rows are already sorted by key, so the table does not need another shuffle to sort them.
    status_table = get_output_table(spark, out_dir, name)

    def merge_statuses(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return _get_latest_statuses(
            _explode_statuses(existing_df.unionByName(incoming_df))
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId | None) -> None:
        status_table.merge(
            _get_latest_statuses(batch_df), _ORDER_KEY, merge_statuses, batch_id
        )

    status_log = _read_status_log_stream(InputReader(spark, data_dir), files_per_batch)
    run_stream(
        status_log,
        process_batch,
        name=name,
        out_dir=out_dir,
        target=status_table,
        every=every,
    )
    return status_table.read()


def stream_stock_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``stock_ledger`` as statuses are logged, releasing the units of orders that are no longer pending.

    Each batch reads the counts and assembly tasks of only its own orders, and applies their deltas to the
    per-product pending counts. Those are recomputed at startup, which picks up new assembly tasks and recovers
    from an interrupted batch.
    """
    name = "stock_ledger"
    out_dir = resolve_output_folder(spark, out_dir)
    inputs = InputReader(spark, data_dir)
    ledger = get_output_table(spark, out_dir, name)
    order_counts = get_state_table(spark, out_dir, "pending_tallies", _ORDER_KEY)
    product_counts = get_state_table(spark, out_dir, "pending_by_product")

    def merge_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_counts(
            _sum_pending_counts(
                existing_df.unionByName(incoming_df), ORDER_TIMESTAMP_KEY
            ),
            _ORDER_KEY,
        )

    def update_ledger(
        orders: DataFrame, previous_totals: DataFrame | None = None
    ) -> None:
        # Materialize the few pending orders for accurate size statistics, which can avoid shuffling the assembly tasks.
        orders = materialize(orders.where(_HAS_PENDING), "pending")
        totals = per_product(
            orders, inputs, PENDING_SUMS, scope=KeySet(orders.select(*_ORDER_KEY))
        )
        totals = (
            totals
            if previous_totals is None
            else _sum_pending_counts(
                totals.unionByName(previous_totals), ["local_vendor_code"]
            )
        )
        product_counts.overwrite(totals.where(_HAS_PENDING))
        ledger.overwrite(build_ledger(inputs, product_counts.read()))

    def process_batch(batch_df: DataFrame, batch_id: BatchId | None) -> None:
        previous_version = order_counts.version().number
        # Counts at the same timestamp are summed across batches; the batch id prevents double counting on replay.
        order_counts.merge(
            get_latest_counts(
                pending_tallies(batch_df, ORDER_TIMESTAMP_KEY), _ORDER_KEY
            ),
            _ORDER_KEY,
            merge_counts,
            batch_id,
        )
        if not previous_version:
            update_ledger(order_counts.read())
            return
        order_keys = KeySet(batch_df.select(*_ORDER_KEY))
        retractions = order_keys.rows_in(
            order_counts.read(previous_version)
        ).withColumns({column: -F.col(column) for column in PENDING_COUNTS})
        update_ledger(
            _sum_pending_counts(
                order_keys.rows_in(order_counts.read()).unionByName(retractions),
                _ORDER_KEY,
            ),
            product_counts.read(),
        )

    if order_counts.exists():
        update_ledger(order_counts.read())
    run_stream(
        _read_status_log_stream(inputs, files_per_batch),
        process_batch,
        name=name,
        out_dir=out_dir,
        target=ledger,
        every=every,
    )
    return ledger.read()


def _sum_pending_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in PENDING_COUNTS)
    )


def _read_status_log_stream(
    inputs: InputReader, files_per_batch: int | None
) -> DataFrame:
    return inputs.stream("order_status_log", files_per_batch).where(
        "created_at IS NOT NULL"
    )


def _get_latest_statuses(status_log: DataFrame) -> DataFrame:
    """Return each order's latest timestamp and the sorted distinct statuses logged at that time.

    Each input partition is reduced separately first, so a stuck order's duplicates do not skew a single task.
    The second shuffle groups each order's few remaining rows and range-partitions them by ``order_id``, which
    also sets the output file boundaries. Each partition is sorted by ``order_id``.
    """
    per_partition_df = _get_latest_statuses_by_key(
        status_log.withColumn("task", F.spark_partition_id()), [*_ORDER_KEY, "task"]
    )
    return _get_latest_statuses_by_key(
        _explode_statuses(per_partition_df).repartitionByRange(*_ORDER_KEY), _ORDER_KEY
    ).sortWithinPartitions(*_ORDER_KEY)


def _get_latest_statuses_by_key(status_log: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest timestamp and its sorted distinct statuses per ``keys``.

    The rank filter drops older rows before the shuffle. Ties are collected in a window that reuses the same sort.
    """
    newest_first = [F.desc("created_at")]
    window = Window.partitionBy(*keys).orderBy(*newest_first)
    latest_df = status_log.withColumn("recency", F.rank().over(window)).where(
        "recency = 1"
    )
    tied_statuses = F.collect_set("status").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return first_per_key(
        latest_df.select(
            *keys, "created_at", F.sort_array(tied_statuses).alias("statuses")
        ),
        keys,
        newest_first,
    )


def _explode_statuses(latest_statuses: DataFrame) -> DataFrame:
    return latest_statuses.selectExpr(
        *ORDER_TIMESTAMP_KEY, "explode_outer(statuses) AS status"
    )
