"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallydock.sinks.outputs import get_state_path
from tallydock.sinks.versioned import BatchId, VersionedTable, create_empty_df
from tallydock.workspace import scratch_space


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId | None], object],
    *,
    name: str,
    out_dir: str,
    target: VersionedTable,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch until all available files are read, or indefinitely with ``every``.

    After a restart, Spark may replay the last batch with the same id. ``process_batch`` must either be
    idempotent or pass the id to the table that it writes. If no data has arrived yet, it is called with one
    empty batch so that ``target`` is created.
    """

    def run_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id is stored in the checkpoint, so batch ids cannot collide with those from a lost checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_space(batch_df.sparkSession):
            process_batch(batch_df, BatchId(f"{name}/{query_id}", batch_number))

    query = (
        stream_df.writeStream.foreachBatch(run_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", get_state_path(out_dir, f"{name}_progress"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        process_batch(create_empty_df(stream_df.sparkSession, stream_df.schema), None)
