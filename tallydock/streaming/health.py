"""Monitor fetcher health as responses arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.times import hour_start
from tallydock.sinks.outputs import get_output_table
from tallydock.sinks.versioned import BatchId
from tallydock.sources.inputs import InputReader
from tallydock.streaming.runner import run_stream
from tallydock.workspace import materialize, resolve_output_folder

_GROUP_KEY = ["hour_start", "account", "endpoint"]

# Maps each count column to the condition that a response must meet to be counted.
_COUNT_CONDITIONS = {
    "responses": "true",
    "failed": "http_status != 200",
    "rate_limited": "http_status = 429",
}


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``fetch_health``: order response, failure and rate limit counts per hour, account and endpoint.

    Each response is counted once in its fetch hour however late it arrives, so there is no watermark. The
    state holds one small row per response, partitioned across the cluster by key.
    """
    name = "fetch_health"
    out_dir = resolve_output_folder(spark, out_dir)
    health_table = get_output_table(spark, out_dir, name)

    def merge_counts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*_GROUP_KEY)
            .agg(*(F.sum(column).alias(column) for column in _COUNT_CONDITIONS))
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId | None) -> None:
        counts = batch_df.groupBy(*_GROUP_KEY).agg(
            *(
                F.count_if(F.expr(condition)).alias(column)
                for column, condition in _COUNT_CONDITIONS.items()
            )
        )
        # Materialize even if this batch is already committed: Spark must execute it to rebuild the streaming state.
        health_table.merge(
            materialize(counts, "hourly-counts"), _GROUP_KEY, merge_counts, batch_id
        )

    responses = _deduplicate_responses(
        InputReader(spark, data_dir).stream("order_responses", files_per_batch)
    )
    run_stream(
        responses,
        process_batch,
        name=name,
        out_dir=out_dir,
        target=health_table,
        every=every,
        output_mode="update",
    )
    return health_table.read()


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Emit each response once, in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a response to one task, while an aggregation
    combines them before the shuffle. The batch timestamp is checkpointed, so it is the same on replay.
    """
    return (
        responses.withColumns(
            {
                "hour_start": hour_start(F.col("fetched_at")),
                "batch_time": F.current_timestamp(),
            }
        )
        .groupBy("response_id", *_GROUP_KEY, "http_status")
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
    )
