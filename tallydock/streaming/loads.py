"""Streaming table loads. Each produces the same table as the corresponding batch job.

Rows carry source metadata, so late, duplicate and replayed rows are safe. A pagination chain is never known to
be complete, so its state is kept in tables rather than Spark's state store, which would retain it indefinitely.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallydock.defaults import AS_OF
from tallydock.jobs.supplies import SUPPLY_PAGES, revisable_supplies
from tallydock.jobs.supply_orders import SUPPLY_CONTENTS, orders_in
from tallydock.jobs.tasks import revisable_task_statuses
from tallydock.operators.joins import semi_join, join_lookup
from tallydock.operators.key_sets import KeySet
from tallydock.plans.acts.accepted import extract_fbs_lines, get_fbs_listings
from tallydock.plans.fetching.requests import supply_fetch_worklist
from tallydock.sinks.catalog import FBS_ACTS, RESHIPMENTS, SUPPLY_ORDERS
from tallydock.sinks.outputs import reduce_output_partitions, get_state_table
from tallydock.sinks.table import Table
from tallydock.sinks.versioned import BatchId, create_empty_df
from tallydock.sources import acts
from tallydock.sources.inputs import InputReader
from tallydock.sources.supplies import parse_reshipments
from tallydock.streaming.runner import run_stream
from tallydock.workspace import materialize, resolve_output_folder


def stream_supplies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the supplies table as supply pages arrive, retracting rows from pages that are later invalidated."""
    inputs = InputReader(spark, data_dir)
    pages = inputs.stream("supply_responses", files_per_batch).where(SUPPLY_PAGES)
    supplies = revisable_supplies(inputs, resolve_output_folder(spark, out_dir))
    return _stream_into_table(supplies.table, pages, supplies.take, every)


def stream_task_status_model(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the task status table from order pages and status responses, which may arrive out of order."""
    responses = InputReader(spark, data_dir).stream("order_responses", files_per_batch)
    statuses = revisable_task_statuses(spark, resolve_output_folder(spark, out_dir))
    return _stream_into_table(statuses.table, responses, statuses.take, every)


def stream_supply_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the orders of recent supplies as their responses arrive.

    Only supplies in ``supply_fetch_worklist`` at startup are loaded. A response for any other supply is
    deferred until the first restart at which that supply is on the worklist.
    """
    inputs = InputReader(spark, data_dir)
    table = Table(spark, resolve_output_folder(spark, out_dir), SUPPLY_ORDERS)
    worklist = materialize(
        supply_fetch_worklist(spark, data_dir, out_dir=table.out_dir, as_of=as_of),
        "worklist",
    )
    return _upsert_or_defer(
        inputs.stream("supply_responses", files_per_batch).where(SUPPLY_CONTENTS),
        landed=inputs.read("supply_responses"),
        wanted=worklist,
        subjects_of=lambda responses: responses,
        rows_of=lambda responses: orders_in(semi_join(responses, worklist)),
        table=table,
        every=every,
    )


def stream_reshipments(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert into the reshipments table as responses arrive."""
    reshipments = parse_reshipments(
        InputReader(spark, data_dir).stream("supply_responses", files_per_batch)
    )
    table = Table(spark, resolve_output_folder(spark, out_dir), RESHIPMENTS)
    return _stream_into_table(
        table, reshipments, lambda batch_df, _: table.upsert(batch_df), every
    )


def stream_fbs_acts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Extract act archives as they arrive and upsert their lines into the FBS table.

    Only acts listed at startup are loaded. A download of any other act is deferred until the first restart at
    which that act is listed.
    """
    inputs = InputReader(spark, data_dir)
    listed_acts = materialize(
        get_fbs_listings(inputs.read("document_responses"), as_of)
        .select(*acts.ACT_KEY)
        .distinct(),
        "listed",
    )
    return _upsert_or_defer(
        inputs.stream("act_downloads", files_per_batch),
        landed=inputs.read("act_downloads"),
        wanted=listed_acts,
        subjects_of=acts.contents,
        rows_of=lambda downloads: extract_fbs_lines(
            acts.unpack(downloads, listed_acts)
        ),
        table=Table(spark, resolve_output_folder(spark, out_dir), FBS_ACTS),
        every=every,
    )


def _upsert_or_defer(
    stream_df: DataFrame,
    *,
    landed: DataFrame,
    wanted: DataFrame,
    subjects_of: Callable[[DataFrame], DataFrame],
    rows_of: Callable[[DataFrame], DataFrame],
    table: Table,
    every: str | None,
) -> DataFrame:
    """Upsert responses whose keys are in ``wanted``, and defer the rest by saving their ids in a state table.

    The stream never rereads a response once the checkpoint has passed it. Each run therefore starts by finding
    deferred responses that now match ``wanted`` and backfilling them from ``landed``.
    """
    deferred_table = get_state_table(
        table.spark, table.out_dir, f"{table.spec.name}_waiting"
    )
    if (
        deferred_table.exists()
        and not (
            ready_keys := KeySet(semi_join(deferred_table.read(), wanted))
        ).is_empty()
    ):
        table.upsert(
            rows_of(
                KeySet(
                    ready_keys.rows_in(deferred_table.read()).select("response_id")
                ).rows_in(landed)
            )
        )
        deferred_table.replace(
            ready_keys, create_empty_df(table.spark, deferred_table.read().schema)
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId | None) -> None:
        response_keys = (
            subjects_of(batch_df).select("response_id", *wanted.columns).dropna()
        )
        deferred_table.append(
            reduce_output_partitions(
                join_lookup(response_keys, wanted, wanted.columns, "left_anti")
            ),
            batch_id,
        )
        table.upsert(rows_of(batch_df))

    return _stream_into_table(table, stream_df, process_batch, every)


def _stream_into_table(
    table: Table,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId | None], object],
    every: str | None,
) -> DataFrame:
    run_stream(
        stream_df,
        process_batch,
        name=table.spec.name,
        out_dir=table.out_dir,
        target=table.storage,
        every=every,
    )
    return table.read()
