"""DataFrame helpers for preparing operator inputs and attaching their results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm.arrays import slice_by_size
from tallydock.llm.memory import release_memory
from tallydock.llm.texts import CHUNK_BYTES, byte_sizes
from tallydock.workspace import materialize, scratch_space

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# By default an Arrow batch can be up to 64 MB, and the executor holds several off-heap copies of it.
_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per id, for operators that reference or order rows by id.

    Rows with a null id are dropped. If rows with the same id differ, the one with the greatest JSON
    representation is kept. Only rows with duplicate ids are aggregated.
    """
    df = df.where(F.col(key).isNotNull())
    duplicate_ids = (
        df.groupBy(F.col(key).alias("id"))
        .count()
        .where("count > 1")
        .select(F.col("id").alias(key))
    )
    if not duplicate_ids.count():
        return df
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    row_struct = F.struct("*")
    duplicates = df.select(F.col(key).alias("id"), row_struct.alias("row")).join(
        duplicate_ids.toDF("id"), "id", "left_semi"
    )
    deduplicated = (
        duplicates.groupBy("id")
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
    return deduplicated.unionByName(df.join(duplicate_ids, key, "left_anti"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the UDFs expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    while name in {column.lower() for column in df.columns}:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = make_unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_doc_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` and add the columns ``build_fields`` derives from each result row (null if unmatched)."""
    temp_col = make_unique_column_name(docs, "found")
    result_structs = results.select(
        "doc_id", F.struct(*results.drop("doc_id").columns).alias(temp_col)
    )
    return with_struct_fields(
        docs.join(result_structs, "doc_id", "left"), build_fields(F.col(temp_col))
    ).drop(temp_col)


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti join ``docs`` with ``excluded_ids``. The ids are materialized first so that Spark knows their size."""
    excluded_ids = materialize(excluded_ids.select("doc_id"), "dropped")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    schema: str,
    *columns: Column,
    chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in chunks of whole texts. The first column must hold the text."""

    def process_batch(batch: pa.Array | tuple[pa.Array, ...]) -> pa.Array:
        arrays = batch if isinstance(batch, tuple) else (batch,)
        chunks = slice_by_size(byte_sizes(arrays[0]), chunk_bytes)
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    @F.arrow_udf(schema)
    def chunked_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(process_batch, batches)
        release_memory()

    # The UDF is deterministic. It is marked otherwise only to stop Spark from re-evaluating it for a later filter.
    return chunked_udf.asNondeterministic()(columns[0].cast("string"), *columns[1:])


@contextmanager
def interim_space(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scope that deletes shuffle files after each step and materialized tables on exit.

    Within the scope, Python workers receive small Arrow batches. Yields a variant of ``materialize`` for
    results that must outlive the scope.
    """
    materialize_result = partial(copy_context().run, materialize)
    with (
        session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
        session_setting(spark, *_BATCH_SIZE_CONF),
        scratch_space(spark),
    ):
        yield materialize_result


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the number of partitions needed to stay within ``partition_size`` and use every core."""
    return max(-(-total_size // partition_size), spark.sparkContext.defaultParallelism)
