"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored by hashing it with the record's key, and the highest score wins. Scores are scaled by the
logarithmic method of Schindelhauer and Schomaker (2005), so each shard's share is proportional to its weight.
Scores are independent across shards, so adding, removing or reweighting a shard only moves records into or
out of that shard. Everything here is a column expression; no Python runs on the executors.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.llm.frames import (
    deduplicate_by_id,
    make_unique_column_name,
    with_struct_fields,
)

# Either a count of equally weighted shards, numbered from 0, or a mapping from shard id to weight.
Shards = int | Mapping[int, float]

# Slots are numbered within about this many hash buckets (cells) in total, so no task numbers a whole shard.
_CELLS = 1 << 15


def compute_shard(key: Column, shards: Shards) -> Column:
    """Return the shard for ``key``. Keys are hashed as strings, so widening their type does not change the shard."""
    candidates = [
        F.struct(F.lit(shard).alias("shard"), F.lit(weight).alias("weight"))
        for shard, weight in _get_shard_weights(shards)
    ]

    def score_shard(candidate: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), candidate["shard"]), 12)
            + 0.5
        ) / 2**52
        return F.struct(
            (F.log(uniform) / candidate["weight"]).alias("draw"),
            candidate["shard"].alias("shard"),
        )

    return F.array_max(F.transform(F.array(*candidates), score_shard))["shard"]


def assign_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots follow a deterministic pseudo-random order. Assignment depends only on the key, so null, empty, long
    and duplicate texts get no special handling. Score ties go to the higher shard id, and empty input gives
    empty output. Rows with a null key are dropped and the rest are deduplicated by key (see
    ``deduplicate_by_id``). Other columns are preserved unless their names collide with an added column.
    """
    cell_bits = max(1, (_CELLS // len(_get_shard_weights(shards))).bit_length() - 1)
    sharded = deduplicate_by_id(df, key).select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        compute_shard(F.col(key), shards).alias("shard"),
        F.xxhash64(F.col(key).cast("string")).alias("lot"),
    )
    sharded = sharded.withColumn("cell", F.shiftright("lot", 64 - cell_bits))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col(
        "count"
    )
    # One row per cell regardless of input size: at most ``_CELLS`` rows, or two per shard if that is more.
    cell_offsets = (
        sharded.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", offset.alias("before"))
    )
    slot = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("shard", "cell").orderBy("lot", "key"))
        - 1
    )
    temp_col = make_unique_column_name(df, "place")
    numbered = sharded.join(F.broadcast(cell_offsets), ["shard", "cell"]).withColumn(
        "slot", slot
    )
    return with_struct_fields(
        numbered.select("row.*", F.struct("shard", "slot").alias(temp_col)),
        F.col(temp_col),
    ).drop(temp_col)


def write_shards(df: DataFrame, path: str, shards: Shards, key: str = "doc_id") -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    assign_shards(df, shards, key).write.partitionBy("shard").parquet(path)


def find_moved_records(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the records that resharding would move, with their ``old_shard`` and ``new_shard``."""
    shard_cols = {
        "old_shard": compute_shard(F.col(key), old_shards),
        "new_shard": compute_shard(F.col(key), new_shards),
    }
    return (
        deduplicate_by_id(df, key)
        .withColumns(shard_cols)
        .where("old_shard != new_shard")
    )


def _get_shard_weights(shards: Shards) -> list[tuple[int, float]]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and weights must be positive and finite"
        )
    return [(shard, float(weight)) for shard, weight in weights.items()]
