"""Select the top-ranked rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.operators.hot_keys import find_hot_keys, get_task_capacity
from tallydock.operators.joins import join_lookup

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order: Columns, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based row number in ``rank_col``.

    Spark rewrites the filter as a limit that each map task applies before the shuffle, so a hot key
    shuffles at most ``limit`` rows per task. Null keys are treated as equal.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row per key by ``order``."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the last row per key by ``order``; nulls sort lowest."""
    return first_per_key(df, keys, [F.desc(column) for column in order])


def all_last_per_key(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return all rows with the latest non-null ``time_col`` per ``key``, including ties and duplicates.

    A hot key can have too many ties for one task. To avoid shuffling those rows, they are filtered with
    a broadcast semi join against the hot keys' latest timestamps (at most ``MAX_HOT_KEYS`` rows).
    """
    timestamped = df.where(F.col(time_col).isNotNull())
    hot_keys = [
        row[key]
        for row in find_hot_keys(timestamped, [key], get_task_capacity(df.sparkSession))
    ]
    is_hot = F.col(key).isin(hot_keys).eqNullSafe(True) | (
        F.col(key).isNull() & (None in hot_keys)
    )

    recency_rank = F.rank().over(Window.partitionBy(key).orderBy(F.desc(time_col)))
    non_hot_latest = (
        timestamped.where(~is_hot)
        .withColumn("_recency", recency_rank)
        .where("_recency = 1")
        .drop("_recency")
    )
    if not hot_keys:
        return non_hot_latest
    max_times = (
        timestamped.where(is_hot).groupBy(key).agg(F.max(time_col).alias(time_col))
    )
    hot_latest = join_lookup(
        timestamped.where(is_hot),
        F.broadcast(max_times),
        [key, time_col],
        "left_semi",
        nulls_match=True,
    )
    return non_hot_latest.unionByName(hot_latest)
