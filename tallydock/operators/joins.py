"""Join large DataFrames to lookup tables that have one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup``; the join keys appear once in the result.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join with an aggregate on the
    same keys meets neither condition, so the hot key would end up in one task. Null-safe equality
    uses different partitioning expressions, which restores both. No join hint is set: Spark broadcasts
    ``lookup`` only if its size is under the session's broadcast threshold.
    """
    if not nulls_match:
        lookup = lookup.where(" AND ".join(f"`{key}` IS NOT NULL" for key in on))
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys``, joining on all columns of ``keys``."""
    return join_lookup(df, keys.distinct(), keys.columns, "left_semi")
