"""Storage-independent upsert semantics.

Conflicts follow unique constraint rules: rows conflict when their keys are equal, and a row with a
null key column never conflicts. Rows may also have an *origin*: lineage columns that identify their
source and increase over time. The row with the highest origin takes precedence, and rows with a null
key column are deduplicated by origin when replayed. With an origin, upserts are idempotent and
independent of batch order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import join_lookup
from tallydock.operators.picking import last_per_key

# The row's origin if any key column is null, otherwise null. The key and surrogate key together identify a row.
SURROGATE_KEY = "key_stand_in"


def with_surrogate_key(
    df: DataFrame, key: Sequence[str], origin: Sequence[str]
) -> DataFrame:
    """Add ``SURROGATE_KEY`` to distinguish rows that have a null key column."""
    return df.withColumn(
        SURROGATE_KEY, F.when(F.expr(build_null_key_condition(key)), F.struct(*origin))
    )


def deduplicate_for_upsert(
    df: DataFrame,
    key: Sequence[str],
    origin: Sequence[str],
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``df`` as if upserting it into an empty table."""
    if origin:
        return last_per_key(
            with_surrogate_key(df, key, origin),
            [*key, SURROGATE_KEY],
            [*origin, *then_by],
        )
    deduplicated = last_per_key(
        df.where(f"NOT ({build_null_key_condition(key)})"), key, then_by or key
    )
    return deduplicated.unionByName(df.where(build_null_key_condition(key)))


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    origin: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. Incoming rows win ties; ``keep`` columns retain their stored values."""
    if keep:
        incoming = join_lookup(incoming.drop(*keep), stored.select(*key, *keep), key)
    combined = stored.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True))
    )
    return deduplicate_for_upsert(combined, key, origin, then_by=["_incoming"]).drop(
        "_incoming"
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return duplicate keys per ``group_cols`` with their ``occurrences``, ignoring keys that contain a null."""
    non_null_key_rows = df.where(f"NOT ({build_null_key_condition(key)})")
    return (
        non_null_key_rows.groupBy(*group_cols, *key)
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )


def build_null_key_condition(key: Sequence[str]) -> str:
    """Build a SQL condition that is true when any ``key`` column is null."""
    return " OR ".join(f"`{name}` IS NULL" for name in key)
