"""Tables defined by a ``TableSpec``, created on first write and updated in atomic batches."""

import logging
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallydock.operators.upsert import (
    SURROGATE_KEY,
    find_duplicate_keys,
    upsert,
    deduplicate_for_upsert,
)
from tallydock.sinks.spec import ConformedBatch, TableSpec
from tallydock.sinks.versioned import BatchId, VersionedTable, create_empty_df
from tallydock.workspace import materialize

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys that are disallowed or cannot be resolved."""


class Table:
    """A table defined by ``spec`` and stored at ``<out_dir>/<spec.name>``."""

    def __init__(self, spark: SparkSession, out_dir: str, spec: TableSpec):
        self.spark = spark
        self.out_dir = out_dir
        self.spec = spec
        self.storage = VersionedTable(
            spark, f"{out_dir}/{spec.name}", [*spec.sort_key, *spec.origin]
        )

    def read(self, *hidden_cols: str) -> DataFrame:
        """Read the visible columns, followed by any requested ``hidden_cols``."""
        return self.storage.read().select(*self.spec.columns, *hidden_cols)

    def create_if_absent(self, initial_df: DataFrame | None = None) -> None:
        """Create the table, either empty or seeded from ``initial_df``. No-op if it already exists."""
        if not self.storage.exists():
            self.load(
                create_empty_df(self.spark, self.spec.schema)
                if initial_df is None
                else initial_df
            )

    def load(self, batch_df: DataFrame) -> ConformedBatch:
        """Upsert if the table has a key, else append."""
        return self.upsert(batch_df) if self.spec.key else self.append(batch_df)

    def append(
        self, batch_df: DataFrame, batch_id: BatchId | None = None
    ) -> ConformedBatch:
        """Append a batch to a table without a key. Idempotent when ``batch_id`` is given."""
        if self.spec.key:
            raise ValueError(f"appending to {self.spec.name} could repeat its key")
        conformed = self.conform(batch_df)
        self.storage.append(conformed.rows, batch_id)
        return conformed

    def upsert(
        self,
        batch_df: DataFrame,
        *,
        missing: Literal["null", "keep"] = "null",
        on_duplicate: Literal["last", "error"] = "last",
        start_from: DataFrame | None = None,
    ) -> ConformedBatch:
        """Atomically insert rows with new keys and update rows with existing keys.

        Args:
            missing: whether columns missing from the batch are set to null or keep their stored values.
            on_duplicate: whether to resolve duplicate keys by keeping the row with the highest origin, or
                to reject the batch. Without origin columns, only exact duplicates can be resolved.
            start_from: initial rows to upsert into if the table does not exist yet.
        """
        spec = self.spec
        if not spec.key:
            raise ValueError(f"{spec.name} has no key to upsert on")
        if missing not in ("null", "keep") or on_duplicate not in ("last", "error"):
            raise ValueError(
                f"unknown upsert policy: missing={missing!r}, on_duplicate={on_duplicate!r}"
            )
        conformed = self.conform(batch_df)
        df = conformed.rows
        if on_duplicate == "error":
            df = self._without_repeats(df, exact_copies_too=True)
        elif not spec.origin and set(spec.types) != set(spec.key):
            df = self._without_repeats(df, exact_copies_too=False)
        preserved_cols = [
            name
            for name in conformed.added
            if missing == "keep" and name not in spec.key
        ]
        incoming_df = deduplicate_for_upsert(df, spec.key, spec.origin)
        merge_fn = partial(
            upsert, key=spec.key, origin=spec.origin, keep=preserved_cols
        )
        if start_from is not None and not self.storage.exists():
            self.storage.overwrite(
                merge_fn(spec.conform(start_from).rows, incoming_df.drop(SURROGATE_KEY))
            )
        else:
            self.storage.merge(
                incoming_df,
                [*spec.sort_key, SURROGATE_KEY] if spec.origin else spec.sort_key,
                merge_fn,
            )
        return conformed

    def conform(self, batch_df: DataFrame) -> ConformedBatch:
        """Conform a batch to the table schema and log any missing or undeclared columns."""
        conformed = self.spec.conform(batch_df)
        if conformed.added:
            log.info(
                "%s: the batch lacks %s", self.spec.name, ", ".join(conformed.added)
            )
        if conformed.ignored:
            log.info(
                "%s: ignoring the undeclared %s",
                self.spec.name,
                ", ".join(conformed.ignored),
            )
        return conformed

    def _without_repeats(self, df: DataFrame, exact_copies_too: bool) -> DataFrame:
        """Materialize and return ``df``, raising ``DuplicateKeyError`` on duplicate keys.

        Exact duplicate rows only raise if ``exact_copies_too`` is set.
        """
        df = materialize(df, "batch")
        duplicate = find_duplicate_keys(
            df if exact_copies_too else df.distinct(), self.spec.key
        ).first()
        if duplicate:
            raise DuplicateKeyError(
                f"the batch for {self.spec.name} repeats a key: {duplicate.asDict()}"
            )
        return df


def get_table_if_exists(
    spark: SparkSession, out_dir: str | None, spec: TableSpec
) -> Table | None:
    """Return the table if ``out_dir`` is set and the table exists there, otherwise None."""
    table = Table(spark, out_dir, spec) if out_dir else None
    return table if table and table.storage.exists() else None
