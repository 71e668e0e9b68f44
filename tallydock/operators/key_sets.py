"""Filter large historical tables by the keys of a single batch."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tallydock.operators.joins import join_lookup
from tallydock.workspace import materialize

# Types that round-trip through a string cast, regardless of the session time zone.
_LOSSLESS_STRING_TYPES = (
    IntegralType,
    DecimalType,
    StringType,
    DateType,
    TimestampNTZType,
)


class KeySet:
    """The distinct rows of ``keys``, used for null-safe semi and anti joins.

    The keys are materialized on first use. This gives the planner accurate size statistics, so it can
    broadcast a small set instead of shuffling the large table. The min/max range of the first column is
    pushed down to the large table's scan; ids increase over time, so this skips old files and row groups.
    """

    def __init__(self, keys: DataFrame):
        self.columns = keys.columns
        self._given = keys

    def is_empty(self) -> bool:
        return self._extent.size == 0

    def read(self) -> DataFrame:
        """Return the materialized distinct keys."""
        return self._keys

    def rows_in(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` that match a key in the set."""
        return join_lookup(
            table.where(self._in_range()),
            self._keys,
            self.columns,
            "left_semi",
            nulls_match=True,
        )

    def rows_outside(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` that match no key in the set."""
        return join_lookup(
            table, self._keys, self.columns, "left_anti", nulls_match=True
        )

    @cached_property
    def _keys(self) -> DataFrame:
        return materialize(self._given.distinct(), "keys")

    @cached_property
    def _extent(self) -> Row:
        first_col = F.col(self.columns[0])
        return self._keys.agg(
            F.count("*").alias("size"),
            F.count_if(first_col.isNull()).alias("nulls"),
            F.min(first_col).cast("string").alias("low"),
            F.max(first_col).cast("string").alias("high"),
        ).first()

    def _in_range(self) -> Column:
        first_col = F.col(self.columns[0])
        data_type = self._given.schema[0].dataType
        if not isinstance(data_type, _LOSSLESS_STRING_TYPES):
            return F.lit(True)
        low, high = (
            F.lit(bound).cast(data_type)
            for bound in (self._extent.low, self._extent.high)
        )
        return first_col.between(low, high) | (
            first_col.isNull() & (self._extent.nulls > 0)
        )
