"""Table specs declared with SQL types, and logic to conform batches to them."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Supported SQL column types. NUMERIC without a precision defaults to Spark's maximum precision.
SUPPORTED_TYPES = {
    "SMALLINT": ShortType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "NUMERIC": DecimalType(38, 10),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampNTZType(),
    "TIMESTAMPTZ": TimestampType(),
    "TEXT": StringType(),
    "VARCHAR": StringType(),
}

_TYPE_PATTERN = re.compile(
    r"\s*([A-Z]+)\s*(?:\(\s*([1-9][0-9]*)\s*(?:,\s*([0-9]+)\s*)?\)\s*)?"
)
_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class ColumnType(NamedTuple):
    """A parsed column type: its SQL base type, the equivalent Spark type, and the VARCHAR length limit."""

    base: str
    spark_type: DataType
    width: int | None = None


def parse_column_type(sql_type: str) -> ColumnType:
    """Parse a SQL type. Only NUMERIC and VARCHAR accept parameters; unsupported types raise ValueError."""
    match = _TYPE_PATTERN.fullmatch(sql_type.upper())
    if not match or match[1] not in SUPPORTED_TYPES:
        raise ValueError(f"unknown column type {sql_type!r}")
    base, size, scale = match.groups()
    if size is None:
        return ColumnType(base, SUPPORTED_TYPES[base])
    if base == "VARCHAR" and scale is None:
        return ColumnType(base, StringType(), int(size))
    if base == "NUMERIC" and int(scale or 0) <= int(size) <= 38:
        return ColumnType(base, DecimalType(int(size), int(scale or 0)))
    raise ValueError(f"{base} cannot take the parentheses in {sql_type!r}")


class ConformedBatch(NamedTuple):
    """A batch cast to a table's schema, with the missing columns ``added`` and the undeclared ones ``ignored``."""

    rows: DataFrame
    added: list[str]
    ignored: list[str]


@dataclass(frozen=True)
class TableSpec:
    """A table definition, validated on construction.

    Attributes:
        columns: the visible columns in order, with their SQL types.
        key: the unique key columns; empty for an append-only table.
        origin: lineage columns, most significant first. They determine which of two conflicting
            rows is newer (see ``tallydock.operators.upsert``).
        hidden: columns that are stored but excluded from reads by default, with their SQL types.
        lead: the key column that increases over time, if not the first. Files are range-partitioned by it.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    origin: tuple[str, ...] = ()
    hidden: Mapping[str, str] = field(default_factory=dict)
    lead: str | None = None

    def __post_init__(self):
        if not self.columns:
            raise ValueError(f"{self.name} declares no columns")
        for name in (self.name, *self.types):
            if not _IDENTIFIER_PATTERN.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain lower-case name")
        undeclared = (set(self.key) - set(self.columns)) | (
            set(self.origin) - set(self.types)
        )
        if undeclared:
            raise ValueError(
                f"{self.name} does not declare {', '.join(sorted(undeclared))}"
            )
        if self.lead not in (None, *self.key):
            raise ValueError(f"{self.lead} is not part of the key of {self.name}")

    @property
    def sort_key(self) -> list[str]:
        """The key columns, ``lead`` first."""
        return sorted(self.key, key=lambda name: name != self.lead)

    @property
    def types(self) -> dict[str, ColumnType]:
        """The types of all stored columns."""
        return {
            name: parse_column_type(sql_type)
            for name, sql_type in {**self.columns, **self.hidden}.items()
        }

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, col_type.spark_type)
                for name, col_type in self.types.items()
            ]
        )

    @property
    def widths(self) -> dict[str, int]:
        """The database length limit in code points, for each column that has one."""
        return {
            name: col_type.width
            for name, col_type in self.types.items()
            if col_type.width
        }

    def conform(self, batch_df: DataFrame) -> ConformedBatch:
        """Reorder and cast columns to the schema. Missing columns and NaN become null; strings are never truncated."""
        source_types = {column.name: column.dataType for column in batch_df.schema}

        def get_source_expr(name: str) -> str:
            if name not in source_types:
                return "NULL"
            return (
                f"nanvl(`{name}`, NULL)"
                if isinstance(source_types[name], (FloatType, DoubleType))
                else f"`{name}`"
            )

        target_types = self.types
        casts = [
            f"CAST({get_source_expr(name)} AS {col_type.spark_type.simpleString()}) AS `{name}`"
            for name, col_type in target_types.items()
        ]
        return ConformedBatch(
            batch_df.selectExpr(*casts),
            added=[name for name in self.columns if name not in source_types],
            ignored=[name for name in source_types if name not in target_types],
        )
