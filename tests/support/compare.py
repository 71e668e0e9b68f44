"""Compare results as multisets of rows, ignoring order."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from tests.support.landing import read_table

_CELL_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "account": pa.string(),
        "document": pa.string(),
        "workbook": pa.string(),
    }
    | {"sheet_row": pa.int32(), "sheet_col": pa.int32(), "value": pa.string()}
)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sort_rows(rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} lacking: {missing[:3]}"


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.11e}"
    return tuple(value) if isinstance(value, list) else value
