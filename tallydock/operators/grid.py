"""Read and update spreadsheets stored as rows of (sheet_id, row_idx, cells).

Every sheet has its own layout, so columns are located by header. The header rows are reduced to a few
column positions per sheet and joined to the rows; a whole sheet is never collected in one place.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import join_lookup

HEADER_ROW = 1

# A column number is an array index, so it is below 2**31 and fits in seven letters.
_MAX_COLUMN_LETTERS = 7


def find_layouts(
    sheets: DataFrame,
    headers: Sequence[str],
    key_marker: str | None = None,
    header_row: int = HEADER_ROW,
) -> DataFrame:
    """Return each sheet's 1-based column positions, with null for missing headers.

    ``places`` holds the first exact match for each of ``headers``. If ``key_marker`` is given, ``key_place``
    is the last column whose header contains it, ignoring case. Sheets without a header row have no
    layout. The functions below expect one entry in ``value_cols`` per header.
    """
    not_found = F.lit(0)
    positions = [
        F.nullif(F.array_position("cells", header), not_found).cast("int")
        for header in headers
    ]
    layout_cols = [
        F.col("row_idx").alias("header_row"),
        F.array(*positions).alias("places"),
    ]
    if key_marker is not None:
        marker_pattern = rf"(?iu)\Q{key_marker}\E"
        marker_positions = F.transform(
            "cells", lambda cell, i: F.when(cell.rlike(marker_pattern), i + 1)
        )
        layout_cols.append(F.array_max(marker_positions).alias("key_place"))
    return sheets.where(F.col("row_idx") == header_row).select("sheet_id", *layout_cols)


def read_columns(
    sheets: DataFrame, layouts: DataFrame, key: str, value_cols: list[str]
) -> DataFrame:
    """Extract the key and ``value_cols`` from the rows below the header.

    A value is null if the sheet lacks the column, and '' if only the row lacks the cell.
    """

    def build_cell_expr(position: str, name: str) -> str:
        return f"if({position} IS NULL, NULL, coalesce(get(cells, {position} - 1), '')) AS {name}"

    return (
        join_lookup(sheets, layouts, ["sheet_id"])
        .where(f"row_idx > coalesce(header_row, {HEADER_ROW})")
        .selectExpr(
            "sheet_id",
            "row_idx",
            build_cell_expr("key_place", key),
            *(
                build_cell_expr(f"places[{i}]", name)
                for i, name in enumerate(value_cols)
            ),
        )
    )


def patch_by_key(
    sheets: DataFrame,
    layouts: DataFrame,
    updates: DataFrame,
    key: str,
    value_cols: list[str],
) -> DataFrame:
    """Update rows matched on ``key`` with ``value_cols`` from ``updates``, which must have one row per key.

    Columns missing from a sheet are skipped, a null update keeps the existing cell, and unmatched keys
    are ignored. All rows of all sheets are returned.
    """
    keyed_rows = join_lookup(sheets, layouts, ["sheet_id"]).withColumn(
        key, F.expr("if(row_idx > header_row, get(cells, key_place - 1), NULL)")
    )
    values = updates.select(key, _to_string_array(value_cols))
    return join_lookup(keyed_rows, values, [key]).select(
        "sheet_id", "row_idx", _build_updated_cells()
    )


def write_by_position(
    sheets: DataFrame, layouts: DataFrame, updates: DataFrame, value_cols: list[str]
) -> DataFrame:
    """Upsert ``value_cols`` from ``updates`` into the sheets, matching on (sheet_id, row_idx).

    Missing rows are inserted. A sheet that lacks any of the columns is left unchanged. All rows
    of all sheets are returned.
    """
    complete_layouts = layouts.where("forall(places, place -> place IS NOT NULL)")
    values = join_lookup(updates, complete_layouts, ["sheet_id"], "inner").select(
        "sheet_id", "row_idx", "places", _to_string_array(value_cols)
    )
    return (
        sheets.join(values, ["sheet_id", "row_idx"], "full")
        .withColumn("cells", F.expr("coalesce(cells, array())"))
        .select("sheet_id", "row_idx", _build_updated_cells())
    )


def cell_address(row: Column, column: Column) -> Column:
    """Return a cell's address in A1 notation, such as 'AB7' for row 7 and column 28."""
    letters = []
    for _ in range(_MAX_COLUMN_LETTERS):
        letters.insert(0, F.when(column > 0, F.char(ord("A") + (column - 1) % 26)))
        column = F.floor((column - 1) / 26)
    return F.concat_ws("", *letters, row)


def _to_string_array(value_cols: list[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'string({name})' for name in value_cols)}) AS texts"
    )


def _build_updated_cells() -> Column:
    """Return ``cells`` with ``texts`` written at ``places``, padding short rows to the rightmost position."""
    return F.expr("""if(texts IS NULL, cells, transform(
               concat(cells, array_repeat('', coalesce(array_max(places), 0) - size(cells))),
               (cell, at) -> coalesce(get(texts, int(array_position(places, at + 1)) - 1), cell)
           )) AS cells""")
