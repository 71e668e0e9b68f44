"""Write stock figures into copies of the buyers' spreadsheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators import grid
from tallydock.operators.joins import join_lookup
from tallydock.operators.ordered_groups import OrderedGroups
from tallydock.plans.stock.ledger import MEASURES, stock_ledger
from tallydock.plans.stock.sheets import (
    KEY_MARKER,
    detect_stock_layouts,
    stock_sheet_rows,
)
from tallydock.sinks.outputs import overwrite_output, write_report
from tallydock.sources.inputs import InputReader
from tallydock.workspace import materialize, resolve_output_folder

# Sheet column headers for oversold product codes and their shortage in units.
SHORTAGE_HEADERS = {"product_id": "Дефицит_код", "units_short": "Дефицит_шт"}


def publish_stock_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    key_header: str = KEY_MARKER,
    header_row: int = grid.HEADER_ROW,
) -> DataFrame:
    """Update each sheet with the four ledger measures by product code and write the result to ``stock_sheet``.

    Sheets that cannot be updated are left unchanged and reported in ``reports/unpatched_sheets``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    sheets_df = InputReader(spark, data_dir).read("stock_sheet")
    layouts_df = detect_stock_layouts(sheets_df, key_header, header_row)
    layout_error = F.expr(
        "CASE WHEN key_place IS NULL THEN 'no key column' WHEN array_max(places) IS NULL THEN 'no target column' END"
    )
    write_report(
        _find_invalid_sheets(sheets_df, layouts_df, layout_error),
        out_dir,
        "unpatched_sheets",
    )
    patched_df = grid.patch_by_key(
        sheets_df, layouts_df, stock_ledger(spark, data_dir), "product_id", MEASURES
    )
    return overwrite_output(patched_df, out_dir, "stock_sheet")


def write_shortage_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    key_header: str = KEY_MARKER,
    header_row: int = grid.HEADER_ROW,
    start_row: int | None = None,
) -> DataFrame:
    """Fill each sheet's shortage columns with its oversold products, largest shortage first, as ``shortage_sheet``.

    The list starts below the header, or at ``start_row``, regardless of which products are in those rows. Sheets
    missing a shortage header are left unchanged and reported in ``reports/shortage_errors``.
    """
    row_offset = header_row if start_row is None else start_row - 1
    if row_offset < header_row:
        raise ValueError("the list must start below the header")
    out_dir = resolve_output_folder(spark, out_dir)
    sheets_df = InputReader(spark, data_dir).read("stock_sheet")
    headers = list(SHORTAGE_HEADERS.values())
    layouts_df = grid.find_layouts(sheets_df, headers, header_row=header_row)
    missing_headers = F.filter(
        F.lit(headers), lambda _, index: F.get("places", index).isNull()
    )
    layout_error = F.when(
        F.size(missing_headers) > 0,
        F.concat(F.lit("missing header: "), F.array_join(missing_headers, ", ")),
    )
    write_report(
        _find_invalid_sheets(sheets_df, layouts_df, layout_error),
        out_dir,
        "shortage_errors",
    )

    sheet_rows_df = stock_sheet_rows(
        spark, data_dir, key_header=key_header, header_row=header_row
    )
    sheet_products_df = sheet_rows_df.where("product_id != ''").select(
        "sheet_id", "product_id"
    )
    oversold_df = (
        stock_ledger(spark, data_dir).where("free < 0").select("product_id", "free")
    )
    shortages_df = materialize(
        join_lookup(sheet_products_df, oversold_df, ["product_id"], "inner").distinct(),
        "shortages",
    )
    updates_df = (
        OrderedGroups.of(shortages_df, ["sheet_id"], ["free", "product_id"])
        .with_position("place")
        .rows()
        .selectExpr(
            "sheet_id",
            f"place + {row_offset} AS row_idx",
            "product_id",
            "-free AS units_short",
        )
    )
    return overwrite_output(
        grid.write_by_position(
            sheets_df, layouts_df, updates_df, list(SHORTAGE_HEADERS)
        ),
        out_dir,
        "shortage_sheet",
    )


def _find_invalid_sheets(
    sheets_df: DataFrame, layouts_df: DataFrame, layout_error: Column
) -> DataFrame:
    """Return sheets that have no header row or a non-null ``layout_error``."""
    all_sheets_df = (
        sheets_df.select("sheet_id").distinct().join(layouts_df, "sheet_id", "left")
    )
    error = F.when(F.col("header_row").isNull(), "no header row").otherwise(
        layout_error
    )
    return all_sheets_df.select("sheet_id", error.alias("problem")).where(
        "problem IS NOT NULL"
    )
