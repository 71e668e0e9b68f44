"""Reconciliation of the buyers' spreadsheets against the stock ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.text import trim_whitespace
from tallydock.operators import grid
from tallydock.operators.batches import split_into_batches
from tallydock.operators.joins import join_lookup
from tallydock.operators.ordered_groups import OrderedGroups
from tallydock.plans.stock.ledger import MEASURES, stock_ledger
from tallydock.sources.inputs import InputReader

# The marker that identifies a sheet's product code column, and the column header for each ledger measure.
KEY_MARKER = "wild"
MEASURE_HEADERS = {
    "physical": "Физ остаток\n(сервис)",
    "free": "Свободный остаток\n(сервис)",
    "reserve_fbs": "Резерв ФБС\n(сервис)",
    "reserve_fbo": "Резерв ФБО\n(сервис)",
}

# Spreadsheet numbers are limited to 15 digits of precision.
_SHEET_INTEGER_PATTERN = r"\A-?[0-9]{1,15}\z"

CELLS_PER_UPDATE = 1000


def detect_stock_layouts(
    sheets: DataFrame, key_header: str, header_row: int
) -> DataFrame:
    """Locate each sheet's product code column and its stock columns, the latter in ``MEASURES`` order."""
    return grid.find_layouts(
        sheets, [MEASURE_HEADERS[name] for name in MEASURES], key_header, header_row
    )


def stock_sheet_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    key_header: str = KEY_MARKER,
    header_row: int = grid.HEADER_ROW,
) -> DataFrame:
    """Extract the product code and four stock measures from each sheet row as strings, regardless of layout."""
    sheets = InputReader(spark, data_dir).read("stock_sheet")
    return grid.read_columns(
        sheets,
        detect_stock_layouts(sheets, key_header, header_row),
        "product_id",
        MEASURES,
    )


def stock_sheet_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    key_header: str = KEY_MARKER,
    header_row: int = grid.HEADER_ROW,
) -> DataFrame:
    """Return the sheet values that differ from the ledger, for review before they are overwritten."""
    ledger = stock_ledger(spark, data_dir).select(
        "product_id", F.struct(*MEASURES).alias("ledger")
    )
    stack_args = ", ".join(f"'{name}', {name}, ledger.{name}" for name in MEASURES)
    sheet_value = F.regexp_substr(
        trim_whitespace("sheet_text"), F.lit(_SHEET_INTEGER_PATTERN)
    ).cast("bigint")
    sheet_rows = stock_sheet_rows(
        spark, data_dir, key_header=key_header, header_row=header_row
    )
    return (
        join_lookup(sheet_rows, ledger, ["product_id"], "inner")
        .selectExpr(
            "*",
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, sheet_text, ledger_value)",
        )
        .where("sheet_text != string(ledger_value)")
        .select(
            "sheet_id", "row_idx", "measure", "product_id", "sheet_text", "ledger_value"
        )
        .withColumn("difference", F.col("ledger_value") - sheet_value)
    )


def stock_sheet_update_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = CELLS_PER_UPDATE,
    key_header: str = KEY_MARKER,
    header_row: int = grid.HEADER_ROW,
) -> DataFrame:
    """Build batch update payloads that sync the live spreadsheets with the ledger, up to ``size`` cells each.

    Only cells that differ are included, so the buyers' own edits elsewhere in a row are never overwritten.
    """
    sheets = InputReader(spark, data_dir).read("stock_sheet")
    drift = stock_sheet_drift(
        spark, data_dir, key_header=key_header, header_row=header_row
    )
    cells = join_lookup(
        drift,
        detect_stock_layouts(sheets, key_header, header_row),
        ["sheet_id"],
        "inner",
    ).withColumn(
        "column", F.map_from_arrays(F.lit(MEASURES), "places")[F.col("measure")]
    )
    ordered_cells = OrderedGroups.of(
        cells, ["sheet_id"], ["row_idx"], then_by=["column"], sized_by=sheets
    )
    address = grid.cell_address(F.col("row_idx"), F.col("column"))
    update = F.struct(
        address.alias("range"), F.array(F.array("ledger_value")).alias("values")
    )
    return split_into_batches(ordered_cells, update, size).selectExpr(
        "sheet_id",
        "batch_no",
        "size(items) AS cell_count",
        "to_json(struct('RAW' AS valueInputOption, items AS data)) AS payload",
    )
