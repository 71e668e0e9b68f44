"""Parse downloaded acceptance act archives into workbooks, dates, headers and line items.

Each workbook is a single row, with its sheet stored as a nested map (row -> column -> text). This keeps
headers and line items together, so resolving column names needs neither a join nor a pivot.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallydock.functions.text import document_number, trim_whitespace
from tallydock.functions.times import parse_act_date
from tallydock.operators.joins import semi_join, join_lookup
from tallydock.operators.key_sets import KeySet
from tallydock.sources import unzip
from tallydock.sources.responses import with_parsed_page
from tallydock.workspace import materialize

# Pickle the helper module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

# Act sheet layout: the date is in D3 or F3, the headers are in rows 9 and 10, and line items start in row 13.
DATE_CELLS = ((3, 4), (3, 6))
UPPER_HEADER_ROW, LOWER_HEADER_ROW = 9, 10
FIRST_LINE_ROW = 13
NO_DATE = "Нет даты"
TOTALS_LABEL = "Итого"

# Maps each line item field to its combined header in the FBS template, the FBO template or both.
LINE_HEADERS = {
    "num": "№ п\\п",
    "order_number": "Номер заказа",
    "unit": "Ед. изм.",
    "sticker": "Фактически принято - Стикер/этикетка",
    "fbs_quantity": " - Кол-во",
    "product_name": "Товар (наименование)",
    "barcode": "Фактически принято - баркод",
    "vendor_code": " - артикул продавца",
    "size": " - сорт, размер",
    "kiz": " - КИЗ",
    "box_barcode": " - ШК короба",
    "fbo_quantity": " - кол-во",
    "shk_id": " - ШК товара",
}

# Key columns for an act, a downloaded copy of it, and a workbook within that copy.
ACT_KEY = ["account", "document"]
COPY_KEY = ["response_id", "document"]
WORKBOOK_KEY = ["response_id", "account", "document", "workbook"]


def unpack(downloads: DataFrame, act_keys_df: DataFrame | None = None) -> DataFrame:
    """Unpack each distinct HTTP 200 download into one row per workbook (``sheet``) or error (``fault``).

    The error code identifies the outermost unreadable level: bad_body, bad_archive, bad_document,
    no_workbook or bad_workbook. An error never affects the other members of an archive.

    Parsing workbooks is the expensive step. Pass ``act_keys_df``, with ``account`` and ``document``
    columns, to parse and return only those acts.
    """
    if act_keys_df is None:
        archives_df = _decode_archives(downloads).dropDuplicates(["response_id"])
        return archives_df.mapInArrow(
            unzip.read_archives, from_arrow_schema(unzip.WORKBOOKS_SCHEMA)
        )
    return _parse_documents(filter_by_acts(_extract_documents(downloads), act_keys_df))


def contents(downloads: DataFrame) -> DataFrame:
    """List archive contents: one row per document copy, or per ``fault`` where no document could be listed."""
    return (
        _decode_archives(downloads)
        .mapInArrow(unzip.list_archives, from_arrow_schema(unzip.CONTENTS_SCHEMA))
        .distinct()
    )


def unpack_copies(downloads: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Like ``unpack``, but only for the ``contents`` rows in ``copies_df``. Other downloads are not decoded."""
    documents_df = _extract_documents(
        KeySet(copies_df.select("response_id")).rows_in(downloads)
    )
    return _parse_documents(
        join_lookup(
            documents_df,
            copies_df.select(*COPY_KEY),
            COPY_KEY,
            "left_semi",
            nulls_match=True,
        )
    )


def _extract_documents(downloads: DataFrame) -> DataFrame:
    return _decode_archives(downloads).mapInArrow(
        unzip.split_archives, from_arrow_schema(unzip.DOCUMENTS_SCHEMA)
    )


def _parse_documents(documents_df: DataFrame) -> DataFrame:
    return documents_df.dropDuplicates(COPY_KEY).mapInArrow(
        unzip.read_documents, from_arrow_schema(unzip.WORKBOOKS_SCHEMA)
    )


def _decode_archives(downloads: DataFrame) -> DataFrame:
    """Decode each HTTP 200 download's base64 zip into ``content``, setting ``fault`` on failure."""
    decoded_df = with_parsed_page(
        downloads.where("http_status = 200"), "data struct<document variant>"
    ).selectExpr(
        "response_id",
        "account",
        "if(schema_of_variant(page.data.document) = 'STRING', string(page.data.document), NULL) AS text",
        "try_to_binary(text, 'base64') AS content",
        "CASE WHEN text IS NULL THEN 'bad_body' WHEN content IS NULL THEN 'bad_archive' END AS fault",
    )
    return decoded_df.drop("text")


def filter_by_acts(df: DataFrame, act_keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the acts in ``act_keys_df``. Duplicate keys do not multiply rows."""
    return semi_join(df, act_keys_df.select(*ACT_KEY))


def get_unpack_errors(unpacked_df: DataFrame) -> DataFrame:
    """Return one row per unreadable download, document or workbook."""
    return unpacked_df.where("fault IS NOT NULL").select(*WORKBOOK_KEY, "fault")


def extract_workbooks(unpacked_df: DataFrame) -> DataFrame:
    """Return non-empty workbooks with their ``document_number``, ``date_text`` and ``date``."""
    date_cells_sql = ", ".join(f"sheet[{row}][{column}]" for row, column in DATE_CELLS)
    workbooks_df = unpacked_df.where("size(sheet) > 0").selectExpr(
        *WORKBOOK_KEY, "sheet", f"coalesce({date_cells_sql}, '{NO_DATE}') AS date_text"
    )
    return workbooks_df.withColumns(
        {
            "document_number": document_number("document"),
            "date": parse_act_date("date_text"),
        }
    )


def get_ranked_workbooks(
    downloads: DataFrame, act_keys_df: DataFrame | None = None
) -> DataFrame:
    """Unpack workbooks and flag each act's first and last readable copy with ``is_first`` and ``is_latest``."""
    workbooks_df = extract_workbooks(
        materialize(unpack(downloads, act_keys_df), "unpacked-acts")
    )
    id_bounds_df = workbooks_df.groupBy(*ACT_KEY).agg(
        F.min("response_id").alias("oldest"), F.max("response_id").alias("newest")
    )
    return join_lookup(workbooks_df, id_bounds_df, ACT_KEY, "inner").selectExpr(
        *workbooks_df.columns,
        "response_id = oldest AS is_first",
        "response_id = newest AS is_latest",
    )


def cells(unpacked_df: DataFrame) -> DataFrame:
    """Explode sheets into one row per non-empty cell."""
    sheet_rows_df = unpacked_df.selectExpr(
        *WORKBOOK_KEY, "explode(sheet) AS (sheet_row, cells)"
    )
    return sheet_rows_df.selectExpr(
        *WORKBOOK_KEY, "sheet_row", "explode(cells) AS (sheet_col, value)"
    )


def headers() -> Column:
    """Return a workbook's headers from left to right, as an array of (column, header) structs.

    A header is the upper cell, followed by ' - ' and the lower cell if present. When the upper cell is
    merged, only its first column has text, so the remaining columns' headers start with ' - '.
    """
    upper_row, lower_row = (
        F.expr(f"coalesce(sheet[{row}], map())")
        for row in (UPPER_HEADER_ROW, LOWER_HEADER_ROW)
    )
    blank = F.lit("")
    header_map = F.map_zip_with(
        upper_row,
        lower_row,
        lambda _, upper, lower: F.concat_ws(
            " - ",
            F.coalesce(trim_whitespace(upper), blank),
            F.nullif(trim_whitespace(lower), blank),
        ),
    )
    return F.sort_array(F.map_entries(header_map)).cast(
        "array<struct<column int, header string>>"
    )


def lines(workbooks_df: DataFrame) -> DataFrame:
    """Explode workbooks into one row per line, including totals and footers, keeping workbook-level columns.

    Each ``LINE_HEADERS`` field holds the raw text from the leftmost column with a matching header.
    """
    passthrough_cols = [name for name in workbooks_df.columns if name != "sheet"]
    column_indices = F.transform(
        F.lit(list(LINE_HEADERS.values())),
        lambda header: F.get(
            "headers.column", F.array_position("headers.header", header).cast("int") - 1
        ),
    )
    return (
        workbooks_df.withColumn("headers", headers())
        .withColumn("places", column_indices)
        .selectExpr(*passthrough_cols, "places", "explode(sheet) AS (sheet_row, cells)")
        .where(f"sheet_row >= {FIRST_LINE_ROW}")
        .selectExpr(
            *passthrough_cols,
            "sheet_row",
            *(f"cells[places[{i}]] AS {name}" for i, name in enumerate(LINE_HEADERS)),
        )
    )
