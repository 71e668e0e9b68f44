"""Extract nested act archives inside a Spark task.

Spark has no reader for zip or xlsx files, so this runs in Python. It only extracts cell values, which are
interpreted by the DataFrame code in ``tallydock.sources.acts``. Extraction has two steps, so that Spark can
filter documents after the cheap archive split and before the expensive workbook parsing.
"""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa

_DOCUMENT_KEY_FIELDS = [
    ("response_id", pa.int64()),
    ("account", pa.string()),
    ("document", pa.string()),
]
_SHEET_TYPE = pa.map_(pa.int32(), pa.map_(pa.int32(), pa.string()))

CONTENTS_SCHEMA = pa.schema([*_DOCUMENT_KEY_FIELDS, ("fault", pa.string())])
DOCUMENTS_SCHEMA = CONTENTS_SCHEMA.append(pa.field("content", pa.binary()))
WORKBOOKS_SCHEMA = pa.schema(
    [
        *_DOCUMENT_KEY_FIELDS,
        ("workbook", pa.string()),
        ("fault", pa.string()),
        ("sheet", _SHEET_TYPE),
    ]
)

# Compressed input bytes to process before yielding an output batch to Spark.
_BYTES_PER_BATCH = 2 << 20

# Maximum worksheet dimensions in the xlsx format.
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384

Batches = Iterable[pa.RecordBatch]


def list_archives(downloads: Batches) -> Batches:
    """Convert (response_id, account, fault, content) rows to ``CONTENTS_SCHEMA`` rows without decompressing."""
    return _explode_zip_members(downloads, _iter_document_names, CONTENTS_SCHEMA)


def split_archives(downloads: Batches) -> Batches:
    """Convert (response_id, account, fault, content) rows to ``DOCUMENTS_SCHEMA`` rows."""
    return _explode_zip_members(downloads, _iter_documents, DOCUMENTS_SCHEMA)


def read_documents(documents: Batches) -> Batches:
    """Convert ``DOCUMENTS_SCHEMA`` rows to ``WORKBOOKS_SCHEMA`` rows."""
    return _explode_zip_members(documents, _iter_workbooks, WORKBOOKS_SCHEMA)


def read_archives(downloads: Batches) -> Batches:
    """Split archives and parse their workbooks in one pass, for when no documents need to be filtered out."""
    return read_documents(split_archives(downloads))


def _explode_zip_members(
    batches: Batches, iter_members: Callable[[bytes], Iterator[dict]], schema: pa.Schema
) -> Batches:
    """Explode each row into one row per member of its zipped ``content``. Rows without content pass through."""
    for batch in batches:
        output_rows, bytes_read = [], 0
        for row in batch.to_pylist():
            content = row.pop("content")
            output_rows += (
                [row]
                if content is None
                else [row | member for member in iter_members(content)]
            )
            bytes_read += len(content or b"")
            if bytes_read >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(output_rows, schema)
                output_rows, bytes_read = [], 0
        if output_rows:
            yield pa.RecordBatch.from_pylist(output_rows, schema)


def _iter_document_names(content: bytes) -> Iterator[dict]:
    """Yield an archive's document names. An empty archive yields a placeholder row to record that it was opened."""
    archive = _try_read(_open_zip, content)
    names = archive.namelist() if archive else []
    yield from [{"document": name} for name in names] or [
        {"fault": None if archive else "bad_archive"}
    ]


def _iter_documents(content: bytes) -> Iterator[dict]:
    archive = _try_read(_open_zip, content)
    if archive is None:
        yield {"fault": "bad_archive"}
        return
    for name in archive.namelist():
        document = _try_read(archive.read, name)
        yield {
            "document": name,
            "content": document,
            "fault": "bad_document" if document is None else None,
        }


def _iter_workbooks(content: bytes) -> Iterator[dict]:
    """Yield a document's workbooks. Other members, such as the signature, are not opened."""
    document = _try_read(_open_zip, content)
    names = (
        [name for name in document.namelist() if name.endswith(".xlsx")]
        if document
        else []
    )
    if not names:
        yield {"fault": "no_workbook" if document else "bad_document"}
    for name in names:
        sheet = _try_read(_read_first_sheet, document, name)
        yield {
            "workbook": name,
            "sheet": sheet,
            "fault": "bad_workbook" if sheet is None else None,
        }


def _try_read(reader, *args):
    """Return ``reader(*args)``, or None on error. Zip and XML decoders can raise almost anything on corrupt input."""
    try:
        return reader(*args)
    except MemoryError:
        raise
    except Exception:
        return None


def _open_zip(content: bytes) -> zipfile.ZipFile:
    return zipfile.ZipFile(io.BytesIO(content))


def _read_first_sheet(
    document: zipfile.ZipFile, name: str
) -> list[tuple[int, list[tuple[int, str]]]]:
    """Return the non-empty cells of a workbook's first sheet as (row, [(column, text)]), with 1-based indexes."""
    workbook = _open_zip(document.read(name))

    def open_part(target: str) -> IO[bytes]:
        return workbook.open(posixpath.normpath(posixpath.join("/xl", target))[1:])

    rels = ElementTree.parse(open_part("_rels/workbook.xml.rels")).getroot()
    first_sheet = ElementTree.parse(open_part("workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    (rel_id,) = (value for key, value in first_sheet.items() if key.endswith("}id"))
    (sheet,) = (open_part(rel.get("Target")) for rel in rels if rel.get("Id") == rel_id)
    string_tables = [
        rel.get("Target")
        for rel in rels
        if rel.get("Type", "").endswith("/sharedStrings")
    ]
    if not string_tables and "xl/sharedStrings.xml" in workbook.namelist():
        string_tables = ["sharedStrings.xml"]
    shared_strings = dict(
        enumerate(
            _extract_text(*item)
            for table in string_tables
            for item in _iter_xml_elements(open_part(table), "si")
        )
    )
    return [
        (row_no, list(cells.items()))
        for row_no, cells in _parse_sheet_rows(sheet, shared_strings).items()
    ]


def _iter_xml_elements(
    xml: IO[bytes], name: str
) -> Iterator[tuple[ElementTree.Element, str]]:
    """Parse the XML incrementally, yielding each element called ``name`` with its namespace.

    Processed elements are cleared, so memory use scales with the retained cells rather than the XML size.
    """
    tag_suffix = f"}}{name}"
    previous = ElementTree.Element(name)
    for _, element in ElementTree.iterparse(xml):
        if element.tag.endswith(tag_suffix) or element.tag == name:
            yield element, element.tag.removesuffix(name)
            previous.clear()
            previous = element


def _parse_sheet_rows(
    sheet: IO[bytes], shared_strings: dict[int, str]
) -> dict[int, dict[int, str]]:
    """Return cell text by row and column. A row or cell without an explicit reference follows the previous one."""
    rows, row_no = {}, 0
    for row, namespace in _iter_xml_elements(sheet, "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row:
            column_no = (
                _parse_column_number(cell.get("r", "").rstrip("0123456789"))
                or column_no + 1
            )
            cell_type = cell.get("t")
            text = (
                _extract_text(cell.find(f"{namespace}is"), namespace)
                if cell_type == "inlineStr"
                else cell.findtext(f"{namespace}v")
            )
            if text and cell_type == "s":
                text = shared_strings[int(text)]
            if not (0 < row_no <= _LAST_ROW and 0 < column_no <= _LAST_COLUMN):
                raise ValueError("a cell lies outside the sheet")
            if text:
                rows.setdefault(row_no, {})[column_no] = text
    return rows


def _parse_column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for 'A', 27 for 'AA', and 0 for ''."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element | None, namespace: str) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    if item is None:
        return ""
    return "".join(
        [
            element.findtext(f"{namespace}t") or ""
            for element in (item, *item.findall(f"{namespace}r"))
        ]
    )
