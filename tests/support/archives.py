"""Build act archives and parse them with a reference reader that is independent of the library."""

import base64
import io
import json
import re
import zipfile
from xml.dom import minidom
from xml.sax.saxutils import escape

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

FBS_HEADERS = {
    9: ["№ п\\п", "Номер заказа", "Ед. изм.", "Фактически принято"],
    10: [None, None, None, "Стикер/этикетка", "Кол-во"],
}
FBO_HEADERS = {
    9: ["№ п\\п", "Фактически принято"],
    10: [None, "баркод", "артикул продавца", "КИЗ", "ШК короба", "кол-во", "ШК товара"],
}


def build_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, member in members.items():
            archive.writestr(name, member)
    return buffer.getvalue()


def workbook_from_xml(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet is stored as sheet2.xml, after a dummy sheet1.xml."""

    def sheet_xml(rows: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    return build_zip(
        {
            "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Act" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": "<Relationships>"
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
            "xl/worksheets/sheet1.xml": sheet_xml(
                '<row r="13"><c r="D13"><v>404</v></c></row>'
            ),
            "xl/worksheets/sheet2.xml": sheet_xml(rows_xml),
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
        }
    )


def workbook(rows: dict[int, list]) -> bytes:
    """Build a workbook from lists of values keyed by row number, omitting None cells."""

    def cell_xml(row: int, column: int, value) -> str:
        if isinstance(value, str):
            return f'<c r="{chr(65 + column)}{row}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return (
            ""
            if value is None
            else f'<c r="{chr(65 + column)}{row}"><v>{value}</v></c>'
        )

    return workbook_from_xml(
        "".join(
            f'<row r="{row}">{"".join(cell_xml(row, column, value) for column, value in enumerate(values))}</row>'
            for row, values in sorted(rows.items())
        )
    )


def act(
    lines: list[list],
    headers: dict = FBS_HEADERS,
    date_row=(None, None, None, '"20" 09 2025 г.'),
) -> bytes:
    """Build a signed act archive whose workbook contains ``lines`` starting at row 13."""
    rows = {3: list(date_row), **headers, **dict(enumerate(lines, start=13))}
    return build_zip(
        {"act.xlsx": workbook(rows), "act.xlsx.sig": "a signature made up for the test"}
    )


def make_download_body(documents: dict[str, bytes]) -> dict:
    return {"data": {"document": base64.b64encode(build_zip(documents)).decode()}}


def read_downloads(downloads) -> tuple[list[tuple], list[tuple]]:
    """Parse (response_id, account, body) rows and return the cells and parse errors."""
    cells, errors = [], []
    for response_id, account, body in downloads:
        payload = _try_or_none(lambda: json.loads(body)["data"]["document"])
        documents = _try_or_none(
            lambda: _members(base64.b64decode(payload, validate=True))
        )
        if documents is None:
            errors.append(
                (
                    response_id,
                    account,
                    None,
                    None,
                    "bad_archive" if isinstance(payload, str) else "bad_body",
                )
            )
        for document, content in (documents or {}).items():
            members = _try_or_none(lambda: _members(content))
            workbook_names = [name for name in members or () if name[-5:] == ".xlsx"]
            if not workbook_names:
                error = "bad_document" if members is None else "no_workbook"
                errors.append((response_id, account, document, None, error))
            for name in workbook_names:
                sheet_cells = _try_or_none(
                    lambda: list(_iter_cells(_members(members[name])))
                )
                if sheet_cells is None:
                    errors.append(
                        (response_id, account, document, name, "bad_workbook")
                    )
                cells += [
                    (response_id, account, document, name, *cell)
                    for cell in sheet_cells or ()
                ]
    return cells, errors


def _try_or_none(func):
    try:
        return func()
    except Exception:
        return None


def _members(content: bytes) -> dict[str, bytes]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name) for name in archive.namelist()}


def _iter_cells(parts: dict[str, bytes]):
    def find_elements(part: str, tag: str):
        return minidom.parseString(parts[part]).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    )
    strings_path = "xl/sharedStrings.xml"
    shared_strings = (
        [get_text(item, "t") for item in find_elements(strings_path, "si")]
        if strings_path in parts
        else []
    )
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            26**power * (ord(letter) - ord("@"))
            for power, letter in enumerate(reversed(letters))
        )
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell.getAttribute("t") == "s"
            else get_text(cell, "v") + get_text(cell, "t")
        )
        if value:
            yield int(row), column, value
