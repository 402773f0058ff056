"""Writes minimal .xlsx workbooks for the tests."""

from __future__ import annotations

from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZipFile

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [
    prefix + letter for prefix in ["", "A", "B"] for letter in ascii_uppercase
]


def write_workbook(path: Path, sheets: dict[str, dict[int, list]]) -> str:
    """Write a workbook from {sheet name: {row number: cell values}}. A tuple of strings becomes inline rich text."""
    shared_strings: list[str] = []
    with ZipFile(path, "w") as archive:
        sheets_xml, relationships_xml = (
            "",
            f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>',
        )
        for sheet_id, (name, rows) in enumerate(sheets.items(), 1):
            sheets_xml += (
                f'<sheet name="{name}" sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
            )
            relationships_xml += f'<Relationship Id="r{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/{sheet_id}.xml"/>'
            rows_xml = "".join(
                _build_row_xml(row_no, values, shared_strings)
                for row_no, values in rows.items()
            )
            worksheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/worksheets/{sheet_id}.xml", worksheet_xml)
        workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        shared_strings_xml = "".join(
            f"<si><t>{escape(text)}</t></si>" for text in shared_strings
        ).replace("\r", "_x000D_")
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        )
    return str(path)


def _build_row_xml(row_no: int, values: list, shared_strings: list[str]) -> str:
    cells_xml = ""
    for column, value in zip(_COLUMN_LETTERS, values, strict=False):
        cell_prefix = f'<c r="{column}{row_no}"'
        if isinstance(value, bool):
            cells_xml += f'{cell_prefix} t="b"><v>{int(value)}</v></c>'
        elif isinstance(value, str):
            cells_xml += f'{cell_prefix} t="s"><v>{len(shared_strings)}</v></c>'
            shared_strings.append(value)
        elif isinstance(value, tuple):
            runs_xml = "".join(f"<r><t>{run}</t></r>" for run in value)
            cells_xml += f'{cell_prefix} t="inlineStr"><is>{runs_xml}</is></c>'
        elif value is not None:
            cells_xml += f"{cell_prefix}><v>{value}</v></c>"
    return f'<row r="{row_no}">{cells_xml}</row>'
