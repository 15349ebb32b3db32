"""Helpers for building test input files."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path

# XML namespaces used in .xlsx files.
SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def deliver(directory: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files verbatim to a directory and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def build_zip_archive(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_STORED
) -> bytes:
    """Build an in-memory ZIP archive, uncompressed by default."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(rows_xml: str, shared_strings: Sequence[str] = ()) -> bytes:
    """Build an .xlsx file whose first tab contains ``rows_xml`` and is stored as ``sheet2.xml``."""
    relationships = {
        "notes": ("worksheet", "worksheets/sheet1.xml"),
        "counts": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "strings": ("sharedStrings", "sharedStrings.xml"),
    }
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    sheets_xml = (
        '<sheet name="Counts" r:id="counts"/><sheet name="Notes" r:id="notes"/>'
    )
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    sheet_template = f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{{}}</sheetData></worksheet>'
    return build_zip_archive(
        {
            "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
            "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_strings_xml}</sst>',
            "xl/worksheets/sheet1.xml": sheet_template.format(
                '<row r="4"><c r="A4"><v>1</v></c></row>'
            ),
            "xl/worksheets/sheet2.xml": sheet_template.format(rows_xml),
        }
    )
