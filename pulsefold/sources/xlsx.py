"""Parse the first sheet of each XLSX workbook, on the executors, into rows of string cells."""

import io
import posixpath
import re
import zipfile
import zlib
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from pulsefold.sources.documents import UnreadableFileError, parse_files, parse_xml


def read_xlsx_rows(files: DataFrame, workbook_col: str = "xlsx_bytes") -> DataFrame:
    """Explode each workbook's first sheet into rows of `row_seq` (0 for the header) and `cells`.

    Row and cell positions are preserved across gaps, and the header is padded to the widest row.
    Text is trimmed of spaces, other cells keep their stored value (so dates are serial numbers),
    and empty cells are null. An unreadable workbook yields one row with `problem` set.
    """
    return parse_files(
        files, workbook_col, _parse_first_sheet, "row_seq bigint, cells array<string>"
    )


def _parse_first_sheet(content: bytes) -> list[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = _group_cells_by_row(*_read_sheet_and_shared_strings(archive))
    except (
        zipfile.BadZipFile,
        zlib.error,
        EOFError,
        RuntimeError,
        LookupError,
        ValueError,
    ) as error:
        raise UnreadableFileError(f"not a workbook: {error}") from error
    widths = {row_number: max(cells, default=0) for row_number, cells in rows.items()}
    widths[1] = max(widths.values())
    return [
        (
            row_number - 1,
            [cells.get(column) for column in range(1, widths[row_number] + 1)],
        )
        for row_number, cells in rows.items()
    ]


def _read_sheet_and_shared_strings(
    archive: zipfile.ZipFile,
) -> tuple[Element, list[str]]:
    def read_part(name: str) -> Element:
        return parse_xml(
            archive.read(posixpath.normpath(posixpath.join("/xl", name))[1:])
        )

    relationships = [rel.attrib for rel in read_part("_rels/workbook.xml.rels")]
    first_sheet = list(read_part("workbook.xml").iter("sheet"))[0]
    rel_id = {name.rpartition(":")[2]: value for name, value in first_sheet.items()}[
        "id"
    ]
    sheet = read_part({rel["Id"]: rel["Target"] for rel in relationships}[rel_id])
    targets_by_type = {
        posixpath.basename(rel.get("Type", "")): rel["Target"] for rel in relationships
    }
    try:
        string_items = read_part(
            targets_by_type.get("sharedStrings", "sharedStrings.xml")
        ).findall("si")
    except KeyError:
        string_items = []
    return sheet, [_read_rich_text(item) for item in string_items]


def _group_cells_by_row(
    sheet: Element, shared_strings: list[str]
) -> dict[int, dict[int, str]]:
    rows = {1: {}}
    row_number = 0
    for row in sheet.iter("row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        for cell in row.findall("c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if text := _read_cell_text(cell, shared_strings):
                rows.setdefault(row_number, {})[column] = text
    return rows


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in re.match("[A-Z]{0,3}", cell_ref).group():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    raw_value = cell.findtext("v")
    if cell_type == "inlineStr":
        return "".join(_read_rich_text(item) for item in cell.findall("is"))
    return (
        shared_strings[int(raw_value)] if raw_value and cell_type == "s" else raw_value
    )


def _read_rich_text(item: Element) -> str:
    runs = [item, *item.findall("r")]
    return "".join(run.findtext("t") or "" for run in runs).strip(" ")
