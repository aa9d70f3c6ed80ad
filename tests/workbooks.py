"""Single-process, regex-based reference parser for verifying the production workbook reader."""

import html
import io
import re
import zipfile
from dataclasses import dataclass

import pyarrow.parquet as pq


@dataclass
class Sheet:
    """Cell text keyed by (0-based row, 1-based column), plus normalized column names."""

    cells: dict[tuple[int, int], str]
    names: dict[int, str]


def read_sheets(data_dir: str) -> dict[int, Sheet]:
    """Return the first sheet of every readable workbook, keyed by workbook ID."""
    sheets = {}
    for workbook in pq.read_table(f"{data_dir}/lab_workbooks.parquet").to_pylist():
        content = io.BytesIO(workbook["xlsx_bytes"])
        if zipfile.is_zipfile(content):
            with zipfile.ZipFile(content) as archive:
                cells = _read_cells(
                    {name: archive.read(name).decode() for name in archive.namelist()}
                )
            sheets[workbook["workbook_id"]] = Sheet(cells, _names(cells))
    return sheets


def _read_cells(parts: dict[str, str]) -> dict[tuple[int, int], str]:
    def extract_text(markup: str) -> str:
        return html.unescape(re.sub("<.*?>", "", markup)).strip(" ")

    relationship_id = re.search(r'<sheet [^>]*:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{relationship_id}"[^>]*Target="(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    cells = {}
    for column_letters, row, attributes, body in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        column = sum(
            (ord(letter) - 64) * 26**exponent
            for exponent, letter in enumerate(column_letters[::-1])
        )
        if text := extract_text(
            shared_strings[int(extract_text(body))] if 't="s"' in attributes else body
        ):
            cells[int(row) - 1, column] = text
    return cells


def _names(cells: dict[tuple[int, int], str]) -> dict[int, str]:
    seen, names = [], {}
    for column in range(1, max(column for _, column in cells) + 1):
        header = (
            cells.get((0, column), "")
            .replace("%", " percent ")
            .replace("#", " number ")
        )
        words = re.findall(
            "[a-z0-9]+", re.sub("([a-z])([A-Z])", r"\1 \2", header).lower()
        )
        name = (
            "_".join(words)
            if words and words[0][0].isalpha()
            else "x" + "_".join(words)
        )
        seen.append(name)
        names[column] = name if seen.count(name) == 1 else f"{name}_{seen.count(name)}"
    return names
