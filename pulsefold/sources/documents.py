"""Apply a per-file parser to a DataFrame of files, returning unreadable files as error rows."""

from collections.abc import Callable, Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PROBLEM_COLUMN = "problem"

_ROWS_PER_BATCH = 10_000


class UnreadableFileError(ValueError):
    """Raised when a file cannot be parsed in the expected format."""


def parse_xml(document: str | bytes) -> Element:
    """Parse well-formed XML into an element tree, stripping namespace prefixes from tags."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except (expat.ExpatError, LookupError, ValueError) as error:
        raise UnreadableFileError(f"ill-formed XML: {error}") from error
    root = builder.close()
    for element in root.iter():
        if ":" in element.tag:
            element.tag = element.tag.rpartition(":")[2]
    return root


def parse_files(
    files: DataFrame,
    content_col: str,
    parser: Callable[[str | bytes], list[tuple]],
    schema: str,
) -> DataFrame:
    """Explode `content_col` into the rows that `parser` returns for it, typed by `schema`.

    If the content is null or `parser` raises `UnreadableFileError`, the file yields one row of
    nulls with the reason in `problem`. One pass thus produces the data and the quarantine list.
    """
    passthrough_cols = [name for name in files.columns if name != content_col]
    parsed_schema = StructType.fromDDL(f"{schema}, {PROBLEM_COLUMN} string")
    row_type = pa.struct(list(to_arrow_schema(parsed_schema))[:-1])

    def try_parse(document: str | bytes | None) -> tuple[list, str | None]:
        if document is None:
            return [None], "no content"
        try:
            return parser(document), None
        except UnreadableFileError as error:
            return [None], str(error)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, row_counts, problems = [], [], []
            for num_parsed, document in enumerate(batch[content_col], start=1):
                new_rows, problem = try_parse(document.as_py())
                rows += new_rows
                row_counts.append(len(new_rows))
                problems.append(problem)
                if len(rows) >= _ROWS_PER_BATCH or num_parsed == len(batch):
                    file_indices = np.repeat(np.arange(len(row_counts)), row_counts)
                    columns = [
                        *batch.select(passthrough_cols)
                        .slice(num_parsed - len(row_counts))
                        .take(file_indices)
                        .columns,
                        *pa.array(rows, row_type).flatten(),
                        pa.array(problems, pa.string()).take(file_indices),
                    ]
                    yield pa.record_batch(
                        columns, names=[*passthrough_cols, *parsed_schema.names]
                    )
                    rows, row_counts, problems = [], [], []

    return files.mapInArrow(
        parse_batches,
        StructType([*files.select(*passthrough_cols).schema, *parsed_schema]),
    )
