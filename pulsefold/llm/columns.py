"""Column expressions for text and text spans.

A span is a struct with a zero-based `start` and an exclusive `end`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike, let

DOCUMENT_KEY = ["id_key", "text_key"]

_MAX_TEXT_LENGTH = 2**31 - 1


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: ColumnLike) -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return null_to_empty(text).cast("binary")


def sanitize_utf8(text: ColumnLike) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def document_key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, used to join results back to their `doc_id` and `text`.

    The keys are never null, distinguish texts that share an ID, and spread duplicate texts across
    partitions.
    """
    return [
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("id_key"),
        F.xxhash64(null_to_empty("text"), F.isnull("doc_id")).alias("text_key"),
    ]


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans and return them in sorted order."""
    # With starts and ends sorted independently, any range from end n to start n + 1 is a gap.
    ends = F.array_prepend(F.sort_array(spans["end"]), -1)
    starts = F.array_append(F.sort_array(spans["start"]), _MAX_TEXT_LENGTH)
    gap_spans = F.filter(
        F.zip_with(ends, starts, span), lambda gap: gap["start"] < gap["end"]
    )

    def spans_between(gaps: Column) -> Column:
        n_spans = F.size(gaps) - 1
        return F.zip_with(
            F.slice(gaps["end"], 1, n_spans), F.slice(gaps["start"], 2, n_spans), span
        )

    return let(gap_spans, spans_between)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged `spans` in a text of the given `length`."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), span
    )
