"""String expressions for names, labels and column headers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike, as_column

# Null placeholder used in exported files and reports.
MISSING = "NA"


def name_key(name: ColumnLike) -> Column:
    """Return the join key for a name: lowercased, with spaces and accents preserved."""
    return F.lower(name)


def full_name_key(first_name: ColumnLike, surname: ColumnLike) -> Column:
    """Return the join key for a full name. If either part is null, the key is null and never matches."""
    return name_key(F.concat(first_name, F.lit(" "), surname))


def split_name(full_name: ColumnLike) -> tuple[Column, Column]:
    """Split a name on non-alphanumeric characters and return the first two tokens."""
    tokens = F.split(full_name, r"[^\p{L}\p{N}]+")
    return F.get(tokens, 0), F.get(tokens, 1)


def strip_tcx_extension(file_name: ColumnLike) -> Column:
    """Return a ride's file name without `.tcx`."""
    return F.replace(file_name, F.lit(".tcx"))


def rider_name(file_name: ColumnLike) -> Column:
    """Extract the rider from `tt_<number>_<Full Name>.tcx`, or the first token of a shorter name."""
    tokens = F.split(strip_tcx_extension(file_name), "_")
    # Keep this non-nullable, or a join on it would make Spark null-check it for every trackpoint.
    return F.coalesce(F.get(tokens, 2), F.get(tokens, 0), F.lit(""))


def concat_label(*parts: ColumnLike) -> Column:
    """Concatenate strings with spaces, rendering nulls as `NA`."""
    return F.concat_ws(" ", *[F.coalesce(part, F.lit(MISSING)) for part in parts])


def missing_as_null(text: ColumnLike) -> Column:
    """Replace empty strings and `NA` with null."""
    text = as_column(text)
    return F.when(~text.isin("", MISSING), text)


def lookup(key: ColumnLike, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map, returning null if it is absent."""
    map_col = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(map_col, as_column(key))


def snake_case(header: ColumnLike) -> Column:
    """Normalize a header to snake_case: `coachNote` to `coach_note`, `% 1RM` to `percent_1rm`.

    A blank header becomes `x`, and a leading digit is prefixed with `x`.
    """
    text = F.replace(F.coalesce(header, F.lit("")), F.lit("%"), F.lit("_percent_"))
    text = F.replace(text, F.lit("#"), F.lit("_number_"))
    text = F.lower(F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", "_"))
    text = F.btrim(F.regexp_replace(text, "[^a-z0-9]+", "_"), F.lit("_"))
    return F.regexp_replace(text, "^(?![a-z])", "x")
