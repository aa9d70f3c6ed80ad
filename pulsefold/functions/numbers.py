"""Parse numbers from strings and format them for display."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike, as_column

_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER = rf"^ *+[+-]?{_DIGITS}(?:[eE][+-]?[0-9]++)? *+\z"
_CENSORED_DECIMAL = rf"^[<>]? *+(-?{_DIGITS}) *+\z"

# Fast path: nearly every lab result matches this pattern and only needs a cast.
_SHORT_DECIMAL = r"^[0-9]{1,14}+(?:\.[0-9]{1,4}+)?+\z"

# Enough optional decimal places to represent the smallest double.
_PLAIN_FORMAT = "0." + "#" * 340


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity returns finite values unchanged and NaN otherwise. Unlike `when`, this
    # evaluates an expensive argument only once.
    return F.nanvl(as_column(value) % math.inf, F.lit(None))


def parse_number(text: ColumnLike) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces, or return null.

    A plain cast would also accept `NaN`, `5d` and hexadecimal.
    """
    text = as_column(text)
    number = F.when(text.rlike(_NUMBER), text).try_cast("double")
    return finite(number)


def extract_numeric(text: ColumnLike) -> Column:
    """Extract the number from annotated text: `<0.4` is 0.4, `101 *` is 101 and `1-2` is null."""
    stripped = F.regexp_replace(text, "[^0-9.-]+", "")
    return finite(_clean_unless_short_decimal(text, stripped).try_cast("double"))


def parse_censored_decimal(text: ColumnLike) -> Column:
    """Parse a plain decimal with an optional `<` or `>` prefix, rounded half-even to two places."""
    digits = F.regexp_extract(text, _CENSORED_DECIMAL, 1)
    # Beyond the third decimal place, it only matters whether any digit is non-zero. Collapse those
    # digits into one sticky digit so the cast cannot create a false tie through double rounding.
    four_places = F.regexp_replace(digits, r"(?<kept>\.[0-9]{3})0*+[0-9]++", "${kept}1")
    return F.bround(
        _clean_unless_short_decimal(text, four_places).try_cast("decimal(38,4)"), 2
    )


def format_censored_decimal(text: ColumnLike, rounded: ColumnLike) -> Column:
    """Format a `parse_censored_decimal` result with its `<` or `>`, or return `text` if null."""
    text = as_column(text)
    prefix = (
        F.when(text.startswith("<"), "<").when(text.startswith(">"), ">").otherwise("")
    )
    digits = F.rtrim(F.rtrim(as_column(rounded).cast("string"), F.lit("0")), F.lit("."))
    return F.coalesce(F.concat(prefix, digits), text)


def number_text(value: ColumnLike) -> Column:
    """Format a number without trailing zeros or an exponent: `5` and `0.0005`, not `5.0E-4`."""
    zero_normalized = as_column(value) + 0.0
    text = zero_normalized.cast("string")
    fixed_point = F.call_function(
        "format_number", zero_normalized, F.lit(_PLAIN_FORMAT)
    )
    return (
        F.when(text.contains("E"), fixed_point)
        .when(text.endswith(".0"), F.substring_index(text, ".", 1))
        .otherwise(text)
    )


def _clean_unless_short_decimal(text: ColumnLike, cleaned: Column) -> Column:
    """Skip cleaning for short decimals, and null out empty results to avoid a slow failed cast."""
    text = as_column(text)
    return F.when(text.rlike(_SHORT_DECIMAL), text).when(cleaned != "", cleaned)
