"""Find words at edit distance 1 using an equi-join instead of pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.operators.tuning import repartition_for_fan_out

# Substitution patterns are tagged with a 1-based position, so they never collide with these.
_EDIT_MISSING_CHAR = 0
_EDIT_EXTRA_CHAR = -1

_PATTERN_KEYS = ["edit", "rest"]


def one_edit_candidates(
    unknown_df: DataFrame, known_df: DataFrame, word_col: str
) -> DataFrame:
    """Count the known words one insertion, deletion or substitution away from each unknown word.

    The inputs must be disjoint and unique on `word_col`. Returns `word_col`, `candidates` and
    `suggestion` (the first candidate by code point) for words with at least one candidate.

    Two words are one edit apart if and only if they share a deletion pattern, and then they share
    exactly one. Known words can therefore be pre-aggregated by pattern, which avoids join fan-out
    however many words share a pattern.
    """
    unknown_patterns_df = _generate_deletion_patterns(
        unknown_df, word_col, _EDIT_MISSING_CHAR, _EDIT_EXTRA_CHAR
    )
    known_patterns_df = (
        _generate_deletion_patterns(
            known_df, word_col, _EDIT_EXTRA_CHAR, _EDIT_MISSING_CHAR
        )
        .join(
            unknown_patterns_df.select(*_PATTERN_KEYS).distinct().hint("shuffle_hash"),
            _PATTERN_KEYS,
            "semi",
        )
        .groupBy(*_PATTERN_KEYS)
        .agg(F.count("*").alias("words"), F.min(word_col).alias("first_word"))
    )
    return (
        unknown_patterns_df.join(known_patterns_df.hint("shuffle_hash"), _PATTERN_KEYS)
        .groupBy(word_col)
        .agg(
            F.sum("words").alias("candidates"), F.min("first_word").alias("suggestion")
        )
    )


def _generate_deletion_patterns(
    words_df: DataFrame, word_col: str, edit_if_shorter: int, edit_if_longer: int
) -> DataFrame:
    """Emit each word and its single-character deletions as `rest`, tagged with an `edit` code."""
    position = F.col("position")
    # Deleting either of two identical adjacent characters gives the same string; count it once.
    is_run_start = (position == 1) | (
        F.substr(word_col, position, F.lit(1))
        != F.substr(word_col, position - 1, F.lit(1))
    )
    edits = (
        F.when(position > F.length(word_col), F.array(F.lit(edit_if_shorter)))
        .when(is_run_start, F.array(position, F.lit(edit_if_longer)))
        .otherwise(F.array(position))
    )
    return (
        repartition_for_fan_out(words_df.select(word_col))
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length(word_col) + 1)))
        .select(
            word_col,
            F.overlay(word_col, F.lit(""), position, 1).alias("rest"),
            F.explode(edits).alias("edit"),
        )
    )
