"""Equi-join helpers: null-safe joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.operators.tuning import is_broadcastable


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. `how` is `inner`, `left`, `semi` or `anti`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    num_salts: int = 16,
) -> DataFrame:
    """Left-join `lookup_df`, salting the join key to spread each key over `num_salts` tasks.

    Batch joins rely on adaptive query execution to handle skew, but stateful streams run without
    it. The salt is hashed from `salt_cols`, which should vary among rows that share a key.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(num_salts)))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"], "left").drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join `lookup_df` to a batch or streaming `df` whose join key may be skewed."""
    if not df.isStreaming:
        return df.join(lookup_df, key, "left")
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_lookup_join(df, lookup_df, key, salt_cols)
