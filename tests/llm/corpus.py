"""Small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = {
    "en": "th er ing ou wh ea sh ly".split(),
    "de": "sch ung keit ü ein tz pf ä".split(),
    "es": "ción ado ñ ez ll ue mi ó".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key id_key text_key blob rules seen findings leaks guess group fingerprint host recurring "
    "ids size passage bigrams bytes spans anchor copies word n score held_out shard dimensions "
    "hash origin digest chars length place steps node term count item value rank"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate seeded random text with almost no repeated word trigrams."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def texts(spark: SparkSession, records) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns."""
    return make_df(spark, "doc_id long, text string", list(records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_table_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read columns of a Parquet table in `data_dir` as row tuples, without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
