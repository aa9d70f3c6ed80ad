"""Prepare training token ids from raw documents: filter, deduplicate, decontaminate, redact, encode.

Each stage consumes the previous stage's output. All but the last return the documents table schema
and drop any other columns. No stage requires ids to be non-null or unique.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.language import identify_language, train_language_model
from pulsefold.llm.leaks import find_leaks, split_benchmark_items
from pulsefold.llm.pieces import Tokenizer, token_count
from pulsefold.llm.secrets import BlobLedger, redact, scan_secrets
from pulsefold.llm.simhash import SimHashConfig, drop_near_duplicates
from pulsefold.llm.tables import DOCUMENT_COLUMNS, read_table
from pulsefold.operators.tuning import spread
from pulsefold.session import build_session
from pulsefold.workspace import materialize_with_cleanup, create_scratch_folder

MIN_LANGUAGE_SCORE = 0.65
MIN_KNOWN_LETTER_RATIO = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the training labels.

    Drops texts that are null, contain no letters, or are mostly in a script that the predicted
    language does not use. A null `lang` is filled with the prediction. If no document is labeled,
    there is no training data, so every text that contains a letter is kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = spread(docs).withColumn(
        "guess", identify_language(spark, model, "text")
    )
    confident = predictions.filter(F.col("guess.score") >= MIN_LANGUAGE_SCORE)
    accepted = confident.filter(F.col("guess.known_letters") >= MIN_KNOWN_LETTER_RATIO)
    return accepted.withColumn("lang", F.coalesce("lang", "guess.language")).drop(
        "guess"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), 3, SimHashConfig(max_distance=2)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    items = split_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    flagged = find_leaks(docs.select(*DOCUMENT_COLUMNS), items)
    return flagged.filter(F.size("leaks") == 0).drop("leaks")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. Other rows are unchanged."""
    ledger = BlobLedger(spark, create_scratch_folder(spark, "ledger"))
    scanned = scan_secrets(docs.select(*DOCUMENT_COLUMNS), ledger)
    redacted = scanned.withColumn("text", redact(F.col("text"), F.col("findings")))
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop("findings")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with packed token `ids` and a token count, treating null text as empty."""
    ids = Tokenizer(spark).encode("text").alias("ids")
    encoded = spread(docs.select(*DOCUMENT_COLUMNS)).select(
        "doc_id", "lang", "source", ids
    )
    return encoded.withColumn("n_tokens", token_count("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_redaction", redact_secrets),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`.

    Each stage's output is materialized as Parquet and deleted once the next stage's is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    """Run the pipeline from a shell or `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
