"""Score texts with a hidden Markov language model trained on the corpus itself.

The corpus is scanned twice: once to count words and once to encode each text as packed symbols.
Every Baum-Welch iteration then reads all training texts. Expected counts are summed within each
partition and then across partitions, so only the model, whose size is fixed by the config, is
collected and broadcast.

Frequent words are looked up in a fixed-size broadcast. The remaining words are joined to the full
word count table, which keeps every count exact and avoids join skew from hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm.batches import (
    broadcast,
    get_string_buffers,
    chunk_by_size,
    ranges,
    chunk_texts,
)
from pulsefold.llm.columns import sanitize_utf8
from pulsefold.llm.likelihood.hmm import HiddenMarkovModel, PackedSequences
from pulsefold.llm.likelihood.vocabulary import (
    ENCODED_SCHEMA,
    Vocabulary,
    count_words,
    get_symbol_dtype,
)
from pulsefold.operators.tuning import spread
from pulsefold.workspace import materialize, materialize_with_cleanup

_SYMBOL_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class LikelihoodConfig:
    """Model size and training hyperparameters.

    Up to `word_symbols` frequent words get their own emission probability in each state. It can be
    raised to cover every word, but each task holds a copy of the model, which takes 8 bytes per
    word per state. Emission probabilities of the remaining words are tied by suffix.

    Counts are broadcast for at most `held_words` words, totalling at most `held_bytes`; only these
    words can have their own symbols. `smoothing` is added to every word count. Each state's
    emissions are also smoothed towards the corpus distribution with weight `backoff`, so that no
    state assigns zero probability to a word.
    """

    states: int = 8
    passes: int = 4
    word_symbols: int = 8192
    held_words: int = 1 << 18
    held_bytes: int = 32 << 20
    smoothing: float = 0.1
    backoff: float = 0.01
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.word_symbols <= self.held_words:
            raise ValueError("word_symbols must lie between 0 and held_words")


def score_documents(
    documents: DataFrame,
    held_out: Column,
    config: LikelihoodConfig = LikelihoodConfig(),
) -> DataFrame:
    """Train on the rows where `held_out` is false, then score the `text` of all rows.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (training corpus size) and two log10 probabilities for each row: `base_score` under a smoothed
    unigram model and `score` under the hidden Markov model.

    A null text is treated as empty, so it has only the end-of-text token. Rows with a null
    `held_out` are scored but excluded from training. Duplicate rows are counted each time. With no
    training data, no token is known, `base_score` is 0 and all symbols are equally likely.
    """
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id", held_out.alias("held_out"), sanitize_utf8("text").alias("text")
    )
    train_texts = texts.filter(~F.col("held_out"))
    word_counts = materialize_with_cleanup(
        spark, lambda: count_words(spread(train_texts))
    )
    limits = config.word_symbols, config.held_words, config.held_bytes
    vocabulary = Vocabulary.of(
        word_counts, train_texts.count(), *limits, config.smoothing
    )
    encoded = materialize(_encode(spread(texts), vocabulary))
    model = train_model(encoded.filter(~F.col("held_out")), vocabulary.masses, config)

    scored = encoded.withColumn(
        "log_symbols", _log_likelihood(spark, model, F.col("symbols"))
    )
    joined = scored.join(
        _aggregate_rare_words(encoded, word_counts, config.smoothing), "row", "left"
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    smoothed_total = vocabulary.tokens + config.smoothing * (
        vocabulary.distinct_tokens + 1
    )
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * math.log10(smoothed_total)).alias(
            "base_score"
        ),
        (F.col("log_symbols") + log_counts - F.col("log_masses")).alias("score"),
    )


def train_model(
    sequences: DataFrame, symbol_counts: np.ndarray, config: LikelihoodConfig
) -> HiddenMarkovModel:
    """Run Baum-Welch over the packed `symbols` column, given the corpus-wide `symbol_counts`."""
    model = HiddenMarkovModel.initial(
        symbol_counts / symbol_counts.sum(), config.states, config.seed
    )
    for _ in range(config.passes):
        expected_counts = _compute_expected_counts(sequences, model)
        model = HiddenMarkovModel.from_counts(
            expected_counts, config.backoff * symbol_counts
        )
    return model


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    broadcast_model = broadcast(sequences.sparkSession, model)
    n_states = len(model.start)
    shape = (1 + n_states + len(model.emission), n_states)
    state_columns = [f"state_{state}" for state in range(n_states)]

    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for _, packed_sequences in _by_length(
                batch["symbols"], broadcast_model.value
            ):
                total += broadcast_model.value.expected_counts(packed_sequences)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], ["parameter", *state_columns]
        )

    schema = ", ".join(
        ["parameter bigint", *(f"{name} double" for name in state_columns)]
    )
    partial_counts = sequences.select("symbols").mapInArrow(
        sum_partition_counts, schema
    )
    total_counts = partial_counts.groupBy("parameter").sum(*state_columns).toArrow()
    broadcast_model.unpersist()
    counts = np.zeros(shape)
    counts[total_counts["parameter"].to_numpy()] = np.column_stack(
        total_counts.columns[1:]
    )
    return counts


def _log_likelihood(
    spark: SparkSession, model: HiddenMarkovModel, symbols: Column
) -> Column:
    broadcast_model = broadcast(spark, model)

    @F.arrow_udf("double")
    def score_sequences(packed_symbols: pa.Array) -> pa.Array:
        scores = np.empty(len(packed_symbols))
        for row_idx, packed_sequences in _by_length(
            packed_symbols, broadcast_model.value
        ):
            scores[row_idx] = broadcast_model.value.log10_likelihoods(packed_sequences)
        return pa.array(scores)

    return score_sequences(symbols)


def _by_length(
    packed_symbols: pa.Array, model: HiddenMarkovModel
) -> Iterator[tuple[np.ndarray, PackedSequences]]:
    """Batch sequences by length to minimize time steps in which only a few are still active."""
    data, offsets = get_string_buffers(packed_symbols)
    dtype = get_symbol_dtype(len(model.emission))
    symbols = data.view(dtype)
    offsets = offsets // dtype.itemsize
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    for chunk in chunk_by_size(lengths[order], _SYMBOL_BATCH_SIZE):
        row_idx = order[chunk]
        yield row_idx, PackedSequences(
            symbols[ranges(offsets[row_idx], lengths[row_idx])], lengths[row_idx]
        )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the texts and assign row IDs, which are stable only after materialization."""
    broadcast_vocabulary = broadcast(texts.sparkSession, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                doc_id, held_out, text = batch[chunk].columns
                encoded = broadcast_vocabulary.value.encode(text)
                yield pa.record_batch(
                    {"doc_id": doc_id, "held_out": held_out, **encoded}
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    encoded = texts.mapInArrow(
        encode_partition, f"doc_id {id_type}, held_out boolean, {ENCODED_SCHEMA}"
    )
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _aggregate_rare_words(
    encoded: DataFrame, word_counts: DataFrame, smoothing: float
) -> DataFrame:
    rare_words = encoded.select("row", F.explode("rare_words").alias("word"))
    log_count = F.log10(F.coalesce("n", F.lit(0)) + smoothing)
    grouped = rare_words.join(word_counts, "word", "left").groupBy("row")
    return grouped.agg(
        F.count("n").alias("rare_known"), F.sum(log_count).alias("rare_log_counts")
    )
