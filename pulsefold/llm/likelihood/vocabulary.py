"""Exact corpus word counts, and the size-limited vocabulary that tasks keep in memory.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
The hidden Markov model emits symbols. The end token and the most frequent words each have a
dedicated symbol. All other words are bucketed by their last two bytes, and split the bucket
symbol's probability in proportion to their counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.llm.batches import (
    Tokens,
    get_string_buffers,
    lengths_to_offsets,
    chunk_texts,
)

ENCODED_SCHEMA = (
    "symbols binary, n_tokens bigint, n_known bigint, log_counts double, log_masses double, "
    "rare_words array<string>"
)

_NUM_SUFFIX_BUCKETS = 2039
_END_SYMBOL = _NUM_SUFFIX_BUCKETS
_BINS_PER_DOUBLING = 16


def get_symbol_dtype(n_symbols: int) -> np.dtype:
    """Return the dtype used to pack texts encoded with `n_symbols` distinct symbols."""
    return np.dtype("<u2" if n_symbols <= 1 << 16 else "<u4")


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return each `word` in the `text` column, with its count `n` and suffix bucket `ending`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                words, word_ids, _ = Tokens.of(pc.ascii_lower(batch["text"][chunk]))
                yield pa.record_batch(
                    {
                        "word": words,
                        "ending": _hash_suffixes(words),
                        "n": np.bincount(word_ids),
                    }
                )

    partial_df = texts_df.select("text").mapInArrow(
        count_partition, "word string, ending int, n bigint"
    )
    return partial_df.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    last_idx = offsets[1:] - 1
    prev_bytes = data[np.maximum(last_idx - 1, offsets[:-1])].astype(np.int32)
    return (prev_bytes * 256 + data[last_idx]) % _NUM_SUFFIX_BUCKETS


def _select_top_words(
    counts_df: DataFrame, max_words: int, max_bytes: int, max_symbols: int
) -> tuple[pa.Table, int]:
    """Return up to `max_words` words, most frequent first, and how many get a dedicated symbol.

    Both cutoffs fall on the edges of narrow frequency bins, of which there are at most a thousand.
    A sort with a limit would instead send that many words from every partition to a single task.
    """
    freq_bin = F.floor(F.log2("n") * _BINS_PER_DOUBLING)
    histogram_df = counts_df.groupBy(freq_bin).agg(
        F.count("*"), F.sum(F.octet_length("word"))
    )
    bins = sorted(histogram_df.collect(), reverse=True)
    cum_words, cum_bytes = (
        lengths_to_offsets([row[column] for row in bins]) for column in (1, 2)
    )
    bin_limit = cum_bytes.searchsorted(max_bytes, "right")
    vocab_bins, symbol_bins = (
        cum_words.searchsorted([max_words, max_symbols], "right").clip(max=bin_limit)
        - 1
    )
    cutoff_bin = bins[vocab_bins][0] if vocab_bins < len(bins) else -1
    words = counts_df.filter(freq_bin > cutoff_bin).toArrow()
    return words.sort_by([("n", "descending"), ("word", "ascending")]), int(
        cum_words[symbol_bins]
    )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent `words` with their `counts`, plus corpus-wide totals.

    A symbol's mass is the smoothed count of its words. Each suffix bucket also reserves mass for
    one unseen word.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int
    smoothing: float

    @classmethod
    def of(
        cls,
        counts_df: DataFrame,
        n_texts: int,
        n_word_symbols: int,
        max_words: int,
        max_bytes: int,
        smoothing: float,
    ) -> "Vocabulary":
        """Build a vocabulary from the materialized output of `count_words` over `n_texts` texts."""
        top_words, n_word_symbols = _select_top_words(
            counts_df, max_words, max_bytes, n_word_symbols
        )
        counts = top_words["n"].to_numpy()
        totals = counts_df.groupBy("ending").agg(F.sum("n"), F.count("*")).toArrow()
        buckets, token_counts, distinct_counts = (
            column.to_numpy() for column in totals.columns
        )

        word_masses = counts[:n_word_symbols] + smoothing
        suffix_masses = np.full(_NUM_SUFFIX_BUCKETS, smoothing)
        suffix_masses[buckets] += token_counts + smoothing * distinct_counts
        np.subtract.at(
            suffix_masses, top_words["ending"].to_numpy()[:n_word_symbols], word_masses
        )
        masses = np.concatenate([suffix_masses, [n_texts + smoothing], word_masses])
        stats = (
            n_texts,
            int(token_counts.sum()) + n_texts,
            int(distinct_counts.sum()) + (n_texts > 0),
        )
        return cls(
            top_words["word"].combine_chunks(), counts, masses, *stats, smoothing
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the `ENCODED_SCHEMA` columns. `n_known` and `log_counts` exclude `rare_words`."""
        words, word_ids, text_ids = Tokens.of(pc.ascii_lower(texts))
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        in_vocab = ranks < len(self.words)
        rank_symbols = _END_SYMBOL + 1 + ranks
        word_symbols = np.where(
            rank_symbols < len(self.masses), rank_symbols, _hash_suffixes(words)
        )
        log_counts = np.log10(np.append(self.counts + self.smoothing, 1)[ranks])

        lengths = np.bincount(text_ids, minlength=len(texts)) + 1
        offsets = lengths_to_offsets(lengths)
        symbols = np.full(offsets[-1], _END_SYMBOL, get_symbol_dtype(len(self.masses)))
        symbols[np.arange(len(word_ids)) + text_ids] = word_symbols[word_ids]
        rare_idx = np.flatnonzero(~in_vocab[word_ids])
        n_rare = np.bincount(text_ids[rare_idx], minlength=len(texts))
        log_end_mass = np.log10(self.masses[_END_SYMBOL])
        return {
            "symbols": pa.array(
                [part.tobytes() for part in np.split(symbols, offsets[1:-1])]
            ),
            "n_tokens": lengths,
            "n_known": lengths - n_rare - (self.texts == 0),
            "log_counts": np.bincount(text_ids, log_counts[word_ids], len(texts))
            + log_end_mass,
            "log_masses": np.add.reduceat(np.log10(self.masses)[symbols], offsets[:-1]),
            "rare_words": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), words.take(word_ids[rare_idx])
            ),
        }
