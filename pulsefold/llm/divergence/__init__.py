"""Chi-square divergence between the term distributions of sources in the same language.

The corpus is indexed in a single pass. Tasks buffer postings up to a memory limit and spill them as
sorted runs. Spark shuffles the pages by hash shard, and a k-way heap merge yields term frequencies.
This limits skew: a frequent term has one entry per run, and a large source spans all shards.

The source-term matrix is sparse, so each pair of sources starts from a baseline score that assumes
neither uses any term. Two corrections are then applied: one for each source's own terms, which only
needs a histogram of its counts, and one for shared terms, computed by streaming their postings.
"""

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsefold.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    ranges,
)
from pulsefold.llm.columns import sanitize_utf8
from pulsefold.llm.divergence.runs import (
    KEY_SEPARATOR,
    PAGE_SCHEMA,
    merge_runs,
    spill_runs,
)
from pulsefold.operators.tuning import spread, task_count
from pulsefold.workspace import materialize, materialize_with_cleanup

_GROUP_KEY = ["lang", "source"]
_PAIR_BATCH_SIZE = 1 << 18

_Integers = TypeVar("_Integers", Column, np.ndarray)
_integer_divide = partial(F.call_function, "div")


@dataclass(frozen=True)
class DivergenceConfig:
    """Minimum document frequency, number of terms to report, and tuning options.

    `block_bytes` is the size at which a task spills its postings, and `shard_bytes` is the input
    size per shard. Neither affects the results.
    """

    min_documents: int = 3
    top_terms: int = 200
    block_bytes: int = 128 << 20
    shard_bytes: int = 32 << 20


def compute_source_divergence(
    documents: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Compare the terms in each `source`'s `text` with other sources and with its `lang` overall.

    Terms are sequences of lowercased ASCII letters and non-ASCII characters. A language's
    vocabulary is the terms found in at least `min_documents` of its rows. A term's frequency in a
    source or language is its add-one smoothed share in parts per billion, rounded down, plus one.
    The divergence of frequency p from q is floor((p - q)^2 / q). All arithmetic is exact.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (by descending value, with ties
    broken by item). Rows with part `pair` give the divergence from each other source, summed over
    the vocabulary. Rows with part `term` give the `top_terms` terms that the source uses and that
    are most overrepresented relative to the language.

    A null text, language or source is treated as empty. Sources with no terms are still compared,
    and every value is 0 if the vocabulary is empty. Duplicate rows count as separate documents.
    Empty input produces empty output.
    """
    index = build_index(documents, config)
    postings = compute_term_frequencies(index)
    histogram = materialize(
        postings.groupBy(*_GROUP_KEY, "count").agg(F.count("*").alias("terms"))
    )
    group_totals = materialize(
        _totals(_select_sanitized_columns(documents), index, histogram)
    )

    pairs = _rank_divergences(
        _compute_pairwise_divergences(group_totals, index, histogram), "pair"
    )
    terms = _rank_divergences(_compute_term_divergences(group_totals, postings), "term")
    return pairs.union(terms.filter(F.col("rank") <= config.top_terms))


def build_index(
    documents: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Materialize an inverted index of each language's vocabulary, as pages of `entries`."""
    shards = task_count(documents, config.shard_bytes)
    block_bytes = config.block_bytes
    min_documents = config.min_documents

    def spill_and_merge() -> DataFrame:
        texts = spread(_select_sanitized_columns(documents))
        runs = texts.mapInArrow(
            lambda batches: spill_runs(batches, shards, block_bytes), PAGE_SCHEMA
        )
        first_key = F.concat_ws(KEY_SEPARATOR, "lang", F.col("entries")[0]["term"])
        pages = runs.repartitionById(shards, "shard").sortWithinPartitions(first_key)
        return pages.mapInArrow(
            lambda batches: merge_runs(batches, min_documents), PAGE_SCHEMA
        ).drop("shard")

    return materialize_with_cleanup(documents.sparkSession, spill_and_merge)


def compute_term_frequencies(index: DataFrame) -> DataFrame:
    """Return the `count` per `lang`, `term` and `source`, with the term's total `lang_count`."""
    lang_count = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda total, count: total + count
    )
    entries = index.select("lang", F.inline("entries")).withColumn(
        "lang_count", lang_count
    )
    postings = F.inline(F.arrays_zip("sources", "counts")).alias("source", "count")
    return entries.select("lang", "term", "lang_count", postings)


def scaled_frequency(
    count: _Integers, total: _Integers, divide: Callable = _integer_divide
) -> _Integers:
    """Return 1 + floor(10^9 * (count + 1) / total), using long division to avoid overflow."""
    quotient, remainder = 0, count + 1
    for _ in range(3):
        quotient = quotient * 1000 + divide(remainder * 1000, total)
        remainder = remainder * 1000 % total
    return quotient + 1


def _chi_square_term(
    p: _Integers, q: _Integers, divide: Callable = _integer_divide
) -> _Integers:
    return divide((p - q) * (p - q), q)


def _select_sanitized_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        *[sanitize_utf8(name).alias(name) for name in (*_GROUP_KEY, "text")]
    )


def _totals(documents: DataFrame, index: DataFrame, histogram: DataFrame) -> DataFrame:
    """Compute each group's smoothed `total` and `lang_total`, and an `unused` term's frequency."""
    zero_counts = documents.select(*_GROUP_KEY, F.lit(0).cast("long").alias("uses"))
    token_counts = histogram.select(*_GROUP_KEY, F.col("count") * F.col("terms"))
    group_counts = (
        zero_counts.union(token_counts)
        .groupBy(*_GROUP_KEY)
        .agg(F.sum("uses").alias("uses"))
    )
    lang_counts = group_counts.groupBy("lang").agg(F.sum("uses").alias("lang_uses"))
    vocab_sizes = index.groupBy("lang").agg(F.sum("n_terms").alias("n_terms"))
    joined = (
        group_counts.join(lang_counts, "lang")
        .join(vocab_sizes, "lang", "left")
        .fillna({"n_terms": 0})
    )
    smoothed = joined.select(
        *_GROUP_KEY,
        "n_terms",
        F.greatest(F.col("uses") + F.col("n_terms"), F.lit(1)).alias("total"),
        (F.col("lang_uses") + F.col("n_terms")).alias("lang_total"),
    )
    return smoothed.withColumn(
        "unused", scaled_frequency(F.lit(0).cast("long"), F.col("total"))
    )


def _compute_term_divergences(
    group_totals: DataFrame, postings: DataFrame
) -> DataFrame:
    frequencies = postings.join(group_totals, _GROUP_KEY).withColumns(
        {
            "p": scaled_frequency(F.col("count"), F.col("total")),
            "q": scaled_frequency(F.col("lang_count"), F.col("lang_total")),
        }
    )
    divergence = _chi_square_term(F.col("p"), F.col("q"))
    return frequencies.filter("p > q").select(
        *_GROUP_KEY, F.col("term").alias("item"), divergence.alias("value")
    )


def _compute_pairwise_divergences(
    group_totals: DataFrame, index: DataFrame, histogram: DataFrame
) -> DataFrame:
    other_sources = group_totals.select(*_GROUP_KEY, "unused").toDF(
        "lang", "item", "item_unused"
    )
    pairs = group_totals.join(other_sources, "lang").filter("source != item")
    p_unused = F.col("unused")
    q_unused = F.col("item_unused")
    baseline = pairs.select(
        *_GROUP_KEY, "item", F.col("n_terms") * _chi_square_term(p_unused, q_unused)
    )

    p = scaled_frequency(F.col("count"), F.col("total"))
    term_count = F.col("terms")
    forward = term_count * (
        _chi_square_term(p, q_unused) - _chi_square_term(p_unused, q_unused)
    )
    reverse = term_count * (
        _chi_square_term(q_unused, p) - _chi_square_term(q_unused, p_unused)
    )
    both_directions = F.stack(
        F.lit(2), "source", "item", forward, "item", "source", reverse
    )
    source_corrections = histogram.join(pairs, _GROUP_KEY).select(
        "lang", both_directions
    )

    # One row per language lists its sources. The output is larger still, as it has every pair.
    source_totals = F.collect_list(F.struct("source", "total")).alias("roster")
    shared_corrections = index.join(
        materialize(group_totals.groupBy("lang").agg(source_totals)), "lang"
    ).mapInArrow(
        _compute_shared_term_corrections,
        "lang string, source string, item string, value bigint",
    )
    contributions = shared_corrections.union(source_corrections).union(baseline)
    return contributions.groupBy(*_GROUP_KEY, "item").agg(F.sum("value").alias("value"))


def _compute_shared_term_corrections(
    pages: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in pages:
        for lang, entries, source_totals in zip(
            batch["lang"], batch["entries"], batch["roster"]
        ):
            source_names, totals = source_totals.values.flatten()
            _, _, sources, counts = entries.values.flatten()
            source_ids = (
                pc.index_in(sources.flatten(), source_names).to_numpy().astype(np.int64)
            )
            postings = (
                source_ids,
                counts.flatten().to_numpy(),
                totals.to_numpy()[source_ids],
            )
            for pair_keys, corrections in _sum_pair_corrections(
                counts.value_lengths().to_numpy(), *postings
            ):
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(pair_keys)),
                        "source": source_names.take(pair_keys >> 32),
                        "item": source_names.take(pair_keys & 0xFFFFFFFF),
                        "value": corrections,
                    }
                )


def _sum_pair_corrections(
    list_lengths: np.ndarray,
    source_ids: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum, per source pair, what shared terms contribute beyond the single-source corrections."""
    freq = scaled_frequency(counts, totals, operator.floordiv)
    unused_freq = scaled_frequency(0, totals, operator.floordiv)
    chi2 = partial(_chi_square_term, divide=operator.floordiv)
    term_ids = lengths_to_segment_ids(list_lengths)
    list_starts = lengths_to_offsets(list_lengths)[term_ids]
    n_pairs = list_lengths[term_ids] - 1
    for chunk in chunk_by_size(n_pairs, _PAIR_BATCH_SIZE):
        left = chunk.start + lengths_to_segment_ids(n_pairs[chunk])
        right = ranges(list_starts[chunk], n_pairs[chunk])
        right += right >= left
        p = freq[left]
        p_unused = unused_freq[left]
        q = freq[right]
        q_unused = unused_freq[right]
        corrections = (
            chi2(p, q)
            - chi2(p, q_unused)
            - chi2(p_unused, q)
            + chi2(p_unused, q_unused)
        )
        table = pa.table(
            {"pair": source_ids[left] << 32 | source_ids[right], "value": corrections}
        )
        sums = table.group_by("pair", use_threads=False).aggregate([("value", "sum")])
        yield sums["pair"].to_numpy(), sums["value_sum"].to_numpy()


def _rank_divergences(divergences: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return divergences.select(
        *_GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
