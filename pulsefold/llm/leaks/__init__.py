"""Benchmark decontamination: find test items that have leaked into training texts.

Item terms are weighted with BM25 in Spark. The inverted index of items is broadcast to avoid
shuffling the corpus: each task queries it with every passage of its texts and verifies all
candidates. A benchmark too large for one broadcast is sharded, with one corpus scan per shard.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import let
from pulsefold.llm.batches import broadcast, make_chunked_udf
from pulsefold.llm.columns import null_to_empty, sanitize_utf8
from pulsefold.llm.leaks.matching import LeakCriteria, ItemMatcher, words
from pulsefold.operators.tuning import spread
from pulsefold.workspace import materialize

# Standard BM25 parameters for term frequency saturation (k1) and length normalization (b).
_K1, _B = 1.2, 0.75

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, score: double, question_overlap: double, "
    "answer_overlap: double, passage_start: bigint>>"
)
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "score": pa.float64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
    "passage_start": pa.int64(),
}


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`, keeping its `item_id`.

    The split is at the last question mark. If there is none, the question is the first half of the
    words.
    """
    text = null_to_empty("text")

    def split_in_half(tokens: Column) -> Column:
        midpoint = F.ceil(F.size(tokens) / 2).cast("int")
        halves = F.slice(tokens, 1, midpoint), F.slice(tokens, midpoint + 1, midpoint)
        return F.array(*(F.array_join(half, " ") for half in halves))

    question_mark_split = F.split(text, r"\?(?=[^?]*+$)", 2)
    midpoint_split = let(F.regexp_extract_all(text, F.lit(r"\S+"), 0), split_in_half)
    parts = F.when(text.contains("?"), question_mark_split).otherwise(midpoint_split)
    return benchmark.select(
        "item_id", parts[0].alias("question"), parts[1].alias("answer")
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Add a `leaks` column listing the benchmark items found in each row's `text`.

    `items` must have `item_id`, `question` and `answer`. Each leak has the `item_id`, the
    normalized BM25 `score`, the question and answer overlaps, and `passage_start` as a word offset.
    Leaks are sorted by item. Other columns pass through, but an existing `leaks` is overwritten.

    A null text, question or answer is treated as empty. Items are deduplicated, and those with a
    null ID are reported with a null ID. Every item with at least one word is searched for, using a
    passage size that depends only on its own length. Each broadcast holds about `index_words` words
    of items; the number of broadcasts does not affect the results.
    """
    weighted_items = materialize(_weigh(items))
    n_shards = math.ceil(
        (weighted_items.agg(F.sum("length")).first()[0] or 0) / index_words
    )
    result = spread(documents).withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    for shard in range(n_shards):
        shard_items = weighted_items.filter(
            F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard
        ).toArrow()
        if shard_items.num_rows:
            previous = materialize(result) if shard else result
            shard_leaks = _build_leaks_column(
                documents.sparkSession, ItemMatcher(shard_items, criteria)
            )
            result = previous.withColumn(
                "leaks", F.sort_array(F.concat("leaks", shard_leaks))
            )
    return result


def _weigh(items: DataFrame) -> DataFrame:
    """Add each item's `postings`: its BM25 term weights, normalized to sum to 1."""

    @F.arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.array(map(words, texts.to_pylist()), pa.list_(pa.string()))

    token_cols = {
        name: tokenize(sanitize_utf8(name)) for name in ("question", "answer")
    }
    distinct_items = (
        items.select(F.col("item_id").cast("long"), *token_cols)
        .withColumns(token_cols)
        .distinct()
    )
    length = F.size("question") + F.size("answer")
    keyed_items = materialize(
        distinct_items.withColumns(
            {"item": F.monotonically_increasing_id(), "length": length}
        )
    ).filter(F.col("length") > 0)
    n_items, mean_length = keyed_items.agg(F.count("*"), F.avg("length")).first()

    terms = keyed_items.select(
        "item", "length", F.explode(F.concat(*token_cols)).alias("term")
    )
    term_freqs = terms.groupBy("item", "length", "term").agg(F.count("*").alias("uses"))
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    idf = F.log1p((n_items - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = _K1 * (1 - _B + _B * F.col("length") / (mean_length or 1))
    weight = idf * F.col("uses") * (_K1 + 1) / (F.col("uses") + length_norm)
    postings = (
        term_freqs.join(doc_freqs, "term")
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("term", weight.alias("weight"))).alias("postings"),
            F.sum(weight).alias("own_score"),
        )
    )
    normalized_postings = F.transform(
        "postings",
        lambda posting: posting.withField(
            "weight", posting["weight"] / F.col("own_score")
        ),
    )
    return keyed_items.join(postings, "item").withColumn(
        "postings", normalized_postings
    )


def _build_leaks_column(spark: SparkSession, matcher: ItemMatcher) -> Column:
    broadcast_matcher = broadcast(spark, matcher)

    def match_items(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_matcher.value.leaks(texts), pa.list_(pa.struct(_LEAK_FIELDS))
        )

    # Mark as nondeterministic so the optimizer does not duplicate the UDF in downstream filters.
    return make_chunked_udf(match_items, _LEAKS_SCHEMA).asNondeterministic()(
        sanitize_utf8("text")
    )
