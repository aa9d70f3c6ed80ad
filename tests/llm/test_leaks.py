import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsefold.llm import queries
from pulsefold.llm.leaks import find_leaks, index, split_benchmark_items
from pulsefold.llm.leaks.matching import words
from tests.builders import make_df, rows
from tests.llm.corpus import (
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_items", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [0.1, 0.45, 0.8])
def test_wand_matches_exhaustive_scoring(monkeypatch, block_items, threshold):
    monkeypatch.setattr(index, "_BLOCKS_AT_ONCE", 2000)
    rng = np.random.default_rng(0)
    frequency = 0.9 / np.arange(1, 81) ** 0.6
    weights = (rng.random((70, 80)) < frequency) * rng.random((70, 80))
    weights /= weights.sum(axis=1, keepdims=True)
    query_terms = (rng.random((200, 80)) < rng.random((200, 1))) & weights.any(axis=0)
    item, term = np.nonzero(weights)
    postings = index.BlockMaxIndex(term, item, weights[item, term], block_items)
    hits = sorted(postings.search(*np.nonzero(query_terms), threshold))
    scores = query_terms @ weights.T
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


def test_splits_items_at_last_question_mark_or_in_half(spark):
    records = [(1, "Why? Or how? Thus"), (2, "a b\nc d e"), (3, None)]
    assert rows(
        split_benchmark_items(make_df(spark, "item_id long, text string", records))
    ) == [
        (1, "Why? Or how", " Thus"),
        (2, "a b c", "d e"),
        (3, "", ""),
    ]


@pytest.mark.parametrize(
    "index_words", [10**6, 300], ids=["one index", "three indexes"]
)
def test_detects_leaks_at_any_offset_without_false_positives(spark, index_words):
    items = [
        (n, generate_text(n, 20, "de"), generate_text(100 + n, 8, "de"))
        for n in range(30)
    ]
    question, answer = items[7][1:]
    edited = question.split()
    edited[9] = "other"
    leaked = [
        *(
            f"{generate_text(1, offset)} {question} {answer} {generate_text(2, 300)}"
            for offset in range(0, 300, 7)
        ),
        f"{generate_text(3, 100_000)} {question}\n{answer}",
        f"{question}? {answer}".upper().replace(" ", " | "),
        f"{' '.join(edited)} {answer}",
        f"{question} and no answer",
    ]
    clean = [
        " ".join(sorted(f"{question} {answer}".split())),
        f"{answer} {' '.join(reversed(question.split()))}",
        generate_text(999, 5000, "de"),
    ]
    multi_leak = f"{question} {answer} {generate_text(4, 500)} {items[2][1]} {items[2][2]} {question} {answer}"
    documents = texts(spark, enumerate([*leaked, *clean, multi_leak]))
    result = find_leaks(
        documents, make_df(spark, ITEM_SCHEMA, items), index_words=index_words
    )
    expected = [*[[7]] * len(leaked), *[[]] * len(clean), [2, 7]]
    assert rows(result, "doc_id", "leaks.item_id") == list(enumerate(expected))


def test_score_is_normalized_by_item_bm25_self_score(spark):
    items = make_df(
        spark, ITEM_SCHEMA, [(1, "a b c d d e", None), (2, "a x y z", None)]
    )
    length_norm = 1.2 * (0.25 + 0.75 * 6 / 5)
    idf_common = np.log(1.2)
    idf_rare = np.log(2)
    tf_once = 2.2 / (1 + length_norm)
    tf_twice = 4.4 / (2 + length_norm)
    matched_score = idf_common * tf_once + idf_rare * (2 * tf_once + tf_twice)
    ((leak,),) = rows(
        find_leaks(texts(spark, [(1, "a b c d")]), items), F.col("leaks")[0]
    )
    assert leak["score"] == pytest.approx(
        matched_score / (matched_score + idf_rare * tf_once)
    )
    assert (leak["question_overlap"], leak["answer_overlap"]) == (
        pytest.approx(4 / 6),
        1,
    )


def test_matching_adapts_to_each_item_length(spark):
    item = generate_text(1, 12, "de").split()
    long_item = generate_text(2, 3000, "es")
    scattered = f" {generate_text(3, 600)} ".join(
        " ".join(item[i : i + 3]) for i in range(0, 12, 3)
    )
    inputs = [
        scattered,
        f"{generate_text(4, 9000)} {long_item}",
        "so 17*23? 391, yes no",
        "17 23 or 391",
    ]
    items = [
        (1, " ".join(item), None),
        (2, long_item, None),
        (3, "17*23", "391"),
        (4, "yes", "no"),
    ]
    result = find_leaks(
        texts(spark, enumerate(inputs)), make_df(spark, ITEM_SCHEMA, items)
    )
    assert rows(result, "doc_id", "leaks.item_id") == [
        (0, []),
        (1, [2]),
        (2, [3]),
        (3, []),
    ]


def test_query_matches_brute_force_scoring_and_verification(spark, small_data_dir):
    benchmark = split_benchmark_items(
        spark.read.parquet(f"{small_data_dir}/benchmark.parquet")
    )
    items = {
        n: (words(question), words(answer)) for n, question, answer in rows(benchmark)
    }
    term_freqs = {
        n: Counter(question + answer) for n, (question, answer) in items.items()
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)

    def bm25_weight(tf: Counter, term: str) -> float:
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf * tf[term] / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    def ngram_overlap(part: list[str], passage: list[str]) -> float:
        size = min(3, len(part))
        passage_text = f" {' '.join(passage)} "
        spans = [range(i, i + size) for i in range(len(part) - size + 1)]
        shared = [
            span
            for span in spans
            if f" {' '.join(part[i] for i in span)} " in passage_text
        ]
        return len(set().union(*shared)) / len(part) if part else 1

    def is_leak(n: int, passage: list[str], terms: set[str]) -> bool:
        matched_score = sum(
            weight for term, weight in weights[n].items() if term in terms
        )
        if matched_score < 0.45 * sum(weights[n].values()):
            return False
        overlaps = [(len(part), ngram_overlap(part, passage)) for part in items[n]]
        has_long_match = any(
            size >= 13 and overlap >= 0.9 for size, overlap in overlaps
        )
        return has_long_match or all(overlap >= 0.6 for _, overlap in overlaps)

    weights = {n: {t: bm25_weight(tf, t) for t in tf} for n, tf in term_freqs.items()}
    expected = []
    for doc_id, text in read_table_columns(
        small_data_dir, "documents", "doc_id", "text"
    ):
        tokens = words(text)
        passages = [
            tokens[i : i + 192] for i in range(0, max(len(tokens) - 64, 1), 128)
        ]
        passage_queries = [(passage, set(passage)) for passage in passages]
        expected.append(
            (
                doc_id,
                [
                    n
                    for n in items
                    if any(is_leak(n, *query) for query in passage_queries)
                ],
            )
        )
    actual = rows(
        queries.benchmark_leaks(spark, small_data_dir), "doc_id", "leaks.item_id"
    )
    assert actual == expected and any(leaked for _, leaked in actual)


def test_handles_edge_case_rows(spark):
    item_records = [
        (1, "a b c", "d"),
        (1, "A b c", "d"),
        (None, None, "水是什么"),
        (2, None, None),
    ]
    items = with_conflicting_columns(
        make_df(spark, ITEM_SCHEMA, [*item_records, (3, "yes", "no")])
    )
    records = [
        (1, None),
        (2, ""),
        (3, "a b c d"),
        (3, "a b c d"),
        (None, "问水是什么呢"),
        (4, "yes no"),
    ]
    documents = with_conflicting_columns(texts(spark, records))
    result = find_leaks(documents, items)
    assert result.columns == documents.columns
    assert rows(result, "doc_id", "leaks.item_id") == [
        (None, [None]),
        (1, []),
        (2, []),
        (3, [1]),
        (3, [1]),
        (4, [3]),
    ]
    assert rows(find_leaks(documents, items.limit(0)), "leaks") == [([],)] * 6
    assert rows(find_leaks(documents.limit(0), items)) == []


def test_flagged_documents_agree_with_ngram_overlap(spark, data_dir):
    def four_grams(text: str) -> set[tuple]:
        tokens = words(text)
        return set(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))

    items = {
        n: four_grams(text)
        for n, text in read_table_columns(data_dir, "benchmark", "item_id", "text")
    }
    actual = dict(
        rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "leaks.item_id")
    )
    for doc_id, text in read_table_columns(data_dir, "documents", "doc_id", "text"):
        doc_ngrams = four_grams(text)
        overlaps = {n: len(doc_ngrams & item) / len(item) for n, item in items.items()}
        assert {n for n, overlap in overlaps.items() if overlap > 0.7} <= set(
            actual[doc_id]
        )
        assert all(overlaps[n] > 0.2 for n in actual[doc_id])
    assert any(actual.values())
