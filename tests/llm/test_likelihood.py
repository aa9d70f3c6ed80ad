import itertools
import math
import zlib
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsefold.llm import likelihood, queries
from pulsefold.llm.likelihood import LikelihoodConfig, hmm, score_documents, train_model
from pulsefold.llm.likelihood.hmm import HiddenMarkovModel, PackedSequences
from tests.builders import make_df, sort_nulls_first, rows
from tests.llm.corpus import (
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)

SEQUENCES = [[3, 3, 0], [0, 2, 2, 1, 3], [2], [1, 0, 2, 2]]


def make_lockstep(sequences: list[list[int]]) -> PackedSequences:
    return PackedSequences(
        np.concatenate(sequences), np.array([len(sequence) for sequence in sequences])
    )


@pytest.fixture
def model() -> HiddenMarkovModel:
    rng = np.random.default_rng(0)
    state_probs = rng.dirichlet(np.ones(3), 4)
    return HiddenMarkovModel(
        state_probs[0], state_probs[1:], rng.dirichlet(np.ones(4), 3).T
    )


@pytest.mark.parametrize("segment", [1, 2, 3, 100])
def test_forward_backward_matches_sum_over_all_paths(model, monkeypatch, segment):
    monkeypatch.setattr(hmm, "_SEGMENT", segment)
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        weighted_counts, total = np.zeros_like(counts), 0
        for path in itertools.product(range(3), repeat=len(sequence)):
            param_rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            factors = np.vstack([model.start, model.transition, model.emission])[
                param_rows, path * 2
            ]
            np.add.at(weighted_counts, (param_rows, path * 2), factors.prod())
            total += factors.prod()
        likelihoods.append(math.log10(total))
        counts += weighted_counts / total
    assert model.log10_likelihoods(make_lockstep(SEQUENCES)) == pytest.approx(
        likelihoods
    )
    assert model.expected_counts(make_lockstep(SEQUENCES)) == pytest.approx(counts)


def test_distributed_training_matches_local_training(spark):
    masses = np.array([3.0, 2, 4, 3])
    config = LikelihoodConfig(states=3, passes=2)
    expected = HiddenMarkovModel.initial(masses / 12, 3, config.seed)
    for _ in range(2):
        counts = expected.expected_counts(make_lockstep(SEQUENCES))
        expected = HiddenMarkovModel.from_counts(counts, config.backoff * masses)
    packed = [(np.array(sequence, "<u2").tobytes(),) for sequence in SEQUENCES]
    trained = train_model(
        make_df(spark, "symbols binary", packed).repartition(3), masses, config
    )
    assert trained.emission == pytest.approx(expected.emission)
    assert trained.transition == pytest.approx(expected.transition)


def reference_unigram_scores(records: list[tuple], is_held_out) -> list[tuple]:
    tokenized = [
        (n, [*(text or "").encode().lower().split(), None]) for n, text in records
    ]
    counts = Counter(
        token for n, tokens in tokenized if is_held_out(n) is False for token in tokens
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    return sort_nulls_first(
        (
            n,
            is_held_out(n),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens),
        )
        for n, tokens in tokenized
    )


def assert_scores(result, expected: list[tuple]) -> list[tuple]:
    actual = rows(result)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], abs=1e-6
    )
    assert all(-math.inf < row[6] < 0 for row in actual)
    return actual


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    records = read_table_columns(data_dir, "documents", "doc_id", "text")
    expected = reference_unigram_scores(
        records, lambda n: zlib.crc32(str(n).encode()) % 10 == 0
    )
    actual = assert_scores(queries.document_likelihoods(spark, data_dir), expected)
    gain = sum(
        score - baseline for _, held_out, *_, baseline, score in actual if held_out
    )
    assert gain > 0.2 * sum(row[2] for row in actual if row[1])


def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(spark):
    records = [(n, generate_text(n, 30)) for n in range(10, 40)]
    records += [
        (1, None),
        (2, ""),
        (4, " \x0b"),
        *[(5, "É\xa0A É\xa0a")] * 2,
        (None, "th"),
    ]
    records += [(6, generate_text(1, 30_000)), (7, "x" * 5000), (9, "x" * 5000)]
    documents = with_conflicting_columns(texts(spark, records))
    held_out = F.col("doc_id") % 3 == 0
    expected = reference_unigram_scores(
        records, lambda n: n if n is None else n % 3 == 0
    )
    partial_broadcast, full_broadcast = (
        assert_scores(
            score_documents(
                documents, held_out, LikelihoodConfig(2, 1, 5, broadcast_size)
            ),
            expected,
        )
        for broadcast_size in (5, 10_000)
    )
    assert [row[6] for row in partial_broadcast] == pytest.approx(
        [row[6] for row in full_broadcast]
    )


@pytest.mark.parametrize(
    "word_symbols", [50, 10**6], ids=["tied endings", "every word"]
)
def test_score_matches_reference_forward_algorithm(spark, word_symbols):
    records = [(n, generate_text(n, 40)) for n in range(1, 30)] + [
        (30, generate_text(30, 9000)),
        (31, "x" * 99),
    ]
    records += [(32, " ".join(f"w{n}" for n in range(66_000))), (33, None)]
    config = LikelihoodConfig(3, 1, word_symbols, word_symbols)
    with (
        mock.patch.object(
            likelihood, "_encode", wraps=likelihood._encode
        ) as encode_spy,
        mock.patch.object(
            likelihood, "_log_likelihood", wraps=likelihood._log_likelihood
        ) as likelihood_spy,
    ):
        scored = score_documents(
            texts(spark, records), F.col("doc_id") % 3 == 0, config
        )
    vocabulary = encode_spy.call_args.args[1]
    trained = likelihood_spy.call_args.args[1]
    counts = Counter(word for n, text in records if n % 3 for word in text.split())
    end_symbol = 2039
    symbol_by_word = dict(
        zip(vocabulary.words.to_pylist(), range(end_symbol + 1, len(trained.emission)))
    )
    assert (symbol_by_word.keys() == counts.keys()) == (word_symbols > len(counts))

    def emission(word: str) -> np.ndarray:
        symbol = symbol_by_word.get(
            word, int.from_bytes((word * 2).encode()[-2:]) % end_symbol
        )
        return (
            trained.emission[symbol] * (counts[word] + 0.1) / vocabulary.masses[symbol]
        )

    def forward(text: str) -> float:
        state_probs, total = trained.start, 0.0
        for emission_probs in [
            *map(emission, text.split()),
            trained.emission[end_symbol],
        ]:
            joint = state_probs * emission_probs
            total += math.log10(joint.sum())
            state_probs = joint / joint.sum() @ trained.transition
        return total

    actual = [score for _, score in rows(scored, "doc_id", "score")]
    assert actual == pytest.approx(
        [forward(text or "") for _, text in records], rel=1e-9
    )


def test_text_probabilities_sum_to_at_most_one(spark):
    training = [(-n, " ".join("ab"[n % 2] * (n % 3))) for n in range(1, 3001)]
    all_texts = [
        " ".join(p) for size in range(8) for p in itertools.product("ab", repeat=size)
    ]
    documents = texts(spark, [*training, *enumerate(all_texts)])
    scored = score_documents(
        documents, F.col("doc_id") >= 0, LikelihoodConfig(2, 1, 1, 1)
    )
    assert (
        0.85
        < sum(10**score for (score,) in rows(scored.filter("held_out"), "score"))
        <= 1
    )


def test_handles_empty_training_set(spark):
    documents = texts(spark, [(1, "a b"), (2, None)])
    config = LikelihoodConfig(passes=1)
    expected = [(1, True, 3, 0, 0, 0), (2, True, 1, 0, 0, 0)]
    assert_scores(score_documents(documents, F.lit(True), config), expected)
    assert rows(score_documents(documents.limit(0), F.lit(False), config)) == []
