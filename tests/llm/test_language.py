import math
import re
from collections import Counter

import pytest

from pulsefold.llm import language, queries
from pulsefold.llm.language import (
    NgramFeaturizer,
    identify_language,
    train_language_model,
)
from tests.builders import make_df, rows
from tests.llm.corpus import (
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


def predict_languages(spark, model, documents) -> list[tuple]:
    predictions = documents.withColumn("guess", identify_language(spark, model, "text"))
    return rows(predictions, "doc_id", "guess.language", "guess.score")


def test_probabilities_match_naive_bayes_without_hashing(spark):
    def ngrams(text: str) -> list[str]:
        padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
        candidates = [
            w[i : i + n]
            for w in padded
            for n in (1, 2, 3)
            for i in range(len(w) - n + 1)
        ]
        return [ngram for ngram in candidates if ngram != " "]

    examples = [("aa", "The cat, the hat"), ("aa", "a cat"), ("bb", "l'été 2 chats")]
    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, examples), NgramFeaturizer(3, 20), smoothing=0.5
    )
    inputs = ["chat", "ÉT a", "at-te 9"]
    for (_, predicted, score), text in zip(
        predict_languages(spark, model, texts(spark, enumerate(inputs))), inputs
    ):
        joint = {}
        for lang, prior in (("aa", 2 / 3), ("bb", 1 / 3)):
            counts = Counter(
                g
                for label, example in examples
                if label == lang
                for g in ngrams(example)
            )
            total = counts.total() + 0.5 * 2**20
            joint[lang] = prior * math.prod(
                (counts[g] + 0.5) / total for g in ngrams(text)
            )
        assert predicted == max(joint, key=joint.get)
        assert score == pytest.approx(max(joint.values()) / sum(joint.values()))


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(read_table_columns(data_dir, "documents", "doc_id", "lang"))
    actual = rows(queries.document_languages(spark, data_dir))
    is_correct = [
        predicted == labels[n]
        for n, held_out, predicted, _ in actual
        if held_out and predicted != "und"
    ]
    assert len(actual) == len(labels) and len(is_correct) > 200
    assert sum(is_correct) / len(is_correct) > 0.95


def test_handles_edge_case_rows(spark):
    examples = [
        ("en", generate_text(1, 300)),
        ("de", generate_text(1, 300, "de")),
        (None, "zzz"),
        ("xx", None),
    ]
    labelled = with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, examples))
    long_text = generate_text(2, 400_000, "de")
    records = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "theing"),
        (4, long_text),
        (4, long_text),
    ]
    documents = with_conflicting_columns(texts(spark, records))
    model = train_language_model(labelled)
    assert predict_languages(spark, model, documents) == [
        (None, "en", pytest.approx(1, abs=0.001)),
        *[(n, "und", 0) for n in (1, 2, 3)],
        *[(4, "de", 1)] * 2,
    ]
    assert predict_languages(spark, model, documents.limit(0)) == []
    untrained = train_language_model(labelled.limit(0))
    assert {row[1:] for row in predict_languages(spark, untrained, documents)} == {
        ("und", 0)
    }


def test_known_letters_ratio_detects_unseen_scripts(spark):
    examples = [("en", generate_text(1, 300)), ("el", "το νερό είναι κρύο " * 50)]
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, examples))
    inputs = [
        "Thing 42",
        "κρύο νερό",
        "вода холодная",
        "水很冷",
        "weathering thing, вечер",
        "",
        None,
    ]
    known_letters = identify_language(spark, model, "text")["known_letters"]
    assert rows(texts(spark, enumerate(inputs)), "doc_id", known_letters) == list(
        enumerate([1, 1, 0, 0, 0.75, 0, 0])
    )


def test_breaks_ties_alphabetically(spark):
    model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert predict_languages(spark, model, texts(spark, [(1, "some")])) == [
        (1, "a", 0.5)
    ]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "_MAX_WEIGHTS", 2 << 16)
    labelled = make_df(spark, LABELLED_SCHEMA, [(lang, "text") for lang in "abc"])
    with pytest.raises(ValueError, match="More than 2 languages"):
        train_language_model(labelled)
