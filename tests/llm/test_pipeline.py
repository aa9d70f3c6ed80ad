import pytest

import corpus_pipeline
from pulsefold.llm.pieces import Tokenizer
from pulsefold.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from pulsefold.workspace import materialize
from tests.builders import make_df, rows
from tests.llm.corpus import generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(50, 30)
LONG_TEXT = generate_text(1, 30_000)

# The credential is a dummy value used only for testing.
DOCUMENTS = [
    (1, LONG_TEXT, "en", "a", None),
    (2, LONG_TEXT + " thing", "en", "a", None),
    *[(3, generate_text(3, 200, "de"), "de", None, 7)] * 2,
    (4, f"{generate_text(4, 100)} {BENCHMARK_ITEM}", "en", "a", None),
    (5, f"{generate_text(5, 100)} password: opensesame", "en", "a", 0),
    (6, "12 34 !!", "en", "a", 8),
    (7, None, None, None, None),
    (None, generate_text(8, 100, "de"), None, "b", None),
]


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    for name, records in (
        ("documents", DOCUMENTS),
        ("benchmark", [(1, BENCHMARK_ITEM), (None, None)]),
    ):
        make_df(spark, SCHEMAS[name], records).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, corpus_dir):
    result = corpus_pipeline.run(spark, corpus_dir)
    assert rows(result, "doc_id", "lang", Tokenizer(spark).decode("ids")) == [
        (None, "de", generate_text(8, 100, "de")),
        (1, "en", LONG_TEXT),
        (3, "de", generate_text(3, 200, "de")),
        (5, "en", f"{generate_text(5, 100)} [SECRET]"),
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 1, 2, 3, 3, 4, 5]),
        ("near_dedup", [None, 1, 3, 4, 5, 6, 7]),
        ("decontamination", [None, 1, 2, 3, 3, 5, 6, 7]),
        ("secret_redaction", [None, 1, 2, 3, 3, 4, 5, 6, 7]),
        ("tokenization", [None, 1, 2, 3, 3, 4, 5, 6, 7]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = make_df(spark, SCHEMAS["documents"], DOCUMENTS)
    result = materialize(stage(spark, with_conflicting_columns(documents), corpus_dir))
    assert [doc_id for (doc_id,) in rows(result, "doc_id")] == kept
    if name != "tokenization":
        assert result.dtypes == documents.select(*DOCUMENT_COLUMNS).dtypes
    assert rows(stage(spark, documents.limit(0), corpus_dir)) == []


def test_language_filter_without_labels_keeps_texts_containing_letters(
    spark, corpus_dir
):
    documents = make_df(spark, SCHEMAS["documents"], [(1, "é"), (2, "1 2"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, documents, corpus_dir)
    assert rows(filtered_df, "doc_id") == [(1,)]


def test_language_filter_drops_scripts_absent_from_labelled_data(spark, corpus_dir):
    records = [
        (1, generate_text(1, 3000), "en"),
        (2, "το νερό είναι κρύο σήμερα " * 20, "el"),
        (3, "κρύο νερό", None),
        (4, "сегодня вода очень холодная " * 20, None),
        (5, "今天的水很冷" * 20, None),
        (6, f"{generate_text(6, 50)} холодная вода", None),
    ]
    documents = make_df(spark, SCHEMAS["documents"], records)
    filtered_df = corpus_pipeline.keep_known_languages(spark, documents, corpus_dir)
    assert rows(filtered_df, "doc_id", "lang") == [
        (1, "en"),
        (2, "el"),
        (3, "el"),
        (6, "en"),
    ]
