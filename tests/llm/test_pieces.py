import hashlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsefold.llm import queries
from pulsefold.llm.pieces import Tokenizer, codec, default_model_path
from tests.builders import sort_nulls_first, rows
from tests.llm.corpus import (
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def pieces():
    return codec.PieceCodec.load(default_model_path())


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(processor, text: str | bytes | None) -> list[int]:
    return processor.encode(text or "", add_bos=True, add_eos=True)


FRAGMENTS = [
    " ",
    "   ",
    " " * 15,
    "\n",
    "\r",
    *"▁ the ing aa = -- . 1 é 数据 я".split(),
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_encode_matches_sentencepiece(library, pieces, text):
    assert pieces.encode(text.encode()) == pack_token_ids(
        reference_token_ids(library, text)
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.binary(max_size=12))
def test_encode_matches_sentencepiece_on_invalid_utf8(library, pieces, data):
    assert pieces.encode(data) == pack_token_ids(reference_token_ids(library, data))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.integers(0, 300), st.sampled_from([1, 2, 35, 28705])), max_size=8
    )
)
def test_decode_matches_sentencepiece(library, pieces, ids):
    assert pieces.decode(pack_token_ids(ids)) == library.decode(ids)


def test_encodes_concatenated_pieces_and_long_runs_with_small_cache(
    library, pieces, monkeypatch
):
    monkeypatch.setattr(codec, "_CACHE_ENTRIES", 100)
    rng = np.random.default_rng(0)
    concatenated = "".join(
        library.id_to_piece(rng.integers(259, 32000, 20_000).tolist())
    )
    spaces = "x".join(" " * count for count in range(70))
    for text in (
        concatenated,
        concatenated.replace("▁", ""),
        spaces,
        "a" * 30_001,
        " " * 3003,
        "-" * 3001,
    ):
        assert pieces.encode(text.encode()) == pack_token_ids(
            reference_token_ids(library, text)
        )


def test_handles_edge_case_rows(spark, library):
    records = [
        (1, None),
        (2, ""),
        (None, " <s>\x00😀"),
        (3, "a▁b"),
        (3, "a▁b"),
        (4, generate_text(1, 50_000)),
    ]
    documents = with_conflicting_columns(texts(spark, records))
    tokenizer = Tokenizer(spark)
    encoded = documents.withColumn("ids", tokenizer.encode("text"))
    expected = [(n, reference_token_ids(library, text)) for n, text in records]
    assert rows(encoded, "doc_id", "ids", tokenizer.decode("ids")) == sort_nulls_first(
        (n, pack_token_ids(ids), library.decode(ids)) for n, ids in expected
    )
    assert rows(documents.limit(1), tokenizer.decode(F.lit(None).cast("binary"))) == [
        ("",)
    ]
    assert rows(documents.limit(0), tokenizer.round_trip("text")) == []


def test_document_tokens_match_sentencepiece(spark, library, data_dir):
    expected = []
    for doc_id, text in read_table_columns(data_dir, "documents", "doc_id", "text"):
        ids = reference_token_ids(library, text)
        outputs = pack_token_ids(ids), library.decode(ids).encode()
        digests = [hashlib.sha256(output).hexdigest() for output in outputs]
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.document_tokens(spark, data_dir)) == expected
