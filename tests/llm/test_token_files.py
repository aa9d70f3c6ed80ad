import json
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from pulsefold.llm import queries, token_files
from pulsefold.llm.token_files import (
    Vocabulary,
    encoder,
    read_token_files,
    write_token_files,
)
from pulsefold.llm.token_files.order import in_shards
from pulsefold.llm.token_files.shards import Shard
from tests.builders import lost_while_writing, sort_nulls_first, rows
from tests.llm.corpus import (
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)

VOCABULARY = Vocabulary.load("word_bpe_49k.json", 1)
REFERENCE_TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)


def reference_token_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER, end_id: int = 1
) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def word_encoder() -> encoder.CachingEncoder:
    return encoder.CachingEncoder(VOCABULARY)


EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 \x00́ΣİeA'sl1.",
    "<|endoftext|>",
    "<|",
    "😀",
    "한",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, batch):
    assert word_encoder._by_word
    ids, lengths = word_encoder.encode(pa.array(batch))
    expected = [reference_token_ids(text) for text in batch]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_single_character_words_match_reference_tokenizer(word_encoder):
    code_points = [*range(0xD800), *range(0xE000, 0x12000)]
    batch = [
        " ".join(map(chr, code_points[i : i + 64]))
        for i in range(0, len(code_points), 64)
    ]
    expected = [token for text in batch for token in reference_token_ids(text)]
    assert word_encoder.encode(pa.array(batch))[0].tolist() == expected


def test_fast_paths_are_used_only_when_token_ids_match(word_encoder):
    definition = json.dumps({**json.loads(VOCABULARY.definition), "normalizer": None})
    cased_encoder = encoder.CachingEncoder(Vocabulary(definition, 1))
    text = "Capitals STAY here"
    assert (
        len(set(word_encoder._by_word)) == 3 and len(set(cased_encoder._by_word)) == 1
    )
    expected = reference_token_ids(text, Tokenizer.from_str(definition))
    assert cased_encoder.encode(pa.array([text]))[0].tolist() == expected


def test_full_word_cache_does_not_change_output(monkeypatch):
    monkeypatch.setattr(encoder, "_CACHE_BYTES", 1)
    small_cache_encoder = encoder.CachingEncoder(VOCABULARY)
    text = generate_text(1, 2000)
    for _ in range(2):
        assert small_cache_encoder.encode(pa.array([text]))[
            0
        ].tolist() == reference_token_ids(text)


def test_supports_whitespace_preserving_tokenizer_and_32_bit_ids(spark, tmp_path):
    vocabulary = Vocabulary.load("byte_bpe_50k.json", 2**32 - 1)
    records = [(1, " two  spaces\n"), (2, generate_text(2, 50)), (3, None)]
    manifest = write_token_files(texts(spark, records), str(tmp_path), vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert set(rows(manifest, "id_bytes")) == {(4,)}
    assert rows(read_token_files(spark, str(tmp_path)), "doc_id", "ids") == [
        (n, pack_token_ids(reference_token_ids(text, tokenizer, vocabulary.end_id)))
        for n, text in records
    ]


def test_shards_are_raw_arrays_with_contiguous_base_offsets(spark, tmp_path):
    records = [(7 * n % 300 - 20, generate_text(n, n % 40)) for n in range(300)]
    manifest = (
        write_token_files(texts(spark, records), str(tmp_path), VOCABULARY)
        .sort("shard")
        .toArrow()
    )
    expected = [reference_token_ids(text) for _, text in sorted(records)]

    def memmap_shards(suffix: str, dtype: str) -> list[np.ndarray]:
        return [
            np.memmap(path, dtype, "r") for path in sorted(tmp_path.glob(f"*.{suffix}"))
        ]

    base_offsets = manifest["first_token"].to_pylist()
    starts = [
        base + offsets[:-1]
        for base, offsets in zip(base_offsets, memmap_shards("offsets", "<u8"))
    ]
    assert len(base_offsets) == 3
    assert np.concatenate(memmap_shards("ids", "<u2")).tolist() == sum(expected, [])
    assert np.concatenate(memmap_shards("docs", "<i8")).tolist() == list(
        range(-20, 280)
    )
    assert (
        np.concatenate(starts).tolist()
        == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    )
    assert set(np.subtract(manifest["first_document"], manifest["first_doc_id"])) == {
        20
    }

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(texts(spark, records), str(tmp_path), VOCABULARY)
    (tmp_path / "00000000.ids").write_bytes(b"cut")
    with pytest.raises(OSError, match="manifest"):
        Shard(tmp_path.as_uri(), manifest.to_pylist()[0])


def write_and_read_parquet(spark, directory, partitions: list[list[tuple]]):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    directory.mkdir()
    for index, partition in enumerate(partitions):
        pq.write_table(
            pa.table(list(zip(*partition)), schema=schema),
            directory / f"{index}.parquet",
        )
    return spark.read.parquet(str(directory))


def make_range_partitions() -> list[list[tuple]]:
    range_starts = (30, -10, 70, 0, 50, 20, 90, 60)
    return [
        [(n, generate_text(n + 10, n % 7)) for n in range(start + 9, start - 1, -1)]
        for start in range_starts
    ]


@pytest.mark.parametrize(
    ("added", "stays"),
    [
        ([], True),
        ([(35, "a repeated id"), (40, None)], True),
        ([(29, "an id that another file has")], False),
        ([(None, "no id")], False),
        ([(35, "most of the rows")] * 200, False),
    ],
)
def test_range_partitioned_files_are_encoded_without_shuffle(
    spark, tmp_path, added, stays
):
    first_partition, *other_partitions = make_range_partitions()
    documents = write_and_read_parquet(
        spark, tmp_path / "texts", [first_partition + added, *other_partitions]
    ).coalesce(2)
    plan = (
        in_shards(documents, 1 << 20)
        .rows._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert ("Exchange" not in plan) == stays

    manifest = write_token_files(documents, str(tmp_path / "a"), VOCABULARY)
    write_token_files(documents.repartition(3, "text"), str(tmp_path / "b"), VOCABULARY)
    actual, shuffled = (
        rows(read_token_files(spark, str(tmp_path / name))) for name in "ab"
    )
    assert actual == shuffled and len(actual) == 80 + len(added)
    if stays:
        starts = [-10, 0, 20, 30, 50, 60, 70, 90]
        assert rows(manifest, "shard", "first_doc_id") == list(enumerate(starts))


def test_partitioning_change_between_reads_aborts_write_and_allows_retry(
    spark, tmp_path, monkeypatch
):
    documents = write_and_read_parquet(
        spark, tmp_path / "texts", make_range_partitions()
    )
    output_dir = str(tmp_path / "ids")
    sharded = in_shards(documents, 1 << 20)
    repartitioned = sharded._replace(
        rows=sharded.rows.repartition(2).sortWithinPartitions("doc_id")
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="moved between reads"
    ):
        patch.setattr(token_files, "in_shards", lambda *_: repartitioned)
        write_token_files(documents, output_dir, VOCABULARY)
    write_token_files(documents, output_dir, VOCABULARY)
    assert read_token_files(spark, output_dir).count() == 80


def test_partial_shard_from_failed_task_is_never_read(spark, tmp_path):
    records = [(n, generate_text(n, 20)) for n in range(30)]
    with lost_while_writing(token_files.shards):
        write_token_files(texts(spark, records), str(tmp_path), VOCABULARY)
    assert not list(tmp_path.glob("*.ids"))

    write_token_files(texts(spark, records), str(tmp_path), VOCABULARY)
    actual = rows(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
    assert actual == [
        (n, pack_token_ids(reference_token_ids(text))) for n, text in records
    ]


def test_edge_case_rows(spark, tmp_path):
    records = [
        (5, None),
        (4, ""),
        (None, "no id"),
        (0, " \n"),
        *[(3, "twice")] * 2,
        (3, "same id"),
    ]
    records += [(2, generate_text(1, 400_000)), (1, "x" * 5000)]
    documents = with_conflicting_columns(texts(spark, records))
    write_token_files(documents, str(tmp_path / "odd"), VOCABULARY)
    tokens_df = read_token_files(spark, str(tmp_path / "odd"))
    actual = rows(tokens_df, "start", "n_tokens", "doc_id", "ids")
    starts, lengths, doc_ids, _ = zip(*actual)
    assert doc_ids == (None, 0, 1, 2, 3, 3, 3, 4, 5)
    assert list(starts) == np.cumsum([0, *lengths[:-1]]).tolist()
    expected = sort_nulls_first(
        (doc_id, pack_token_ids(reference_token_ids(text))) for doc_id, text in records
    )
    assert sort_nulls_first(row[2:] for row in actual) == expected

    assert (
        rows(write_token_files(documents.limit(0), str(tmp_path / "none"), VOCABULARY))
        == []
    )
    assert rows(read_token_files(spark, str(tmp_path / "none"))) == []


def test_stored_token_ids_query_matches_reference_tokenizer(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_columns(data_dir, "documents", "doc_id", "text")
    ):
        ids = reference_token_ids(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert rows(queries.stored_token_ids(spark, data_dir)) == expected
