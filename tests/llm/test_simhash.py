import itertools
import random

import numpy as np
import pytest
import xxhash

from pulsefold.llm import queries
from pulsefold.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.builders import make_df, sort_nulls_first, rows
from tests.llm.corpus import (
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def close_pairs(fingerprints, max_distance: int = 2):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.mark.parametrize(
    "ring",
    [
        SimHashConfig(),
        SimHashConfig(2, 3),
        SimHashConfig(2, 5),
        SimHashConfig(3, 8),
        SimHashConfig(1, 2),
    ],
    ids=str,
)
def test_every_close_pair_shares_a_key_and_passes_the_chain_filter(ring):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(ring.max_distance + 1)
        for bits in itertools.combinations(range(64), count)
    ]
    differences = np.array(flip_masks, np.uint64)
    detected = set()
    for start, mask in zip(*ring.patterns()):
        same_key_diffs = differences[differences & mask.view(np.uint64) == 0]
        fingerprints = np.column_stack(
            [same_key_diffs, np.zeros_like(same_key_diffs)]
        ).ravel()
        bucket_ends = np.arange(len(fingerprints)) // 2 * 2 + 2
        for left_indices, _ in ring.close_pairs(
            fingerprints, np.full(len(fingerprints), start), bucket_ends
        ):
            detected.update(fingerprints[left_indices].tolist())
    assert detected == set(flip_masks)


def test_linking_matches_all_pairs_components_with_fewer_edges(spark):
    rng, fingerprints = random.Random(0), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(to_signed_int64(value))
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
    fingerprints |= set(range(256))
    edges = rows(
        link_fingerprints(
            make_df(spark, "fingerprint long", zip(fingerprints))
        ).distinct()
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, close_pairs(fingerprints)
    )
    assert len(edges) < len(close_pairs(fingerprints)) / 2


def expected_groups(records: list[tuple]) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in records
    ]
    fingerprints = [value for _, value in doc_fingerprints]
    components = find_connected_components(fingerprints, close_pairs(fingerprints))
    docs_with_ids = [
        (doc_id, value) for doc_id, value in doc_fingerprints if doc_id is not None
    ]
    return sort_nulls_first(
        (
            doc_id,
            fingerprint,
            min(
                (n for n, value in docs_with_ids if value in components[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    )


def test_near_duplicates_query_matches_all_pairs_reference(spark, small_data_dir):
    expected = expected_groups(
        read_table_columns(small_data_dir, "documents", "doc_id", "text")
    )
    assert rows(queries.near_duplicates(spark, small_data_dir)) == [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]


def test_edge_case_rows(spark):
    long_text = generate_text(1, 40_000)
    records = [
        *[(9, None), (8, ""), (7, " \t")],
        *[(6, "Two Words"), (6, "Two Words"), (6, "one"), (5, "two\nwords")],
        *[(None, "É a b"), (None, "é a b"), (4, "é A b")],
        *[(3, long_text), (2, long_text + " more")],
    ]
    documents = with_conflicting_columns(texts(spark, records))
    expected = sort_nulls_first(
        (n, to_signed_int64(value), component_id)
        for n, value, component_id in expected_groups(records)
    )
    groups_df = near_duplicate_groups(documents)
    assert rows(groups_df, "doc_id", "fingerprint", "component_id") == expected
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_nulls_first(
        records[n] for n in (2, 5, 6, 7, 9, 11)
    )
    assert rows(drop_near_duplicates(documents.limit(0))) == []
