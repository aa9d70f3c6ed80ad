"""Single-pass in-memory indexing (SPIMI), following Heinz and Zobel (2003).

Postings are buffered in blocks, spilled as sorted runs, and merged. An index entry holds a `term`
of one `lang`, its document frequency (`documents`), and the `sources` that use it with their
`counts`. Runs are shuffled as pages: rows of consecutive entries from one language and hash shard,
sorted by term.
"""

import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pulsefold.llm.batches import (
    Tokens,
    get_string_buffers,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    ranges,
    find_run_starts,
    chunk_texts,
)

PAGE_SCHEMA = (
    "shard int, lang string, n_terms int, entries array<struct<"
    "term: string, documents: bigint, sources: array<string>, counts: array<bigint>>>"
)

# Separates the language from the term in an entry's sort key. Never occurs in a term.
KEY_SEPARATOR = " "

_PAGE_TERMS = 512
_TERMS_AT_ONCE = 1 << 17
_LOW_32_BITS_MASK = (1 << 32) - 1

# Estimated memory per dictionary entry and per posting, including the arrays used for sorting.
_ENTRY_BYTES, _POSTING_BYTES = 150, 80

# Terms consist of lowercased ASCII letters and any non-ASCII characters.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ")
    for byte in bytes(range(256)).lower()
)


def spill_runs(
    documents: Iterable[pa.RecordBatch], shards: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index `lang`, `source` and `text`, spilling a sorted run when a block hits `block_bytes`."""
    block = _PostingsBlock()
    for batch in documents:
        for chunk in chunk_texts(batch["text"]):
            block.add(batch[chunk])
            if block.size >= block_bytes:
                yield from block.run(shards)
                block = _PostingsBlock()
    yield from block.run(shards)


def merge_runs(
    pages: Iterable[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Merge pages sorted by first key, keeping terms in at least `min_documents` documents."""
    for entries in _iter_merged_entries(pages):
        frequent_entries = entries.filter(
            pc.greater_equal(entries["documents"], min_documents)
        )
        yield from _paginate_entries(
            frequent_entries, np.zeros(frequent_entries.num_rows, np.int32)
        )
        pa.default_memory_pool().release_unused()


class _PostingsBlock:
    """In-memory postings for consecutive documents, with growing term and group dictionaries."""

    def __init__(self):
        self._terms = defaultdict(itertools.count().__next__)
        self._groups = defaultdict(itertools.count().__next__)
        self._postings = []
        self.size = 0

    def add(self, documents: pa.RecordBatch) -> None:
        vocab, token_indices, doc_indices = Tokens.of(
            _normalize_terms(documents["text"])
        )
        prev_dict_size = len(self._terms) + len(self._groups)
        group_keys = zip(documents["lang"].to_pylist(), documents["source"].to_pylist())
        group_ids = np.fromiter(map(self._groups.__getitem__, group_keys), np.int64)
        term_ids = np.fromiter(
            map(self._terms.__getitem__, vocab.to_pylist()), np.int64
        )

        group_order = np.argsort(group_ids, kind="stable")
        occurrences = np.sort(
            term_ids[token_indices] << 32 | np.argsort(group_order)[doc_indices]
        )
        term_doc_starts = find_run_starts(occurrences)
        term_doc_keys = occurrences[term_doc_starts]
        keys = (
            term_doc_keys & ~_LOW_32_BITS_MASK
            | group_ids[group_order][term_doc_keys & _LOW_32_BITS_MASK]
        )
        posting_starts = find_run_starts(keys)
        counts = np.diff(term_doc_starts[posting_starts], append=len(occurrences))
        self._postings.append(
            (keys[posting_starts], counts, np.diff(posting_starts, append=len(keys)))
        )
        n_new_entries = len(self._terms) + len(self._groups) - prev_dict_size
        self.size += (
            vocab.nbytes
            + n_new_entries * _ENTRY_BYTES
            + len(posting_starts) * _POSTING_BYTES
        )

    def run(self, shards: int) -> Iterator[pa.RecordBatch]:
        if not self._terms:
            return
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, self._terms)), np.uint64
        )
        terms = pa.array(list(self._terms))
        shard_ids = (hashes % np.uint64(shards)).astype(np.int32)
        term_order = pc.sort_indices(terms).to_numpy()
        term_ranks = np.argsort(
            term_order[np.argsort(shard_ids[term_order], kind="stable")]
        )
        langs, sources = (
            pa.array(names).dictionary_encode() for names in zip(*self._groups)
        )

        keys, counts, doc_freqs = map(np.concatenate, zip(*self._postings))
        lang_ids = langs.indices.to_numpy().astype(np.int64)
        sort_keys = lang_ids[keys & _LOW_32_BITS_MASK] << 32 | term_ranks[keys >> 32]
        order = np.argsort(sort_keys)
        keys = keys[order]
        entry_starts = find_run_starts(sort_keys[order])
        entries = _build_entries(
            langs.take(keys[entry_starts] & _LOW_32_BITS_MASK).dictionary_decode(),
            terms.take(keys[entry_starts] >> 32),
            np.add.reduceat(doc_freqs[order], entry_starts),
            lengths_to_segment_ids(np.diff(entry_starts, append=len(keys))),
            sources.take(keys & _LOW_32_BITS_MASK),
            counts[order],
        )
        yield from _paginate_entries(entries, shard_ids[keys[entry_starts] >> 32])
        pa.default_memory_pool().release_unused()


def _normalize_terms(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace all other ASCII characters with spaces."""
    data, offsets = get_string_buffers(texts)
    buffers = map(
        pa.py_buffer,
        (offsets.astype(np.int32), data.tobytes().translate(_TERM_TRANSLATION_TABLE)),
    )
    return pa.StringArray.from_buffers(len(texts), *buffers)


def _build_entries(
    lang: pa.Array,
    term: pa.Array,
    documents: np.ndarray,
    entry_ids: np.ndarray,
    sources: pa.DictionaryArray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build index entries with their postings lists, summing counts by entry ID and source."""
    keys = entry_ids << 32 | sources.indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    posting_starts = find_run_starts(keys[order])
    offsets = lengths_to_offsets(np.bincount(entry_ids[order[posting_starts]]))
    source_names = sources.take(order[posting_starts]).dictionary_decode()
    return pa.record_batch(
        {
            "lang": lang,
            "term": term,
            "documents": documents,
            "sources": pa.ListArray.from_arrays(offsets, source_names),
            "counts": pa.ListArray.from_arrays(
                offsets, np.add.reduceat(counts[order], posting_starts)
            ),
        }
    )


def _paginate_entries(
    entries: pa.RecordBatch, shard: np.ndarray
) -> Iterator[pa.RecordBatch]:
    segment_starts = find_run_starts(
        entries["lang"].dictionary_encode().indices.to_numpy(), shard
    )
    page_starts = np.flatnonzero(
        ranges(0, np.diff(segment_starts, append=len(shard))) % _PAGE_TERMS == 0
    )
    offsets = np.append(page_starts, len(shard)).astype(np.int32)
    page_entries = pa.ListArray.from_arrays(
        offsets, entries.drop_columns("lang").to_struct_array()
    )
    pages = pa.record_batch(
        {
            "shard": shard[page_starts],
            "lang": entries["lang"].take(page_starts),
            "n_terms": np.diff(offsets),
            "entries": page_entries,
        }
    )
    for chunk in chunk_by_size(np.diff(offsets), _TERMS_AT_ONCE):
        yield pages[chunk]


def _iter_merged_entries(pages: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield merged entries as soon as no later page can contain their keys."""
    pending = []
    for batch in pages:
        for chunk in chunk_by_size(batch["n_terms"].to_numpy(), _TERMS_AT_ONCE):
            lang, page_sizes, page_entries = (
                batch[chunk].select(["lang", "n_terms", "entries"]).columns
            )
            incoming = pa.RecordBatch.from_struct_array(page_entries.flatten())
            incoming = incoming.add_column(
                0, "lang", lang.take(lengths_to_segment_ids(page_sizes.to_numpy()))
            )
            run_lengths = [*(run.num_rows for run in pending), *page_sizes.to_pylist()]
            merged, n_complete = _merge(
                pa.concat_batches([*pending, incoming]), run_lengths
            )
            yield merged[:n_complete]
            pending = [merged[n_complete:].cast(incoming.schema)]
    yield from pending


def _merge(runs: pa.RecordBatch, run_lengths: list[int]) -> tuple[pa.RecordBatch, int]:
    """Merge concatenated sorted runs with a k-way heap merge.

    Returns the merged entries and how many of them sort before the last run's first key.
    """
    keys = pc.binary_join_element_wise(runs["lang"], runs["term"], KEY_SEPARATOR).cast(
        pa.binary()
    )
    key_list = keys.to_pylist()
    offsets = lengths_to_offsets(run_lengths).tolist()
    cursors = (
        zip(key_list[start:end], itertools.count(start))
        for start, end in itertools.pairwise(offsets)
    )
    order = np.fromiter(map(itemgetter(1), heapq.merge(*cursors)), np.int64)

    merged, keys = runs.take(order), keys.take(order)
    is_first = np.append(
        True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
    )
    entry_starts = np.flatnonzero(is_first)
    entry_ids = np.cumsum(is_first) - 1
    combined = _build_entries(
        merged["lang"].take(entry_starts),
        merged["term"].take(entry_starts),
        np.add.reduceat(merged["documents"].to_numpy(), entry_starts),
        entry_ids[pc.list_parent_indices(merged["counts"]).to_numpy()],
        merged["sources"].flatten().dictionary_encode(),
        merged["counts"].flatten().to_numpy(),
    )
    return combined, int(entry_ids[order == offsets[-2]][0])
