"""Query an index of test items with each passage of the input texts and verify the candidates."""

import itertools
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsefold.llm.batches import (
    Tokens,
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    ranges,
    find_run_starts,
)
from pulsefold.llm.leaks.index import BlockMaxIndex

# Kana and Han characters are written without spaces, so each one is treated as a word.
_CJK_RANGES = "぀-ヿ㐀-鿿"
_WORD = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")
_WORD_OR_BREAK = re.compile(rf"\n|{_WORD.pattern}")

_UNKNOWN, _BREAK = -1, -2
_WORD_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a passage leaks a test item.

    An item is a candidate if the passage's BM25 score is at least `min_score` times that of the
    item's own text. Overlap is computed separately for the question and the answer, as the fraction
    of words covered by n-grams of length `run_words` that also occur in the passage. Either both
    overlaps must reach `min_overlap`, or a part with at least `telling_words` words must reach
    `telling_overlap`. A missing part has an overlap of 1.

    Items of up to `exact_words` words require an exact match. Items of up to `chance_words` words
    can occur in any text by chance, so they must match the entire text. Items of up to `min_reach`
    words are searched in passages of `3 * min_reach` words; for longer items, the passage length
    doubles as the item length doubles.
    """

    min_score: float = 0.45
    run_words: int = 3
    min_overlap: float = 0.6
    telling_words: int = 13
    telling_overlap: float = 0.9
    exact_words: int = 3
    chance_words: int = 2
    min_reach: int = 64
    block_items: int = 4

    def reach(self, item_length: int) -> int:
        """Return the overlap, in words, between consecutive passages for an item of this length."""
        return self.min_reach << ((item_length - 1) // self.min_reach).bit_length()


class Leak(NamedTuple):
    """A test item found in a text, with the word offset of the matching passage."""

    item_id: int | None
    score: float
    question_overlap: float
    answer_overlap: float
    passage_start: int


class _SizeBucket(NamedTuple):
    """An `index` over consecutive items with the same `reach`, starting at position `first`."""

    reach: int
    first: int
    index: BlockMaxIndex


def words(text: str) -> list[str]:
    """Tokenize text into alphanumeric words after NFKC normalization and case folding."""
    return _WORD.findall(_normalize_text(text))


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


class ItemMatcher:
    """Match texts against test items (`item_id`, `question`, `answer`, `length`, `postings`)."""

    def __init__(self, items: pa.Table, criteria: LeakCriteria):
        self._criteria = criteria
        items = items.sort_by("length")
        self._ids = items["item_id"].to_pylist()
        postings = items["postings"].combine_chunks()
        posting_words, weights = postings.flatten().flatten()
        terms = posting_words.dictionary_encode()
        self._terms = {
            word: term_id for term_id, word in enumerate(terms.dictionary.to_pylist())
        }
        self._terms["\n"] = _BREAK
        parts = items["question"], items["answer"]
        self._parts = [self._as_terms(part, terms.dictionary) for part in parts]

        term_ids = terms.indices.to_numpy()
        item_idx = pc.list_parent_indices(postings).to_numpy()
        reaches = np.array(
            [criteria.reach(length) for length in items["length"].to_pylist()]
        )
        self._classes = []
        for bucket_start in find_run_starts(reaches).tolist():
            in_bucket = reaches[item_idx] == reaches[bucket_start]
            entries = (
                term_ids[in_bucket],
                item_idx[in_bucket] - bucket_start,
                weights.to_numpy()[in_bucket],
            )
            index = BlockMaxIndex(*entries, criteria.block_items, len(terms.dictionary))
            self._classes.append(
                _SizeBucket(int(reaches[bucket_start]), bucket_start, index)
            )

    @staticmethod
    def _as_terms(column: pa.ChunkedArray, vocabulary: pa.Array) -> pa.ListArray:
        word_lists = column.combine_chunks()
        return pa.ListArray.from_arrays(
            word_lists.offsets, pc.index_in(word_lists.values, vocabulary)
        )

    def leaks(self, texts: pa.Array) -> list[list[Leak]]:
        """Return the leaked items for each text, keeping the best-matching passage per item."""
        term_ids, lengths = self._read(texts)
        leaks_by_text = [{} for _ in range(len(texts))]
        for bucket in self._classes:
            for text_idx, item_idx, leak in self._search(bucket, term_ids, lengths):
                best = leaks_by_text[text_idx].get(item_idx, leak)
                leaks_by_text[text_idx][item_idx] = max(
                    best, leak, key=lambda x: sum(x[2:4])
                )
        return [list(leaks.values()) for leaks in leaks_by_text]

    def _search(
        self, bucket: _SizeBucket, term_ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int, Leak]]:
        # Passages overlap by `reach` words, so any item in the bucket fits entirely within one.
        stride = 2 * bucket.reach
        passage_length = 3 * bucket.reach
        passage_counts = -(-np.maximum(lengths - passage_length, 0) // stride) + 1
        text_idx = lengths_to_segment_ids(passage_counts)
        word_offsets = ranges(0, passage_counts) * stride
        starts = lengths_to_offsets(lengths)[text_idx] + word_offsets
        sizes = np.minimum(lengths[text_idx] - word_offsets, passage_length)

        for chunk in chunk_by_size(sizes, _WORD_BATCH_SIZE):
            for query_idx, item_offset, score in self._retrieve(
                bucket, term_ids, starts[chunk], sizes[chunk]
            ):
                passage_idx = chunk.start + query_idx
                item_idx = bucket.first + item_offset
                passage = term_ids[
                    starts[passage_idx] : starts[passage_idx] + sizes[passage_idx]
                ].tolist()
                if overlaps := self._verify(item_idx, passage):
                    leak_fields = (
                        min(score, 1.0),
                        *overlaps,
                        int(word_offsets[passage_idx]),
                    )
                    yield text_idx[passage_idx], item_idx, Leak(
                        self._ids[item_idx], *leak_fields
                    )

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated term IDs of all texts and the word count of each text."""
        tokens = Tokens.of(texts)
        token_words = _WORD_OR_BREAK.findall(_normalize_text(tokens.spelled_out()))
        term_ids = np.fromiter(
            map(self._terms.get, token_words, itertools.repeat(_UNKNOWN)), np.int32
        )
        token_starts = np.flatnonzero(term_ids == _BREAK) + 1
        word_counts = (np.diff(token_starts, append=len(term_ids) + 1) - 1)[
            tokens.index
        ]
        lengths = np.bincount(tokens.text, word_counts, len(texts)).astype(np.int64)
        return term_ids[ranges(token_starts[tokens.index], word_counts)], lengths

    def _retrieve(
        self,
        bucket: _SizeBucket,
        term_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[int, int, float]]:
        query_terms = term_ids[ranges(starts, sizes)]
        pairs = np.sort(
            (lengths_to_segment_ids(sizes) << 32 | query_terms).compress(
                query_terms != _UNKNOWN
            )
        )
        pairs = pairs[find_run_starts(pairs)]
        return bucket.index.search(
            pairs >> 32, pairs & 0xFFFFFFFF, self._criteria.min_score
        )

    def _verify(self, item_idx: int, passage: list[int]) -> list[float] | None:
        """Return the question and answer overlaps if they meet the leak criteria, else None."""
        criteria = self._criteria
        parts = [part[item_idx].values.to_numpy().tolist() for part in self._parts]
        item_terms = parts[0] + parts[1]
        if len(item_terms) <= criteria.chance_words:
            return [1.0, 1.0] if item_terms == passage else None
        if len(item_terms) <= criteria.exact_words:
            return (
                [1.0, 1.0]
                if _overlap_ratio(item_terms, passage, len(item_terms))
                else None
            )
        overlaps = [_overlap_ratio(part, passage, criteria.run_words) for part in parts]
        has_strong_match = any(
            len(part) >= criteria.telling_words and overlap >= criteria.telling_overlap
            for part, overlap in zip(parts, overlaps)
        )
        return (
            overlaps
            if has_strong_match or min(overlaps) >= criteria.min_overlap
            else None
        )


def _overlap_ratio(part: list[int], passage: list[int], ngram_size: int) -> float:
    if not part:
        return 1.0
    n = min(ngram_size, len(part))
    passage_ngrams = set(zip(*(passage[offset:] for offset in range(n))))
    part_ngrams = enumerate(zip(*(part[offset:] for offset in range(n))))
    covered = {
        start + offset
        for start, ngram in part_ngrams
        if ngram in passage_ngrams
        for offset in range(n)
    }
    return len(covered) / len(part)
