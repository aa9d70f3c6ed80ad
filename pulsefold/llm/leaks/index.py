"""An inverted index that finds all items above a score threshold using block-max WAND.

See Ding and Suel (2011), "Faster top-k document retrieval using block-max indexes". As in
Dimopoulos, Nepomnyachiy and Suel (2013), blocks are ranges of item IDs, so they are aligned across
posting lists. A block is skipped if the sum of its maximum weights is below the threshold. In the
remaining blocks, cursors advance from pivot to pivot. Queries are processed in vectorized batches.
"""

from collections.abc import Iterator

import numpy as np

from pulsefold.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    chunk_by_size,
    ranges,
    find_run_starts,
)

_BLOCKS_AT_ONCE = 1 << 18

# Tolerance for upper-bound comparisons, so that floating-point error cannot prune a matching item.
_SCORE_TOLERANCE = 1e-6


class BlockMaxIndex:
    """An index of (`term`, `item`, `weight`) postings with each term's maximum weight per block."""

    def __init__(
        self,
        term: np.ndarray,
        item: np.ndarray,
        weight: np.ndarray,
        block_size: int,
        n_terms: int = 0,
    ):
        order = np.lexsort((item, term))
        term = term[order]
        self._item = item[order]
        self._weight = weight[order]
        self._exhausted = int(item.max()) + 1
        self._blocks = self._exhausted // block_size + 1
        block_starts = find_run_starts(term, self._item // block_size)
        self._postings = np.append(block_starts, len(term))
        self._block = self._item[block_starts] // block_size
        self._block_max = np.maximum.reduceat(self._weight, block_starts)
        self._term_blocks = lengths_to_offsets(
            np.bincount(term[block_starts], minlength=n_terms)
        )
        self._skip_keys = self._key(
            lengths_to_segment_ids(np.diff(self._postings)), self._item
        )

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, item, score) with a score of at least `threshold` (must be positive).

        `query` and `term` are parallel arrays of each query's distinct terms, sorted by query.
        """
        n_blocks = np.diff(self._term_blocks)[term]
        query_offsets = np.append(find_run_starts(query), len(query))
        query_costs = (
            np.diff(lengths_to_offsets(n_blocks)[query_offsets]) + self._blocks
        )
        for chunk in chunk_by_size(query_costs, _BLOCKS_AT_ONCE):
            term_slice = slice(query_offsets[chunk.start], query_offsets[chunk.stop])
            query_idx = lengths_to_segment_ids(
                np.diff(query_offsets[chunk.start : chunk.stop + 1])
            )
            list_ids = ranges(self._term_blocks[term[term_slice]], n_blocks[term_slice])
            # Encode each (query, block) pair as a single ID.
            pair_ids = np.repeat(
                query_idx * self._blocks, n_blocks[term_slice]
            ) + self._block.take(list_ids)
            is_candidate = (
                np.bincount(pair_ids, self._block_max.take(list_ids))
                >= threshold - _SCORE_TOLERANCE
            )
            candidates = np.flatnonzero(is_candidate.take(pair_ids))
            for pair_id, item, score in self._pivot(
                pair_ids[candidates], list_ids[candidates], threshold
            ):
                yield int(
                    query[query_offsets[chunk.start + pair_id // self._blocks]]
                ), item, score

    def _pivot(
        self, pair_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        cursors = self._postings[list_ids]
        while len(pair_ids):
            order = np.argsort(self._key(pair_ids, self._item[cursors]), kind="stable")
            pair_ids, list_ids, cursors = (
                pair_ids[order],
                list_ids[order],
                cursors[order],
            )
            items, pair_starts = self._item[cursors], find_run_starts(pair_ids)
            pair_idx = lengths_to_segment_ids(
                np.diff(pair_starts, append=len(pair_ids))
            )

            # The pivot is the first item at which the cumulative block maxima reach the threshold.
            upper_bounds = np.append(0, np.cumsum(self._block_max[list_ids]))
            meets_threshold = (
                upper_bounds[1:] - upper_bounds[pair_starts][pair_idx]
                >= threshold - _SCORE_TOLERANCE
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, items, self._exhausted), pair_starts
            )
            is_aligned = items[pair_starts] == pivots
            at_pivot = np.flatnonzero(
                is_aligned[pair_idx] & (items == pivots[pair_idx])
            )
            scores = np.bincount(
                pair_idx[at_pivot], self._weight[cursors[at_pivot]], len(pair_starts)
            )
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(
                *(
                    values[hits].tolist()
                    for values in (pair_ids[pair_starts], pivots, scores)
                )
            )

            targets = (pivots + is_aligned)[pair_idx]
            to_advance = np.flatnonzero((items < targets) & (targets < self._exhausted))
            seek_keys = self._key(list_ids[to_advance], targets[to_advance])
            cursors[to_advance] = self._skip_keys.searchsorted(seek_keys)
            is_active = (targets < self._exhausted) & (
                cursors < self._postings[list_ids + 1]
            )
            pair_ids, list_ids, cursors = (
                pair_ids[is_active],
                list_ids[is_active],
                cursors[is_active],
            )

    def _key(self, group: np.ndarray, item: np.ndarray) -> np.ndarray:
        return group * self._exhausted + item
