"""Split texts into segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the lowest hash. See Roberts
et al. (2004), "Reducing storage requirements for biological sequence comparison". Consecutive
windows usually share an anchor, and each such run of windows forms a segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pulsefold.llm.batches import find_run_starts

_CHUNK = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)
_HASH_CONSTANTS = np.random.PCG64(0).random_raw(256 + 32) | np.uint64(1)
_BYTE_HASHES = _HASH_CONSTANTS[:256]
_MULTIPLIERS = _HASH_CONSTANTS[256:]


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte range in the buffer and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Assign every window of the texts delimited by `offsets` to exactly one segment."""
    if len(data) < window:
        return Segments(*[np.zeros(0, np.int64)] * 4)
    changes, positions, hashes = map(
        np.concatenate, zip(*_iter_anchor_changes(data, window, anchor_bytes))
    )
    run_starts = find_run_starts(positions)
    changes = changes[run_starts]
    hashes = hashes[run_starts]
    starts = np.sort(np.concatenate([changes, offsets[:-1]]))
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + window - 1, offsets[text_indices + 1]
    )
    anchors = hashes[np.searchsorted(changes, starts, "right") - 1].view(np.int64)
    is_valid = ends - starts >= window
    return Segments(
        text_indices[is_valid], starts[is_valid], ends[is_valid], anchors[is_valid]
    )


def _iter_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> Iterator[tuple]:
    """Yield, per chunk, the window offsets where the anchor changes, with its position and hash."""
    for chunk_start in range(0, len(data) - window + 1, _CHUNK):
        hashes = _BYTE_HASHES.take(
            data[chunk_start : chunk_start + _CHUNK + window - 1]
        )
        for shift, multiplier in zip(_iter_doubling_shifts(anchor_bytes), _MULTIPLIERS):
            hashes = hashes[:-shift] * multiplier + hashes[shift:]
        # Pack the position into the low bits, so the minimum also gives the leftmost argmin.
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for shift in _iter_doubling_shifts(window - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        changes = find_run_starts(minimizers)
        positions = (minimizers[changes] & _POSITION_MASK).astype(np.intp)
        yield chunk_start + changes, chunk_start + positions, hashes[positions]


def _iter_doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that widen a sliding aggregate from one element to `width`."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        yield shift
        covered += shift
