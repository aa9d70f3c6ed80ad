"""Suffix array construction by induced sorting (SA-IS), and permuted LCP arrays.

See Nong, Zhang and Chan (2009), "Linear suffix array construction by almost pure induced-sorting",
and Karkkainen, Manzini and Puglisi (2009), "Permuted longest-common-prefix array". Each input text
is an array of symbols that must end with a zero sentinel and contain no other zeros.
"""

import numpy as np

from pulsefold.llm.batches import lengths_to_offsets, ranges

_UNFILLED = -1
_SCAN_BATCH_SIZE = 1 << 13


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes, in lexicographic order of the suffixes."""
    if len(text) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    substring_order = _induced_sort(
        text, is_s_type, lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(
        text, lms_positions, (np.cumsum(is_lms) - 1)[sorted_lms]
    )
    if int(ranks.max()) + 1 < len(ranks):
        sorted_lms = lms_positions[build_suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes, which sort before the next suffix. A run of one symbol has one type."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    is_ascending = text[changes] < text[changes + 1]
    return np.append(np.repeat(is_ascending, np.diff(changes, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, given their sort order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[same_length]
    positions = ranges(starts[same_length], sizes)
    mismatch = (
        text[positions]
        != text[
            positions + np.repeat(starts[same_length + 1] - starts[same_length], sizes)
        ]
    )
    differs = np.ones(len(order) - 1, bool)
    differs[same_length] = (
        np.diff(lengths_to_offsets(mismatch)[lengths_to_offsets(sizes)]) > 0
    )
    ranks = np.empty(len(order), np.min_scalar_type(differs.sum()))
    ranks[order] = lengths_to_offsets(differs)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type and then the S-type suffixes from sorted LMS suffixes."""
    bucket_sizes = np.bincount(text)
    bucket_offsets = lengths_to_offsets(bucket_sizes)

    def get_tail_slots(symbols: np.ndarray) -> np.ndarray:
        counts = np.bincount(symbols, minlength=len(bucket_sizes))
        return ranges(bucket_offsets[1:] - counts, counts)

    s_type_slots = get_tail_slots(text[is_s_type])
    suffix_array = np.full(len(text), _UNFILLED)
    # Suffix 0 induces nothing, so it is a safe placeholder for the slots that the first pass skips.
    suffix_array[s_type_slots] = 0
    suffix_array[get_tail_slots(text[sorted_lms])] = sorted_lms
    _induce_pass(suffix_array, text, ~is_s_type, bucket_offsets[:-1].copy())
    suffix_array[s_type_slots[1:]] = _UNFILLED
    reversed_array = suffix_array[::-1].copy()
    _induce_pass(reversed_array, text, is_s_type, len(text) - bucket_offsets[1:])
    return reversed_array[::-1]


def _induce_pass(
    suffix_array: np.ndarray,
    text: np.ndarray,
    type_mask: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    """Scan `suffix_array`, inserting each suffix's predecessor in `type_mask` at its bucket head.

    All entries before the next unfilled slot are final, so they are processed as one batch.
    """
    can_induce = np.append(False, type_mask[:-1])
    indices = np.arange(_SCAN_BATCH_SIZE)
    cursor = 0
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + _SCAN_BATCH_SIZE]
        first_unfilled = (batch == _UNFILLED).argmax()
        batch = batch[:first_unfilled] if first_unfilled else batch
        cursor += len(batch)
        suffixes = batch.compress(can_induce.take(batch)) - 1
        if not len(suffixes):
            continue
        symbols = text.take(suffixes)
        bucket_order = symbols.argsort(kind="stable")
        buckets = symbols.take(bucket_order).astype(np.intp)
        slots = bucket_heads.take(buckets) + indices[: len(buckets)]
        slots[1:] -= np.maximum.accumulate(
            (buckets[1:] != buckets[:-1]) * indices[1 : len(buckets)]
        )
        suffix_array[slots] = suffixes.take(bucket_order)
        np.add.at(bucket_heads, buckets, 1)


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, in text order, each suffix's predecessor in `suffix_array` and their LCP length.

    When both are preceded by the same symbol, the longest common prefix (LCP) is one shorter than
    at the previous position. Only the other (irreducible) positions are compared, eight bytes at
    a time.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    lcp = np.zeros(len(text), np.intp)
    irreducible = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    stride = 8 // text.itemsize
    padded = np.append(text, np.zeros(stride, text.dtype))
    words = np.ndarray(len(text), "<u8", padded, strides=text.itemsize).copy()
    pending, offset = irreducible, 0
    while len(pending):
        diff_bits = words[pending + offset] ^ words[predecessors[pending] + offset]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[pending] += trailing_zeros // (8 * text.itemsize)
        pending = pending[diff_bits == 0]
        offset = offset + stride
    positions = np.arange(len(text))
    return predecessors, np.maximum.accumulate(lcp + positions) - positions
