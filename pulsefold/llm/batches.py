"""Helpers for NumPy code that processes Arrow batches on executors."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_SLICE_BYTES = 4 << 20


class _PickleByValue:
    """Wrapper that serializes an object with its class definition and unpickles as that object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` over all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_size`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a few megabytes of text, to bound the size of intermediate arrays."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)


def make_chunked_udf(func: Callable[[pa.Array], pa.Array], return_type: str):
    """Create an Arrow UDF that applies `func` to one `chunk_texts` chunk at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield func(texts[chunk])
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, return_type)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data buffer of non-null strings, and their offsets."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans two batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*pending, batch])
            last_group_start = find_run_starts(*(rows[key].to_numpy() for key in keys))[
                -1
            ]
            if last_group_start:
                yield rows[:last_group_start]
            pending = [rows[last_group_start:]]
    yield from pending


class Tokens(NamedTuple):
    """Texts split on ASCII whitespace, dictionary-encoded to process each `distinct` token once."""

    distinct: pa.Array
    index: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize non-null texts. Token n is `distinct[index[n]]`, from `texts[text[n]]`."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(non_empty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
        )

    def spelled_out(self) -> str:
        """Concatenate the distinct tokens into one string, prefixing each with a newline."""
        data, offsets = get_string_buffers(self.distinct)
        return np.insert(data, offsets[:-1], ord("\n")).tobytes().decode()
