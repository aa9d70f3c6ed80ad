"""Read and write a shard's three files, each a headerless array of little-endian integers.

Token ids are uint16 if the vocabulary fits, and uint32 otherwise. Offsets are uint64 and document
ids are int64.
"""

import itertools
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from pulsefold.filesystem import resolve_filesystem, writing
from pulsefold.llm.batches import chunk_by_size

# The first `n_unnamed` documents of a shard have a null id.
SHARD_SUMMARY_SCHEMA = (
    "shard int, id_bytes bigint, n_tokens bigint, n_documents bigint, n_unnamed bigint, "
    "first_doc_id bigint, last_doc_id bigint"
)

_OFFSET = np.dtype("<u8")
_DOC_ID = np.dtype("<i8")
_PACKED_ID = np.dtype("<u4")
_ID_BATCH_SIZE = 1 << 20


def write_shard(
    root: str, shard: int, chunks: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Stream one or more chunks of (document ids, token ids, lengths) into a shard.

    Returns one `SHARD_SUMMARY_SCHEMA` row. The write is idempotent: a retried task produces the
    same bytes and replaces each file in full.
    """
    first_chunk = next(chunks)
    storage, prefix = resolve_filesystem(_shard_path_prefix(root, shard))
    n_tokens = n_documents = n_null_ids = 0
    with (
        writing(storage, f"{prefix}.ids") as id_file,
        writing(storage, f"{prefix}.offsets") as offset_file,
        writing(storage, f"{prefix}.docs") as document_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET).tobytes())
        for doc_ids, token_ids, lengths in itertools.chain([first_chunk], chunks):
            id_file.write(token_ids.tobytes())
            offset_file.write((n_tokens + np.cumsum(lengths)).astype(_OFFSET).tobytes())
            document_file.write(
                doc_ids.fill_null(0).to_numpy().astype(_DOC_ID).tobytes()
            )
            n_tokens += len(token_ids)
            n_documents += len(doc_ids)
            n_null_ids += doc_ids.null_count
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "id_bytes": [token_ids.itemsize],
            "n_tokens": [n_tokens],
            "n_documents": [n_documents],
            "n_unnamed": [n_null_ids],
            "first_doc_id": first_chunk[0].take([0]),
            "last_doc_id": doc_ids.take([len(doc_ids) - 1]),
        }
    )


class Shard:
    """The `ids`, `offsets` and `doc_ids` arrays of the shard described by a manifest entry.

    Files on a local or mounted filesystem are memory-mapped; remote files are read into memory.
    """

    def __init__(self, root: str, entry: Mapping[str, int]):
        prefix = _shard_path_prefix(root, entry["shard"])
        self._entry = entry
        self.ids = _load_array(
            f"{prefix}.ids", np.dtype(f"<u{entry['id_bytes']}"), entry["n_tokens"]
        )
        self.offsets = _load_array(
            f"{prefix}.offsets", _OFFSET, entry["n_documents"] + 1
        )
        self.doc_ids = _load_array(f"{prefix}.docs", _DOC_ID, entry["n_documents"])

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of `doc_id`, global `start` offset, `n_tokens` and packed `ids`, in order."""
        offsets = self.offsets.astype(np.int64)
        for doc_slice in chunk_by_size(np.diff(offsets), _ID_BATCH_SIZE):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            token_ids = self.ids[bounds[0] : bounds[-1]].astype(_PACKED_ID)
            byte_bounds = ((bounds - bounds[0]) * token_ids.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_bounds), pa.py_buffer(token_ids)]
            is_null_id = (
                np.arange(doc_slice.start, doc_slice.stop) < self._entry["n_unnamed"]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(self.doc_ids[doc_slice], mask=is_null_id),
                    "start": self._entry["first_token"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
                }
            )


def _shard_path_prefix(root: str, shard: int) -> str:
    return f"{root}/{shard:08d}"


def _load_array(location: str, kind: np.dtype, count: int) -> np.ndarray:
    storage, path = resolve_filesystem(location)
    opener = (
        pa.memory_map
        if isinstance(storage, fs.LocalFileSystem)
        else storage.open_input_file
    )
    with opener(path) as file:
        if file.size() != count * kind.itemsize:
            raise OSError(
                f"{location} does not hold the {count} integers that the manifest names"
            )
        return np.frombuffer(file.read_buffer(), kind)
