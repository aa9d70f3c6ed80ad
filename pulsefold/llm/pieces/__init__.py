"""SentencePiece encoding and decoding for BPE models with byte fallback.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training jobs
read. No shuffle is needed: the vocabulary is broadcast, and each worker keeps bounded caches.
"""

import os
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike
from pulsefold.llm.batches import broadcast, make_chunked_udf
from pulsefold.llm.columns import utf8_bytes
from pulsefold.llm.pieces.codec import ID_BYTES, PieceCodec


def default_model_path() -> str:
    """Return the path of the 32,000-piece model under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_count(ids: ColumnLike) -> Column:
    """Return the number of packed token ids."""
    return (F.octet_length(ids) / ID_BYTES).cast("long")


class Tokenizer:
    """Column functions that encode and decode text exactly as the sentencepiece library does.

    Null text is encoded like an empty string, producing only the BOS and EOS ids. Null ids
    decode to an empty string. Each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        self._codec = broadcast(
            spark, PieceCodec.load(model_path or default_model_path())
        )

    def encode(self, text: ColumnLike) -> Column:
        """Encode text as packed token ids, including BOS and EOS."""
        return self._udf(_encode, "binary")(utf8_bytes(text))

    def decode(self, ids: ColumnLike) -> Column:
        """Decode packed token ids to text. An out-of-vocabulary id raises an error."""
        return self._udf(_decode, "string")(F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: ColumnLike) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded`."""
        return self._udf(_round_trip, "struct<ids: binary, decoded: string>")(
            utf8_bytes(text)
        )

    def _udf(
        self, convert: Callable[[PieceCodec, pa.Array], pa.Array], return_type: str
    ):
        broadcast_codec = self._codec
        return make_chunked_udf(
            lambda values: convert(broadcast_codec.value, values), return_type
        )


def _encode(codec: PieceCodec, texts: pa.Array) -> pa.Array:
    return pa.array(map(codec.encode, texts.to_pylist()), pa.binary())


def _decode(codec: PieceCodec, ids: pa.Array) -> pa.Array:
    return pa.array(map(codec.decode, ids.to_pylist()), pa.string())


def _round_trip(codec: PieceCodec, texts: pa.Array) -> pa.Array:
    ids = _encode(codec, texts)
    return pa.StructArray.from_arrays([ids, _decode(codec, ids)], ["ids", "decoded"])
