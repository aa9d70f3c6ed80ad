"""Exact byte-pair encoding (BPE) by backtracking.

A sequence of pieces is the BPE encoding of a text if and only if each adjacent pair is the BPE
encoding of its own concatenation. The encoder therefore takes the longest matching piece, checks
that it is compatible with the previous piece, and falls back to shorter ones. A position where no
piece fits is marked as failed and never retried, because only one valid sequence can end there.
This keeps the running time linear.
"""

import itertools
import math
import re
import struct
from collections.abc import Callable, Container, Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece

from pulsefold.llm.batches import get_string_buffers

ID_BYTES = 4

_SPACE_MARK = "\u2581"
_UNDECODABLE = re.compile("[\udc80-\udcff]")

# Just below the next dict resize threshold. A full cache takes about 40 MB.
_CACHE_ENTRIES = 340_000
_LONGEST_CACHED_WORD = 48

# Detects unsupported models by exercising whitespace, case, Unicode compatibility forms and a
# rare character, which other model types encode differently.
_PROBE_TEXT = "  Unbelievably  \ufb01ne\t\uff21\u00a0caf\u0065\u0301 \U00013000 thonderstanding 1234 \n"


class _BoundedCache(dict):
    """Memoizes a function. When full, evicts the newest quarter of keys, typically the rarest."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: Sequence):
        value = self._function(key)
        if len(key) <= _LONGEST_CACHED_WORD:
            if len(self) >= _CACHE_ENTRIES:
                retained = dict(itertools.islice(self.items(), _CACHE_ENTRIES * 3 // 4))
                self.clear()
                self.update(retained)
            self[key] = value
        return value


class PieceCodec:
    """Encoder and decoder for a model's vocabulary, with U+2581 markers stored as plain spaces."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if model.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = _pack_id(token_id)
            elif model.is_control(token_id) or model.is_unknown(token_id):
                surfaces.append(model.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = _pack_id(
                    token_id
                ), model.get_score(token_id)
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._spaced = {
            packed_id for piece, packed_id in self._ids.items() if piece.startswith(" ")
        }
        self._begin = _pack_id(model.bos_id())
        self._end = _pack_id(model.eos_id())
        self._word = _build_word_pattern(self._ids)
        self._shorter = {
            piece: _shorter(piece, self._ids) for piece in self._ids if len(piece) > 1
        }
        self._matcher = ahocorasick.Automaton()
        for piece in self._shorter:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._words, self._compatible = _BoundedCache(self._encode_word), _BoundedCache(
            self._survives_merging
        )

    @classmethod
    def load(cls, path: str) -> "PieceCodec":
        """Load a model file, raising `ValueError` if this encoder cannot reproduce its output."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        codec = cls(model)
        expected = b"".join(
            map(_pack_id, [model.bos_id(), *model.encode(_PROBE_TEXT), model.eos_id()])
        )
        if (
            len(codec._byte_ids) < 256
            or any(" " in piece.lstrip(" ") for piece in codec._ids)
            or codec.encode(_PROBE_TEXT.encode()) != expected
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalisation"
            )
        return codec

    def encode(self, text: bytes) -> bytes:
        """Encode text as packed ids. Pieces never span words, so words are encoded separately."""
        prefixed_text = (
            " " + _decode_utf8_lenient(text).replace(_SPACE_MARK, " ") if text else ""
        )
        ids = b"".join(map(self._words.__getitem__, self._word.findall(prefixed_text)))
        return self._begin + ids + self._end

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed ids to text, stripping the leading space added during encoding."""
        data, offsets = get_string_buffers(
            self._surfaces.take(np.frombuffer(packed_ids, "<u4"))
        )
        first_offset = ID_BYTES * (int(offsets.searchsorted(0, "right")) - 1)
        prefix_length = int(
            packed_ids[first_offset : first_offset + ID_BYTES] in self._spaced
        )
        # Control ids have no text, but the bytes on either side must not combine into a character.
        bounds = [
            prefix_length,
            *offsets[1:][offsets[1:] == offsets[:-1]].clip(prefix_length),
            len(data),
        ]
        chunks = (
            data[start:end].tobytes() for start, end in itertools.pairwise(bounds)
        )
        return "".join(map(_decode_utf8_lenient, chunks))

    def _encode_word(self, word: str) -> bytes:
        ids = self._ids
        compatible = self._compatible
        fallbacks = self._shorter
        longest_match = [*word, ""]
        for last_index, (distance_to_start, piece) in self._matcher.iter(word):
            longest_match[last_index - distance_to_start] = piece
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces, start, piece = [""], 0, longest_match[0]
        while piece:
            end = start + len(piece)
            if (
                not failed_bitset[end >> 3] >> (end & 7) & 1
                and compatible[pieces[-1], piece]
            ):
                pieces.append(piece)
                start, piece = end, longest_match[end]
            elif piece in fallbacks:
                piece = fallbacks[piece]
            else:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)
        return b"".join(
            [ids.get(piece) or self._as_bytes(piece) for piece in pieces[1:]]
        )

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        """Check that BPE reproduces the pair, merging by highest score and leftmost on a tie."""
        parts = list("".join(pair))
        while len(parts) > 1:
            candidates = [left + right for left, right in itertools.pairwise(parts)]
            scores = [self._scores.get(piece, -math.inf) for piece in candidates]
            best_index = scores.index(max(scores))
            if scores[best_index] == -math.inf:
                break
            parts[best_index : best_index + 2] = [candidates[best_index]]
        return parts == [piece for piece in pair if piece]

    def _as_bytes(self, character: str) -> bytes:
        return b"".join([self._byte_ids[byte] for byte in character.encode()])


def _build_word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a regex that matches leading spaces and then a run of characters from one alphabet.

    An alphabet is a connected component of characters, linked when they share a piece.
    """
    alphabets: list[set[str]] = []
    for chars in {
        frozenset(piece.lstrip(" ")) for piece in pieces if len(piece.lstrip(" ")) > 1
    }:
        overlapping = [
            alphabet for alphabet in alphabets if not chars.isdisjoint(alphabet)
        ]
        alphabets = [alphabet for alphabet in alphabets if chars.isdisjoint(alphabet)]
        alphabets.append(set(chars).union(*overlapping))
    largest_first = sorted(alphabets, key=len, reverse=True)
    alternatives = "".join(
        f"[{re.escape(''.join(alphabet))}]+|" for alphabet in largest_first
    )
    return re.compile(f" *(?:{alternatives}.)", re.DOTALL)


def _shorter(piece: str, vocabulary: Container[str]) -> str:
    """Return the longest proper prefix of `piece` in `vocabulary`, or else its first character."""
    prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
    return next((prefix for prefix in prefixes if prefix in vocabulary), piece[0])


def _pack_id(number: int) -> bytes:
    """Pack a token id. Models use a negative id for an undefined token, which packs to no bytes."""
    return struct.pack("<I", number) if number >= 0 else b""


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE.sub("\ufffd", data.decode(errors="surrogateescape"))
