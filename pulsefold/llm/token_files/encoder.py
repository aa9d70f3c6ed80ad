"""Encode texts with the `tokenizers` library, caching token ids per distinct word.

Purely alphabetic words use fast paths. A probe text checks whether those fast paths, and word-level
encoding in general, produce the same ids as whole-text encoding for a given tokenizer.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from pulsefold.llm.batches import Tokens, get_string_buffers, lengths_to_offsets

_WORDS_PER_CALL = 256
_PACKED_IDS_TYPE = pa.large_binary()

# Every chunk of text scans the entire cache, so caching rare words costs more than it saves.
_CACHE_BYTES = 16 << 20

# The concatenated token ids of a batch of words, and each word's start offset plus the final end.
_EncodedBatch = tuple[np.ndarray, np.ndarray]
_EncodeFn = Callable[[list[str]], _EncodedBatch]

# A tokenizer that preserves whitespace or uses context across words encodes this text differently
# as a whole than when it is split by `_words`.
_PROBE_TEXT = (
    " It's  a\ttest ,of\nΟΔΟΣ ́e\r\n12 34\x0b'll\x0c!! ?? so, e.g. this.) one,two end. "
)
_PROBE_TEXT += "The quickBrown FOX jumps over a lazydog Déjà İki слово "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and its end-of-document token id."""

    definition: str
    end_id: int

    def __post_init__(self):
        if not 0 <= self.end_id < 1 << 32:
            raise ValueError("The end id must be an unsigned 32-bit integer")

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load the tokenizer file `name` from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"]) / name
        return cls(path.read_text(encoding="utf-8"), end_id)


class CachingEncoder:
    """A tokenizer with a size-bounded cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model_alone = Tokenizer(tokenizer.model)
        self._model_alone.pre_tokenizer = WhitespaceSplit()
        self._end_id = vocabulary.end_id
        token_to_id = tokenizer.get_vocab()
        self._id_type = np.dtype(
            "<u2" if max(self._end_id, *token_to_id.values()) < 1 << 16 else "<u4"
        )
        self._ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in token_to_id.items()
                    if token.endswith(suffix)
                ]
            ] = True

        probe = _PROBE_TEXT + " ".join(
            map(str, tokenizer.get_added_tokens_decoder().values())
        )
        fast_fns = [self._any_words, self._letters, self._a_to_z]
        fallback_fns = [self._any_words] * 3
        self._by_word = next(
            (fns for fns in (fast_fns, fallback_fns) if self._agree(fns, probe)), None
        )
        self._known = pa.record_batch(
            {"word": pa.array([], "string"), "ids": _scatter_parts([])}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null `texts` and the token count of each.

        The end-of-document token is appended to every text and included in its count.
        """
        if self._by_word:
            words, word_indices, text_indices = _words(texts)
            data, offsets = get_string_buffers(self._look_up(words).take(word_indices))
            offsets = offsets[text_indices.searchsorted(np.arange(len(texts) + 1))]
        else:
            data, offsets = get_string_buffers(
                pa.array(map(self._pack_text, texts.to_pylist()), "binary")
            )
        bounds = offsets // self._id_type.itemsize
        return (
            np.insert(data.view(self._id_type), bounds[1:], self._end_id),
            np.diff(bounds) + 1,
        )

    def _agree(self, encode_fns: list[_EncodeFn], text: str) -> bool:
        words, word_indices, _ = _words(pa.array([text]))
        ids_per_word = self._pack_words(words, encode_fns).take(word_indices)
        return b"".join(ids_per_word.to_pylist()) == self._pack_text(text)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, encoding any cache misses.

        Frequent words tend to appear early, so the cache fills once and never evicts.
        """
        positions = pc.index_in(self._known["word"], words)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._pack_words(new_words, self._by_word)
        if self._known.nbytes < _CACHE_BYTES:
            new_entries = pa.record_batch({"word": new_words, "ids": new_ids})
            self._known = pa.concat_batches([self._known, new_entries])
        return _scatter_parts([(hits, cached_ids), (misses, new_ids)])

    def _pack_words(self, words: pa.Array, encode_fns: list[_EncodeFn]) -> pa.Array:
        """Encode words with `encode_fns`, indexed by category: general, alphabetic, ASCII letters."""
        alpha_masks = pc.utf8_is_alpha(words), pc.ascii_is_alpha(words)
        categories = sum(mask.cast(pa.int8()).to_numpy() for mask in alpha_masks)
        parts = []
        for category, encode_fn in enumerate(encode_fns):
            category_indices = np.flatnonzero(categories == category)
            for start in range(0, len(category_indices), _WORDS_PER_CALL):
                indices = category_indices[start : start + _WORDS_PER_CALL]
                ids, bounds = encode_fn(
                    words.take(indices).to_numpy(zero_copy_only=False).tolist()
                )
                buffers = [None, pa.py_buffer(bounds * ids.itemsize), pa.py_buffer(ids)]
                parts.append(
                    (
                        indices,
                        pa.Array.from_buffers(_PACKED_IDS_TYPE, len(indices), buffers),
                    )
                )
        return _scatter_parts(parts)

    def _any_words(self, words: list[str]) -> _EncodedBatch:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return np.array(encoding.ids, self._id_type), lengths_to_offsets(token_counts)

    def _letters(self, words: list[str]) -> _EncodedBatch:
        return self._cut_at_word_ends(self._tokenizer, " ".join(words), words)

    def _a_to_z(self, words: list[str]) -> _EncodedBatch:
        return self._cut_at_word_ends(self._model_alone, " ".join(words).lower(), words)

    def _cut_at_word_ends(
        self, tokenizer: Tokenizer, text: str, words: list[str]
    ) -> _EncodedBatch:
        """Encode words as one text and split on end-of-word tokens, avoiding costly offset tracking."""
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, self._id_type)
        bounds = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(np.int64)
        return (
            (ids, bounds) if len(bounds) == len(words) + 1 else self._any_words(words)
        )

    def _pack_text(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self._id_type).tobytes()


class LazyEncoder:
    """A lazily initialized encoder. When broadcast, it is reused by all tasks on a worker."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary, self._encoder = vocabulary, None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Delegate to `CachingEncoder.encode`, reusing the word cache from earlier tasks."""
        self._encoder = self._encoder or CachingEncoder(self._vocabulary)
        return self._encoder.encode(texts)


def _scatter_parts(parts: list[tuple[np.ndarray, pa.Array]]) -> pa.Array:
    """Combine (indices, values) parts into one array, placing each value at its target index."""
    target_indices = np.concatenate(
        [np.zeros(0, np.intp), *(indices for indices, _ in parts)]
    )
    source_indices = np.empty_like(target_indices)
    source_indices[target_indices] = np.arange(len(target_indices))
    return pa.concat_arrays(
        [pa.array([], _PACKED_IDS_TYPE), *(values for _, values in parts)]
    ).take(source_indices)


def _words(texts: pa.Array) -> Tokens:
    """Split on whitespace, and before a period or comma that follows a lowercase ASCII letter."""
    data, offsets = get_string_buffers(texts)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    split_points = (
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    )
    bounds = (offsets + split_points.searchsorted(offsets)).astype(np.int32)
    buffers = map(pa.py_buffer, (bounds, np.insert(data, split_points, ord(" "))))
    return Tokens.of(pa.StringArray.from_buffers(len(texts), *buffers))
