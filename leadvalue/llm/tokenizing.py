"""Encode texts as token ids using a ``tokenizers`` file, which must be accessible from every executor."""

from __future__ import annotations

import functools
import itertools
import os
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from leadvalue.llm.batches import lengths_to_offsets, pack, concat_ranges, unpack_binary
from leadvalue.llm.words import EncodedWords, mix64

TOKEN_ID = np.dtype("<u4")

_CACHE_BITS = 21
_KEY_BYTES = 24
_MAX_CACHED_IDS = 11
_WORDS_PER_CALL = 2048
_PROBE_TEXT = " It's one\ttwo,  THREE\r\n\n4 5.\x0b\x0cé " + " ".join(
    f"Ab{char} aB{char}s" for char in string.punctuation
)
_IS_LETTER = bytes(chr(code) in string.ascii_letters for code in range(256))
_IS_PUNCTUATION = bytes(chr(code) in string.punctuation for code in range(256))


@functools.lru_cache(maxsize=1)
def encoder_for(path: str) -> TokenEncoder:
    """Return the per-process encoder, whose cache is shared by all tasks on the same Python worker."""
    return TokenEncoder(path)


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Each distinct word is
    then encoded once and stored in a bounded cache, which is several times faster. If the tokenizer also ignores case
    and splits letters from punctuation, applying that normalization first leaves far fewer distinct words.
    """

    def __init__(self, path: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._cache = _WordCache(self.n_ids)
        self._added = [
            str(token).encode().lower()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        normalized_probe = (
            _normalise_texts(pa.array([_PROBE_TEXT.encode()]))[0].as_py().decode()
        )
        self._drops_spacing = self._pieces([_PROBE_TEXT]) == self._pieces(
            _PROBE_TEXT.split()
        )
        self._ignores_spelling = self._pieces([_PROBE_TEXT]) == self._pieces(
            [normalized_probe]
        )

    def encode(
        self, texts: pa.BinaryArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        ids, offsets = (
            self._encode_by_word(texts)
            if self._drops_spacing
            else self._encode_each(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        # Added tokens such as <|endoftext|> must match exactly, so skip normalization if one may be present.
        lowercased = unpack_binary(texts)[0].tobytes().lower()
        can_normalize = self._ignores_spelling and not any(
            token in lowercased for token in self._added
        )
        words = EncodedWords.of(_normalise_texts(texts) if can_normalize else texts)
        keys = _WordCache.keys_of(words.spellings)
        cached_ids, lengths, is_miss = self._cache.get(keys)
        new_ids, offsets = self._encode_each(
            words.spellings.filter(is_miss).to_numpy(zero_copy_only=False)
        )
        self._cache.put(keys[is_miss], new_ids, offsets)

        starts = np.arange(len(keys)) * cached_ids.shape[1]
        starts[is_miss], lengths[is_miss] = cached_ids.size + offsets[:-1], np.diff(
            offsets
        )
        starts = starts[words.codes]
        lengths = lengths[words.codes]
        return (
            np.append(cached_ids, new_ids)[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_lists: list[list[int]] = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            strings = [
                text.decode(errors="replace")
                for text in texts[start : start + _WORDS_PER_CALL]
            ]
            id_lists += [
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        return np.fromiter(
            itertools.chain.from_iterable(id_lists), TOKEN_ID
        ), lengths_to_offsets([len(ids) for ids in id_lists])

    def _pieces(self, texts: Sequence[str]) -> list[str]:
        """Return the pieces passed to the tokenizer's model after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        texts = [
            normalizer.normalize_str(text) if normalizer is not None else text
            for text in texts
        ]
        return (
            texts
            if pre_tokenizer is None
            else [
                piece
                for text in texts
                for piece, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
        )


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words. A collision evicts the existing entry."""

    def __init__(self, vocab_size: int) -> None:
        self._keys = np.zeros((2**_CACHE_BITS, _KEY_BYTES // 8), np.uint64)
        # The last column holds the number of ids.
        self._ids = np.zeros(
            (2**_CACHE_BITS, _MAX_CACHED_IDS + 1), np.min_scalar_type(vocab_size)
        )

    @staticmethod
    def keys_of(words: pa.BinaryArray) -> np.ndarray:
        """Build cache keys from each word's padded bytes followed by its length. Oversized words get all zeros."""
        data, offsets = unpack_binary(words)
        lengths = np.diff(offsets) * (np.diff(offsets) < _KEY_BYTES)
        return _to_padded_rows(data, offsets[:-1], lengths, _KEY_BYTES).view(np.uint64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a padded row of ids for each key, the number of valid ids per row, and a cache miss mask."""
        slots = self._slots(keys)
        rows = self._ids.take(slots, axis=0)
        key_diffs = self._keys.take(slots, axis=0) ^ keys
        return (
            rows,
            rows[:, -1].astype(np.int64),
            (np.bitwise_or.reduce(list(key_diffs.T)) > 0) | (keys[:, -1] == 0),
        )

    def put(self, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Cache the words that are within the key size and token count limits."""
        (cacheable_idx,) = np.nonzero(
            (np.diff(offsets) <= _MAX_CACHED_IDS) & (keys[:, -1] > 0)
        )
        slots, first_idx = np.unique(
            self._slots(keys[cacheable_idx]), return_index=True
        )
        insert_idx = cacheable_idx[first_idx]
        self._keys[slots] = keys[insert_idx]
        self._ids[slots] = _to_padded_rows(
            ids, offsets[insert_idx], np.diff(offsets)[insert_idx], _MAX_CACHED_IDS + 1
        )

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        hashes = functools.reduce(
            lambda acc, key_part: mix64(acc + key_part), keys.T, np.uint64(0)
        )
        return (hashes >> np.uint64(64 - _CACHE_BITS)).astype(np.intp)


def _to_padded_rows(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Copy array slices into fixed-width, zero-padded rows, with each slice's length in the last column."""
    rows = np.zeros((len(lengths), width), values.dtype)
    rows.reshape(-1)[concat_ranges(np.arange(len(lengths)) * width, lengths)] = values[
        concat_ranges(starts, lengths)
    ]
    rows[:, -1] = lengths
    return rows


def _normalise_texts(texts: pa.BinaryArray) -> pa.BinaryArray:
    """Lowercase ASCII letters and insert a space wherever punctuation directly follows a letter."""
    data, offsets = unpack_binary(texts)
    is_letter, is_punct = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION)
    )
    # A combining accent may compose with only the lowercase form of a letter, so preserve case before non-ASCII bytes.
    lowercased = data.copy()
    lowercased[:-1] |= (is_letter[:-1] & (data[1:] < 128)) * np.uint8(
        ord("a") - ord("A")
    )
    split_positions = np.flatnonzero(is_letter[:-1] & is_punct[1:]) + 1
    return pack(
        np.insert(lowercased, split_positions, ord(" ")),
        offsets + np.searchsorted(split_positions, offsets),
    )
