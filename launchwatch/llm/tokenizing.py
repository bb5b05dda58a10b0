"""Text tokenization within a Spark task."""

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from launchwatch.llm.arrays import (
    NOT_SPACE,
    to_ragged_bytes,
    lookup_byte_mask,
    counts_to_offsets,
    runs,
    hash_words,
)

# The word cache is direct-mapped. A low load factor keeps evictions from hash collisions rare.
_REMEMBERED_WORDS, _SLOTS = 1 << 20, 1 << 23
# An Encoding takes about a kilobyte even for a single word, so limit how many are in memory at once.
_BATCH_SIZE = 512

_LETTERS = bytes(byte < 128 and chr(byte).isalpha() for byte in range(256))
_PUNCTUATION = bytes(byte in b".,;:!?#$%&*" for byte in range(256))

_LATIN_LETTERS = "".join(
    chr(code) for code in (*range(128), *range(192, 256)) if chr(code).isalpha()
)

_PROBE_TEXT = " The cat,  Hello\tWorld.\nIt's 3.14!! A\r\nx; y: Why? a#b a$ a% a& a*\vÉté café.\f中文 Zebra,"


class Encoder:
    """Encodes texts with a ``tokenizers`` tokenizer, without special tokens, padding or truncation.

    A probe detects tokenizers that drop whitespace, ignore case and split before punctuation. For those,
    each distinct word is encoded once and cached, which is several times faster. If they also normalize
    Latin letters independently, words of only those letters are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                _PROBE_TEXT,
                _LATIN_LETTERS,
                _LATIN_LETTERS[::-1],
                *(f"a {token} b{token}c" for token in added_tokens),
            ]
        )
        for normalization_table in (_build_normalization_table(self._tokenizer), {}):
            self._spelling = normalization_table
            self._known = _WordCache()
            self.by_word = all(
                map(
                    np.array_equal, self._encode_words(probe), self._encode_whole(probe)
                )
            )
            if self.by_word:
                break

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids as a ragged array of ``(ids, offsets)``."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _unpack(pa.array(self._encode(texts.to_pylist()), pa.large_binary()))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _pre_tokenize(texts)
        words = words.dictionary_encode()
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = _WordCache()
        ids, offsets = _unpack(
            self._known.ids_of(words.dictionary, self._encode_new).take(words.indices)
        )
        return ids, offsets[word_offsets]

    def _encode_new(self, words: list[str]) -> list[bytes]:
        normalization_table = self._spelling
        tokenize = self._tokenizer.model.tokenize
        fast_path_mask = list(
            map(frozenset(map(chr, normalization_table)).issuperset, words)
        )
        fallback_ids = iter(
            self._encode(
                [
                    word
                    for word, fast_path in zip(words, fast_path_mask)
                    if not fast_path
                ]
            )
        )
        return [
            (
                array(
                    "I",
                    [
                        token.id
                        for token in tokenize(word.translate(normalization_table))
                    ],
                ).tobytes()
                if fast_path
                else next(fallback_ids)
            )
            for word, fast_path in zip(words, fast_path_mask)
        ]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _BATCH_SIZE], add_special_tokens=False
            )
        ]


class _WordCache:
    """Array-backed cache of token ids by word. Hits are verified against the word's bytes, so collisions only cost time."""

    def __init__(self) -> None:
        self._slots = np.zeros(_SLOTS, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())

    def __len__(self) -> int:
        return len(self._words)

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return the token ids of distinct, non-empty words, encoding and caching any misses."""
        slots = hash_words(words)[0] % len(self._slots)
        indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), words).to_numpy(
                zero_copy_only=False
            )
        )
        self._slots[slots[misses]] = indices[misses] = len(self) + np.arange(
            len(misses)
        )
        uncached_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, uncached_words])
        encoded = encode(uncached_words.to_numpy(zero_copy_only=False).tolist())
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.large_binary())])
        return self._ids.take(indices)


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a ``str.translate`` table mapping each Latin letter to its normalized, pre-tokenized form."""
    table = {}
    for letter in _LATIN_LETTERS:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer is not None
            else letter
        )
        if tokenizer.pre_tokenizer is not None:
            normalized = "".join(
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )
        table[ord(letter)] = normalized
    return table


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into ``(words, offsets)``, separating punctuation from a preceding letter and lowercasing initials."""
    data, offsets = to_ragged_bytes(texts)
    non_space_mask = lookup_byte_mask(data, NOT_SPACE)
    punctuation_starts = (
        np.flatnonzero(
            lookup_byte_mask(data, _LETTERS)[:-1]
            & lookup_byte_mask(data, _PUNCTUATION)[1:]
        )
        + 1
    )
    starts, lengths = runs(
        non_space_mask, np.concatenate([offsets, punctuation_starts])
    )
    word_bytes = np.append(data[non_space_mask], np.uint8(0))
    byte_offsets = counts_to_offsets(lengths)
    first_byte = word_bytes[byte_offsets[:-1]]
    second_byte = word_bytes[byte_offsets[:-1] + 1]
    # Skip initials followed by non-ASCII: a combining accent may compose with the lowercase letter but not the uppercase.
    word_bytes[
        byte_offsets[:-1][
            (first_byte >= ord("A")) & (first_byte <= ord("Z")) & (second_byte < 128)
        ]
    ] += 32
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(byte_offsets), pa.py_buffer(word_bytes)
    )
    return words, np.searchsorted(starts, offsets)


def _unpack(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_ragged_bytes(encoded)
    return data.view(np.uint32), offsets // 4
