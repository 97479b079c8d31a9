"""Tokenize a batch of texts into 64-bit hashes of lower-case words, without creating a Python object per word."""

import unicodedata
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gridpanel.llm.batches import flatten_bytes, ragged_range

_SEPARATOR, _LETTER, _IDEOGRAPH = range(3)
_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedTexts:
    """Texts split into words: runs of letters, marks and digits. Each Chinese or Japanese character is its own word.

    The words of text ``i`` have indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        data, self._text_starts = flatten_bytes(pc.utf8_lower(texts))
        self._data = np.concatenate([data, np.zeros(8, np.uint8)])
        in_word, is_boundary = self._classify()
        word_continues = in_word[:-1] & in_word[1:] & ~is_boundary[1:]
        self._starts = np.flatnonzero(
            in_word & ~np.concatenate([[False], word_continues])
        )
        self._lengths = (
            np.flatnonzero(in_word[:-1] & ~word_continues) + 1 - self._starts
        )
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each whole word."""
        hashes = mix64(self._load(self._starts, self._lengths))
        long_word_idx = np.flatnonzero(self._lengths > 8)
        extra_chunks = (self._lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offsets = 8 * (ragged_range(extra_chunks) + 1)
        chunks = self._load(
            self._starts[word_idx] + offsets, self._lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, mix64(mix64(chunks) + offsets.astype(np.uint64)))
        return hashes

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stem_hashes(self, word_idx: np.ndarray, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes (at most eight) of the words at the given indices."""
        return mix64(
            mix64(
                self._load(
                    self._starts[word_idx], np.minimum(self._lengths[word_idx], size)
                )
            )
            + size
        )

    def characters(self, first: int, last: int) -> tuple[int, int]:
        """Return the 0-based start and end character offsets of words ``first`` through ``last`` within their text."""
        offsets = [
            self._text_starts[self.text_of[first]],
            self._starts[first],
            self._starts[last] + self._lengths[last],
        ]
        text_start, start, end = (
            offsets - np.searchsorted(self._continuations, offsets)
        ).tolist()
        return start - text_start, end - text_start

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self._data & 0xC0 == 0x80)

    def _load(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian uint64."""
        strided_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return strided_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def _classify(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether each byte is part of a word, and whether a word boundary is forced before it."""
        in_word = np.frombuffer(bytearray(self._data).translate(_WORD_BYTE_TABLE), bool)
        is_boundary = np.zeros_like(in_word)
        is_boundary[self._text_starts] = True
        lead_offsets = np.flatnonzero(self._data >= 0xC0)
        sizes = (
            2 + (self._data[lead_offsets] >= 0xE0) + (self._data[lead_offsets] >= 0xF0)
        )
        codes, characters = pd.factorize(self._load(lead_offsets, sizes))
        char_classes = np.array(
            [_kind(character) for character in characters.tolist()], int
        )[codes]
        is_separator = char_classes == _SEPARATOR
        is_ideograph = char_classes == _IDEOGRAPH
        in_word[
            np.repeat(lead_offsets[is_separator], sizes[is_separator])
            + ragged_range(sizes[is_separator])
        ] = False
        is_boundary[lead_offsets[is_ideograph]] = is_boundary[
            lead_offsets[is_ideograph] + sizes[is_ideograph]
        ] = True
        return in_word, is_boundary


def _kind(packed_utf8: int) -> int:
    character = packed_utf8.to_bytes(4, "little").decode()[0]
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return (
        _IDEOGRAPH
        if unicodedata.name(character, "").startswith(("CJK", "HIRAGANA", "KATAKANA"))
        else _LETTER
    )
