"""Compute 64-bit hashes of the words and word n-grams in a batch of texts, inside Spark tasks."""

import sys
import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tiergate.llm.execution import to_python_strings

_UNSEEN, _SEPARATOR = -1, 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class RaggedArray(NamedTuple):
    """Variable-length lists in one flat array; list i is ``values[offsets[i]:offsets[i+1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_arrays(cls, arrays: Sequence[np.ndarray], dtype: type) -> Self:
        values = np.concatenate([np.empty(0, dtype), *arrays])
        return cls.of_lengths(values, [len(array) for array in arrays])

    @classmethod
    def of_arrow(cls, lists: pa.ListArray) -> Self:
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow lists, reinterpreting uint64 as int64 as Spark's integers are signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def split(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def nbytes(self) -> int:
        return self.values.nbytes + self.offsets.nbytes

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def positions(self) -> np.ndarray:
        """Return each value's index within its list."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], self.lengths()
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        value_indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        value_indices += np.arange(len(value_indices))
        return self.of_lengths(self.values.take(value_indices), lengths)

    def appended(self, value: int) -> Self:
        values = np.insert(self.values, self.offsets[1:], value)
        return self.of_lengths(values, self.lengths() + 1)

    def prepended(self, value: int) -> Self:
        values = np.insert(self.values, self.offsets[:-1], value)
        return self.of_lengths(values, self.lengths() + 1)

    def ngrams(self, size: int) -> Self:
        """Hash every n-gram of length ``size``; a shorter, non-empty list counts as one n-gram."""
        count = len(self.values)
        lengths = self.lengths()
        positions = self.positions()
        remaining = np.repeat(lengths, lengths) - positions
        padded = np.concatenate([self.values, np.zeros(size, np.uint64)])
        hashes = np.zeros(count, np.uint64)
        for step in range(size):
            hashes *= 0x9E3779B97F4A7C15
            hashes += padded[step : step + count] * (remaining > step)
        is_ngram_start = (remaining >= size) | (positions == 0)
        return self.of_lengths(
            mix64(hashes[is_ngram_start]), np.maximum(lengths - size + 1, lengths > 0)
        )


class WordBatch(NamedTuple):
    """Words extracted from a batch of texts.

    ``hashes`` has one list per text. For each word, ``spellings`` holds its character codes (all
    positive) and ``starts`` holds its offset within its text, in code points.
    """

    hashes: RaggedArray
    spellings: RaggedArray
    starts: np.ndarray


class WordSplitter:
    """Splits text into words. ``fold`` normalises a character, or returns None for a separator."""

    def __init__(self, fold: Callable[[str], str | None]):
        self._fold = fold
        self._codes: np.ndarray | None = None

    def words(self, texts: pa.Array) -> WordBatch:
        decoded = to_python_strings(texts)
        codes = self._encode("\n".join([*decoded, ""]))
        is_word_char = codes != _SEPARATOR
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]

        spellings = RaggedArray.of_lengths(
            codes[is_word_char].astype(np.uint64), ends - starts
        )
        char_hashes = mix64(
            spellings.values | (spellings.positions().view(np.uint64) << 32)
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in decoded)])
        hashes = RaggedArray(
            mix64(np.add.reduceat(char_hashes, spellings.offsets[:-1])),
            starts.searchsorted(text_starts),
        )
        return WordBatch(hashes, spellings, starts - text_starts[hashes.owners()])

    def _encode(self, text: str) -> np.ndarray:
        if self._codes is None:
            self._codes = np.full(sys.maxunicode + 1, _UNSEEN, np.int32)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = self._codes.take(code_points)
        if codes.min(initial=_SEPARATOR) != _UNSEEN:
            return codes
        for code_point in np.unique(code_points[codes == _UNSEEN]).tolist():
            normalised = self._fold(chr(code_point))
            self._codes[code_point] = (
                _SEPARATOR if normalised is None else ord(normalised) + 1
            )
        return self._codes.take(code_points)


def unspaced(character: str) -> str | None:
    """Treat ASCII whitespace as a separator, and lowercase only A to Z."""
    if character in " \t\n\v\f\r":
        return None
    return character.lower() if character.isascii() else character


def letters(character: str) -> str | None:
    """Lowercase Unicode letters and combining marks; treat anything else as a separator."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else None


def letters_and_digits(character: str) -> str | None:
    """Keep digits, lowercase letters and combining marks; treat anything else as a separator."""
    return character if character.isdigit() else letters(character)
