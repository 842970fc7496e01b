"""Word tokenization and normalization, for comparing passages regardless of case, whitespace and punctuation.

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tillmark.llm.batches import offsets_to_parent_indices, to_utf8_buffer
from tillmark.llm.hashing import RangeHasher

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self._data, self._byte_bounds = to_utf8_buffer(texts)
        self._folded = self._data.tobytes().translate(_NORMALIZATION_TABLE)
        normalized = np.frombuffer(self._folded, np.uint8)
        is_word_byte = normalized != _SPACE
        continues_word = np.zeros(len(normalized) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self._byte_bounds] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

        self.bounds = np.searchsorted(self._starts, self._byte_bounds)
        self.text_of = offsets_to_parent_indices(self.bounds)
        self.hashes = RangeHasher(normalized).of(self._starts, self._ends)
        self.phrases = RangeHasher(self.hashes)

    def fit(self, start_indices: np.ndarray, word_count: int) -> np.ndarray:
        """Return whether the n-gram of ``word_count`` words at each start index lies within a single text."""
        return (
            start_indices + word_count <= self.bounds[self.text_of[start_indices] + 1]
        )

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to positions within each word's text."""
        return word_indices - self.bounds[self.text_of[word_indices]]

    def spelling(self, start_index: int, word_count: int) -> bytes:
        """Return ``word_count`` normalized words from ``start_index``, joined by single spaces."""
        return b" ".join(
            self._folded[
                self._starts[start_index] : self._ends[start_index + word_count - 1]
            ].split()
        )

    def spans(
        self, start_indices: np.ndarray, word_counts: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each n-gram within its text, in code points."""
        text_offsets = self._code_points(self._byte_bounds[self.text_of[start_indices]])
        starts = self._starts[start_indices]
        ends = self._ends[start_indices + word_counts - 1]
        return (
            self._code_points(starts) - text_offsets,
            self._code_points(ends) - text_offsets,
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._data & 0xC0 == 0x80)
