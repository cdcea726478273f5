"""Parity sketches of shingle sets: shared helpers for the Jaccard similarity join tasks.

A sketch is a bit vector in which each shingle flips the bit indexed by its hash. Shingles common
to two sets flip the same bits, so the Hamming distance between their sketches is at most the size
of their symmetric difference. The bound still holds when a sketch is XOR-folded to fewer bits.

A full sketch has one bit per 64-bit hash and is stored sparsely, as the sorted positions of its
set bits. Folded sketches are stored as dense bit vectors.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple, Self

import numpy as np

from tiergate.llm.words import RaggedArray, mix64

# The low bits of a block key store its size band.
BAND_MASK = 63

_FOLDED_BITS_PER_SHINGLE = 16


class JaccardThreshold(NamedTuple):
    """A minimum Jaccard similarity as an exact fraction, with the bounds derived from it."""

    shared: int
    of: int

    @classmethod
    def at(cls, similarity: float) -> Self:
        fraction = Fraction(similarity).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*fraction.as_integer_ratio())

    def is_met(self, overlap, size_sum):
        """Return whether a pair of sets meets the threshold. Accepts numbers or columns."""
        return overlap * self.of >= (size_sum - overlap) * self.shared

    def greatest_difference(self, size_sum):
        """Return the maximum symmetric difference of a matching pair with this combined size."""
        return size_sum * (self.of - self.shared) // (self.of + self.shared)

    def bands(self, size: int) -> range:
        """Return the size bands a set probes; a pair is compared in its smaller set's band.

        Band ``b`` covers the sizes with bit length ``b``. An empty set has no band.
        """
        min_match_size = -(-size * self.shared // self.of)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def reach(self, size: int, band: int) -> int:
        """Return the maximum Hamming distance from a set to any match compared in this band."""
        is_own_band = band == size.bit_length()
        max_match_size = (
            size * self.of // self.shared if is_own_band else (1 << band) - 1
        )
        return self.greatest_difference(size + max_match_size)

    def block_count(self, band: int) -> int:
        """Return the band's block count: its maximum Hamming distance plus a margin.

        The margin (a third, plus four) ensures a matching pair cannot differ in every block.
        """
        return self.reach((1 << band) - 1, band) * 4 // 3 + 4


def compute_block_keys(sketch: np.ndarray, band: int, n_blocks: int) -> np.ndarray:
    """Split a full sketch into blocks and return their keys; equal blocks in a band share a key."""
    block_ids = np.arange(n_blocks + 1, dtype=np.uint64)
    bounds = (((sketch >> 32) * n_blocks) >> 32).searchsorted(block_ids)
    prefix_xor = np.zeros(len(sketch) + 1, np.uint64)
    np.bitwise_xor.accumulate(sketch, out=prefix_xor[1:])
    block_hashes = prefix_xor[bounds[1:]] ^ prefix_xor[bounds[:-1]]
    return (block_hashes ^ mix64(block_ids[1:])).view(np.int64) & ~BAND_MASK | band


def folded(sketches: RaggedArray) -> np.ndarray:
    """XOR-fold each full sketch into a row of 64-bit words, with width based on the mean size."""
    n_sketches = len(sketches.offsets) - 1
    width = _FOLDED_BITS_PER_SHINGLE * len(sketches.values) // (64 * n_sketches) + 1
    bit_positions = sketches.values.view(np.uint64)
    word_indices = sketches.owners() * width + ((bit_positions >> 6) % width).astype(
        np.int64
    )
    bits = np.zeros(n_sketches * width, np.uint64)
    np.bitwise_xor.at(bits, word_indices, np.uint64(1) << (bit_positions & 63))
    return bits.reshape(n_sketches, width)


def verify_candidates(
    sets: RaggedArray,
    candidates: Iterator[tuple[int, np.ndarray]],
    threshold: JaccardThreshold,
    component_labels: Sequence[int] | None,
) -> Iterator[tuple[int, int, float]]:
    """Yield the candidate pairs that pass the Hamming filter and then the exact Jaccard check.

    ``component_labels`` gives each set's known connected component. Pairs in the same component
    are skipped without comparison, and each match merges two components. If it is None, all
    matching pairs are yielded.
    """
    shingles = sets.split()
    sizes = sets.lengths()
    bits = folded(sets)
    labels = (
        np.arange(len(sizes))
        if component_labels is None
        else np.array(component_labels)
    )
    for left, right_indices in candidates:
        right_indices = right_indices[labels[right_indices] != labels[left]]
        distances = np.bitwise_count(bits[right_indices] ^ bits[left]).sum(
            axis=1, dtype=np.int64
        )
        pending = right_indices[
            distances
            <= threshold.greatest_difference(sizes[right_indices] + sizes[left])
        ]
        while len(pending):
            right, pending = pending[0], pending[1:]
            overlap = len(
                np.intersect1d(shingles[left], shingles[right], assume_unique=True)
            )
            size_sum = sizes[left] + sizes[right]
            if threshold.is_met(overlap, size_sum):
                yield left, right, overlap / (size_sum - overlap)
                if component_labels is not None:
                    labels[labels == labels[right]] = labels[left]
                    pending = pending[labels[pending] != labels[left]]
