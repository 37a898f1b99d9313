"""Shingle sets and their parity sketches.

Each shingle flips the sketch bits selected by its hash. Shared shingles cancel when two sketches
are XORed, and every other shingle changes at most one position. The Hamming distance between two
sketches is therefore a lower bound on the size of the sets' symmetric difference. This holds for
``build_bitmap_sketches``, whose positions are single bits, and for ``JaccardThreshold.sketches``,
whose positions are 64-bit blocks that can serve as join keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.blocks import sizes_to_offsets
from hirelake.llm.words import hash_strings, find_run_starts, mix64, split_words

# Blocks per differing shingle allowed in a match, plus extra blocks to keep small sets selective.
_BLOCKS_PER_DIFFERENCE = 1.5
_EXTRA_BLOCKS = 32
_BITMAP_BITS_PER_SHINGLE = 8


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zeros after each text stop shingles from crossing text boundaries and pad short texts.
    starts = sizes_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    positions = np.arange(len(words.codes)) + words.owners * width
    padded[positions] = hash_strings(words.vocabulary)[words.codes]

    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift + len(hashes)]
    hashes = mix64(hashes)

    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


@dataclass(frozen=True)
class Sketch:
    """A set's non-zero blocks in one size band. A match in that band shares at least ``needed``."""

    band: int
    keys: np.ndarray
    needed: int


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets match when their Jaccard similarity, as a percentage, is at least ``percent``."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be between 1 and 100 percent.")

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty sets meet the Jaccard threshold."""
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def sketches(self, shingles: np.ndarray) -> Iterator[Sketch]:
        """Yield a sorted set's sketch for each size band in which it could have a match.

        Band b covers set sizes with bit length b, and a pair is compared in the band of its smaller
        set. By the pigeonhole principle, a set that differs by at most d shingles shares all but at
        most d of this set's non-zero blocks.
        """
        size = len(shingles)
        min_size = -(-size * self.percent // 100)
        max_size = size * 100 // self.percent
        for band in range(max(min_size.bit_length(), 1), size.bit_length() + 1):
            band_max = 2**band - 1
            max_band_difference = band_max * (100 - self.percent) / self.percent
            n_blocks = _EXTRA_BLOCKS + int(_BLOCKS_PER_DIFFERENCE * max_band_difference)
            block_ids = (shingles >> 32) * np.uint64(n_blocks) >> 32
            keys = np.bitwise_xor.reduceat(shingles, find_run_starts(block_ids))
            min_overlap = len(keys) - self.max_difference(
                size, max_size if size <= band_max else band_max
            )
            if min_overlap < 1:
                # Matching sets may agree only on zero blocks, so add zero as a join key.
                keys = np.append(keys, np.uint64(0))
                min_overlap = 1
            yield Sketch(band, keys + np.uint64(band), min_overlap)


def build_bitmap_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Build one parity bitmap per set, packed into 64-bit words and sized for the largest set."""
    n_words = _BITMAP_BITS_PER_SHINGLE * max(map(len, sets)) // 64 + 1
    sketches = np.zeros((len(sets), n_words), np.uint64)
    for sketch, shingles in zip(sketches, sets):
        word_indices = ((shingles >> 6) % n_words).astype(np.intp)
        np.bitwise_xor.at(sketch, word_indices, np.uint64(1) << (shingles & 63))
    return sketches
