"""Dictionary-encode the words in a block of texts so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: word ``i`` is ``vocabulary[codes[i]]``, in text ``owners[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, minlength=len(self.counts))

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values for each text, returning 0 for texts without words."""
        return self.total(values) / np.maximum(self.counts, 1)

    def matching(self, pattern: str) -> np.ndarray:
        """Return a mask of the words that contain a match for the RE2 pattern."""
        matches = pc.match_substring_regex(self.vocabulary, pattern)
        return matches.to_numpy(zero_copy_only=False)[self.codes]

    def tally(
        self, values: np.ndarray, n_values: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count words by (text index, value). Values must be less than ``n_values``."""
        pair_keys, counts = np.unique(
            self.owners * n_values + values, return_counts=True
        )
        return *np.divmod(pair_keys, max(n_values, 1)), counts


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Texts must be non-null."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )[non_empty]
    encoded = words.dictionary_encode()
    counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], text_indices, counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]
