"""Tokenise a block of texts by encoding only its distinct words, a fraction of its total bytes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def encode_by_words(
    data: np.ndarray,
    text_offsets: np.ndarray,
    is_word_start: np.ndarray,
    encode_fn: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Tokenise each text in the UTF-8 buffer ``data``, delimited by ``text_offsets``.

    ``is_word_start`` marks the bytes before which a text can be split without changing its tokens.
    ``encode_fn`` takes the distinct words and returns the tokens of each.
    """
    is_boundary = np.append(is_word_start, True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    dict_encoded = words.dictionary_encode()
    tokens = encode_fn(dict_encoded.dictionary).take(dict_encoded.indices)
    first_word_indices = word_offsets.searchsorted(text_offsets)
    return pa.ListArray.from_arrays(
        tokens.offsets.take(first_word_indices), tokens.values
    )
