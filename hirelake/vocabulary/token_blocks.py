"""Token-level processing for phrase discovery, run in Spark's Python workers.

Each block dictionary-encodes the tokens of a group of postings, so Spark counts and joins a token
once per block instead of once per occurrence. This module imports no functions or classes from the
package because it is pickled by value and shipped to the workers with the job.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.functions.text import HAN

_LINE_BREAK = r"\r\n?|[\v\f\x{85}\x{2028}\x{2029}]"
_SPECIAL_WHITESPACE = (
    r"\t\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}"
)
_WHITESPACE_RUN = f"[ {_SPECIAL_WHITESPACE}]{{2,}}|[{_SPECIAL_WHITESPACE}]"


def encode(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode ``posting_id`` and ``gaps`` as token blocks, one row per block.

    A block holds up to ``block_bytes`` of text plus at most one more posting.
    """
    for batch in batches:
        gaps = batch["gaps"]
        byte_offsets = _sizes_to_offsets(pc.binary_length(gaps.flatten()))
        block_ids = (
            byte_offsets[_sizes_to_offsets(gaps.value_lengths())[:-1]] // block_bytes
        )
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(batch)]
        ):
            yield _build_token_block(batch.slice(start, stop - start))


def fill_slots(
    batches: Iterator[pa.RecordBatch], max_words: int, max_characters: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shortest phrase after each opening token. Blocks must include ``borders``."""
    for batch in batches:
        for block in batch.to_struct_array():
            yield _extract_candidates(block, max_words, max_characters)


def _build_token_block(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode the tokens and count each overall, before mentions and after mentions."""
    # A gap is padded with one character of each adjacent mention, or a newline at the text's ends.
    gaps = postings["gaps"].flatten()
    follows = pc.invert(pc.starts_with(gaps, "\n"))
    precedes = pc.invert(pc.ends_with(gaps, "\n"))
    gaps = pc.if_else(follows, pc.utf8_replace_slice(gaps, 0, 1, ""), gaps)
    gaps = pc.if_else(precedes, pc.utf8_slice_codeunits(gaps, 0, -1), gaps)

    tokens, gap_offsets = _tokenize(gaps)
    encoded = tokens.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_codes = len(encoded.dictionary)
    non_empty = np.diff(gap_offsets) > 0
    opening_codes = codes[gap_offsets[1:][non_empty & np.asarray(precedes)] - 1]
    closing_codes = codes[gap_offsets[:-1][non_empty & np.asarray(follows)]]
    int_cols = {
        "posting_ends": gap_offsets[
            _sizes_to_offsets(postings["gaps"].value_lengths())[1:]
        ],
        "gap_offsets": gap_offsets,
        "n": np.bincount(codes, minlength=n_codes),
        "n_opening": np.bincount(opening_codes, minlength=n_codes),
        "n_closing": np.bincount(closing_codes, minlength=n_codes),
    }
    list_cols = {"posting_ids": postings["posting_id"], "tokens": encoded.dictionary}
    list_cols |= {
        name: pa.array(values, pa.int32()) for name, values in int_cols.items()
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in list_cols.items()
    }
    return pa.record_batch(
        row | {"codes": [codes.astype(np.min_scalar_type(n_codes)).tobytes()]}
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array and the offset of each text within it.

    A token is a Latin word or any other single character, including any leading space.
    """
    texts = pc.replace_substring_regex(texts, _LINE_BREAK, "\n")
    texts = pc.ascii_rtrim(pc.replace_substring_regex(texts, _WHITESPACE_RUN, " "), " ")
    text_offsets = _sizes_to_offsets(pc.binary_length(texts))
    data_buffer = texts.buffers()[2]
    utf8 = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(utf8) + 1, bool)
    is_boundary[text_offsets] = True

    is_continuation = ((utf8 & 0xC0) == 0x80) | _word_continuation_mask(
        utf8, is_boundary
    )
    is_continuation[1:] |= utf8[:-1] == ord(" ")
    offsets = np.flatnonzero(np.append(~is_continuation, True)).astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data_buffer
    )
    return tokens, np.searchsorted(offsets, text_offsets)


def _word_continuation_mask(utf8: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Flag all but the first byte of each word: ``[a-z0-9][a-z0-9+#]*([.-][a-z0-9+#]+)*``."""
    is_alnum = (utf8 >= ord("a")) & (utf8 <= ord("z")) | (utf8 >= ord("0")) & (
        utf8 <= ord("9")
    )
    is_word_char = is_alnum | (utf8 == ord("+")) | (utf8 == ord("#"))
    is_connector = (utf8 == ord(".")) | (utf8 == ord("-"))
    is_connector &= (
        np.roll(is_word_char, 1) & np.roll(is_word_char, -1) & ~is_boundary[1:]
    )
    may_continue = (is_word_char | is_connector) & ~is_boundary[:-1]

    # A run of symbols is part of a word only if it follows a letter or digit.
    in_word = is_alnum.copy()
    symbol_idx = np.flatnonzero(may_continue & ~is_alnum)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(symbol_idx, prepend=-1) > 1, symbol_idx, 0)
    )
    in_word[symbol_idx] = is_alnum[run_starts - 1]
    return may_continue & np.roll(in_word, 1)


def _extract_candidates(
    block: pa.StructScalar, max_words: int, max_characters: int
) -> pa.RecordBatch:
    tokens = block["tokens"].values
    boundary_tokens = block["borders"].values
    trimmed_tokens = pc.ascii_ltrim(tokens, " ")
    codes = np.frombuffer(
        block["codes"].as_buffer(), np.min_scalar_type(len(tokens))
    ).astype(int)
    opening_freq, closing_freq = np.zeros((2, len(tokens)))
    opening_freq[boundary_tokens.field("code")] = boundary_tokens.field("opening")
    closing_freq[boundary_tokens.field("code")] = boundary_tokens.field("closing")
    is_word, is_han = (
        np.asarray(pc.match_substring_regex(trimmed_tokens, f"^[{char_range}]"))[codes]
        for char_range in ("a-z", HAN)
    )
    is_gap_boundary = np.zeros(len(codes) + 1, bool)
    is_gap_boundary[block["gap_offsets"].values] = True

    # A phrase must use a single script and lie in the same gap as both of its context tokens.
    starts = np.flatnonzero(
        np.roll((opening_freq > 0)[codes], 1)
        & (is_word | is_han)
        & ~is_gap_boundary[:-1]
    )
    is_break = (
        (is_word != np.roll(is_word, 1))
        | (is_han != np.roll(is_han, 1))
        | is_gap_boundary[:-1]
    )
    max_lengths = np.where(is_han[starts], max_characters, max_words)
    max_ends = np.minimum(_find_next_marked(is_break, starts + 1), starts + max_lengths)
    ends = _find_next_marked((closing_freq > 0)[codes], starts + 1 + is_han[starts])
    is_valid = (ends <= max_ends) & ~is_gap_boundary[ends]
    starts, ends = starts[is_valid], ends[is_valid]

    offsets = _sizes_to_offsets(ends - starts)
    token_idx = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    phrases = pa.ListArray.from_arrays(offsets, tokens.take(codes[token_idx]))
    posting_idx = np.searchsorted(block["posting_ends"].values, starts, "right")
    opening_codes = codes[starts - 1]
    closing_codes = codes[ends]
    return pa.record_batch(
        {
            "posting_id": block["posting_ids"].values.take(posting_idx),
            "surface": pc.ascii_ltrim(
                pc.binary_join(phrases, pa.scalar("", tokens.type)), " "
            ),
            "opener": trimmed_tokens.take(opening_codes),
            "opening": opening_freq[opening_codes],
            "closer": trimmed_tokens.take(closing_codes),
            "closing": closing_freq[closing_codes],
        }
    )


def _find_next_marked(mask: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the first true index at or after each of ``places``, or ``len(mask)`` if none."""
    true_idx = np.flatnonzero(mask)
    return np.append(true_idx, len(mask))[np.searchsorted(true_idx, places)]


def _sizes_to_offsets(sizes: pa.Array | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(np.asarray(sizes), dtype=np.int64))
