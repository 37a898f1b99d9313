"""Byte-level BPE encoding that produces the same token ids as the ``tokenizers`` library.

Each distinct word in a block is encoded once. Simple words use ``tiktoken`` with the same
vocabulary, which applies the same merges at a fifth of the cost. The rest fall back to
``tokenizers``: special tokens, very long words, and characters whose class depends on the Unicode
version.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from hirelake.llm.blocks import sizes_to_offsets
from hirelake.llm.word_encoding import encode_by_words

# Split pattern used by the byte-level pre-tokenizer.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in the vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3)
# Stable across Unicode versions: ASCII, Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul.
STABLE_UNICODE_RANGES = (
    (0x21, 0x7E),
    (0xA1, 0x24F),
    (0x3A3, 0x45F),
    (0x2010, 0x2027),
    (0x3041, 0x3096),
    (0x30A0, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)
_STABLE_CHAR_CLASS = "".join(
    rf"\x{{{low:x}}}-\x{{{high:x}}}" for low, high in STABLE_UNICODE_RANGES
)
_SIMPLE_WORD_PATTERN = rf"^ [{_STABLE_CHAR_CLASS}][{_STABLE_CHAR_CLASS}\t\n\r ]*$"
_MAX_SIMPLE_WORD_LENGTH = 256


class ByteBpe:
    """A tokenizer that is serialized as its JSON definition and loaded lazily on first use."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        if (
            (spec["model"]["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(spec[step] for step in ("normalizer", "truncation", "padding"))
            or any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "Expected a byte-level BPE tokenizer that leaves texts as they are."
            )
        self._definition = tokenizer_json
        self._added = (
            "|".join(re.escape(token["content"]) for token in added_tokens) or "^$"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids without adding special tokens. Texts must not be null."""
        data = np.frombuffer(
            b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        # A space followed by a non-whitespace character always starts a new pre-token.
        is_word_start = np.zeros(len(data), bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_word_start[spaces] = ~np.isin(
            data[spaces + 1], _WHITESPACE_LEAD_BYTES, kind="table"
        )
        offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        return encode_by_words(data, offsets, is_word_start, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_simple = pc.and_not(
            pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN),
            pc.match_substring_regex(words, self._added),
        ).to_numpy(zero_copy_only=False)
        is_simple &= pc.binary_length(words).to_numpy() <= _MAX_SIMPLE_WORD_LENGTH

        fallback_ids = [
            self._library.encode(word, add_special_tokens=False).ids
            for word in words.filter(~is_simple).to_pylist()
        ]
        simple_ids = self._encode_at_once(words.filter(is_simple))
        encoded = pa.concat_arrays(
            [pa.array(fallback_ids, simple_ids.type), simple_ids]
        )
        return encoded.take(np.argsort(np.argsort(is_simple, kind="stable")))

    def _encode_at_once(self, words: pa.Array) -> pa.ListArray:
        """Encode the concatenated words, then recover word boundaries from the token lengths."""
        encoding, token_lengths = self._merger
        text = "".join(words.to_numpy(zero_copy_only=False))
        ids = encoding.encode_to_numpy(text, disallowed_special=())
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        list_offsets = sizes_to_offsets(token_lengths[ids]).searchsorted(word_offsets)
        return pa.ListArray.from_arrays(list_offsets, ids)

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        remapped_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        codepoint_to_byte = dict(enumerate(remapped_bytes, start=0x100))
        vocabulary = self._library.get_vocab(with_added_tokens=False)
        added_tokens = self._library.get_added_tokens_decoder()
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
            if token_id not in added_tokens
        }
        merges = json.loads(self._definition)["model"]["merges"]
        merged_ids = [vocabulary["".join(merge).replace(" ", "")] for merge in merges]
        if merged_ids != sorted(merged_ids):
            raise ValueError(
                "Expected a vocabulary that is numbered in the order of its merges."
            )
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        token_lengths[list(ranks.values())] = [len(token) for token in ranks]
        encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, token_lengths
