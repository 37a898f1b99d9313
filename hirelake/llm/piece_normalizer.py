"""SentencePiece text normalisation with byte-level alignment to the original text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_SYMBOL = "▁".encode()

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5


@dataclass(frozen=True)
class Normalizer:
    """A model's precompiled character map and whitespace rules.

    The map is a double-array ``trie`` whose leaves point into the NUL-terminated ``replacements``.
    ``protected`` matches user-defined symbols, which the map must leave unchanged.
    """

    trie: np.ndarray
    replacements: bytes
    protected: re.Pattern | None
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def of_model(cls, model_proto: bytes) -> "Normalizer":
        """Read the normaliser from a serialised model."""
        spec = _parse_submessage(model_proto, _NORMALIZER)
        if _parse_submessage(model_proto, _TRAINER).get(
            _SPACE_AS_SUFFIX
        ) or not spec.get(_ESCAPE_SPACES, True):
            raise ValueError("Expected a model that marks the start of a word with ▁.")
        charmap = spec.get(_CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(charmap[:4], "little")
        return cls(
            trie=np.frombuffer(charmap[4:trie_end], "<u4").astype(np.int64),
            replacements=charmap[trie_end:],
            protected=_compile_user_symbol_pattern(model_proto) if charmap else None,
            dummy_prefix=bool(spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(spec.get(_SQUEEZE_SPACES, True)),
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and each byte's offset in ``text``, plus an end offset.

        A byte's offset is the start of the source character or matched rule that produced it.
        """
        if not text:
            return b"", np.zeros(1, np.int32)
        normalized, alignment = self._apply_map(text)
        if self.squeeze_spaces:
            normalized, alignment = _collapse_spaces(normalized, alignment)
        alignment = np.append(alignment, np.int32(len(text)))
        if self.dummy_prefix:
            normalized = b" " + normalized
            alignment = np.append(alignment[:1], alignment)

        widths = np.ones(len(alignment), np.intp)
        widths[:-1][np.frombuffer(normalized, np.uint8) == 0x20] = len(SPACE_SYMBOL)
        normalized = normalized.replace(b" ", SPACE_SYMBOL)
        alignment = alignment.repeat(widths)
        if self.squeeze_spaces:
            normalized = normalized.decode().rstrip(SPACE_SYMBOL.decode()).encode()
        return normalized, alignment[: len(normalized) + 1]

    def _apply_map(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Apply the character map from left to right using longest-prefix matching."""
        data = np.frombuffer(text, np.uint8)
        is_char_start = data & 0xC0 != 0x80
        char_starts = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        if not len(self.trie):
            return text, char_starts

        matches = self._longest_rules(data, np.flatnonzero(is_char_start))
        for symbol in self.protected.finditer(text) if self.protected else ():
            matches[symbol.start()] = symbol.end(1), symbol[1]
        parts, alignments, pos = [], [], 0
        for start, (stop, replacement) in sorted(matches.items()):
            if start >= pos:
                parts += text[pos:start], replacement
                alignments += char_starts[pos:start], np.full(
                    len(replacement), start, np.int32
                )
                pos = stop
        return b"".join([*parts, text[pos:]]), np.concatenate(
            [*alignments, char_starts[pos:]]
        )

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each start to its longest match's (end, replacement) in one vectorised trie walk."""
        # The sentinel 256 matches no node label, so traversal cannot run past the end of the text.
        data = np.append(data.astype(np.int16), 256)
        nodes = np.full(len(starts), _child_offsets(self.trie[0]))
        depth = 0
        matches = {}
        while len(starts):
            labels = data[starts + depth]
            nodes ^= labels
            units = self.trie.take(nodes, mode="clip")
            is_active = units & 0x800000FF == labels
            starts = starts[is_active]
            units = units[is_active]
            depth = depth + 1
            nodes = nodes[is_active] ^ _child_offsets(units)
            has_leaf = units & 0x100 != 0
            replacement_offsets = self.trie[nodes[has_leaf]] & 0x7FFFFFFF
            for start, offset in zip(
                starts[has_leaf].tolist(), replacement_offsets.tolist()
            ):
                end = self.replacements.index(0, offset)
                matches[start] = start + depth, self.replacements[offset:end]
        return matches


def disable_normalizer(model_proto: bytes) -> bytes:
    """Append a spec that disables normalisation. Later protobuf fields override earlier ones."""
    spec = bytes(
        [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
    )
    return model_proto + bytes([_NORMALIZER << 3 | 2, len(spec)]) + spec


def is_bpe(model_proto: bytes) -> bool:
    """Return whether the model uses byte-pair encoding (BPE)."""
    return _parse_submessage(model_proto, _TRAINER).get(_MODEL_TYPE) == _BPE


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _collapse_spaces(text: bytes, alignment: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse other runs to the spaces of their first source character."""
    data = np.frombuffer(text, np.uint8)
    non_space = data != 0x20
    run_start = np.maximum.accumulate(np.arange(1, len(data) + 1) * non_space)
    keep_mask = non_space | (run_start > 0) & (
        alignment == alignment.take(run_start, mode="clip")
    )
    return data[keep_mask].tobytes(), alignment[keep_mask]


def _compile_user_symbol_pattern(model_proto: bytes) -> re.Pattern | None:
    pieces = (
        dict(_fields(value))
        for number, value in _fields(model_proto)
        if number == _PIECES
    )
    symbols = [
        piece[_PIECE_TEXT]
        for piece in pieces
        if piece.get(_PIECE_TYPE) == _USER_DEFINED
    ]
    longest_first = b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
    return re.compile(b"(?=(%b))" % longest_first) if symbols else None


def _parse_submessage(message: bytes, field_number: int) -> dict[int, int | bytes]:
    return dict(
        _fields(b"".join(value for n, value in _fields(message) if n == field_number))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
