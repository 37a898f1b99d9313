"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text.

Text is normalised here to record the source offset of each normalised byte. The ``sentencepiece``
library segments the result, and piece boundaries are mapped back through that alignment. No shuffle
is needed.

Null text is treated as empty and has no pieces. Every row is encoded, including duplicates and rows
with a null id. Only ``doc_id`` and ``text`` are read. Empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from hirelake.llm.blocks import map_blocks, sizes_to_offsets
from hirelake.llm.documents import select_texts
from hirelake.llm.piece_normalizer import (
    SPACE_SYMBOL,
    Normalizer,
    is_bpe,
    disable_normalizer,
)
from hirelake.llm.word_encoding import encode_by_words


def encode(docs: DataFrame, model_file: str, round_trip: bool = False) -> DataFrame:
    """Tokenise each row, returning ``doc_id`` and its pieces' ``ids``, ``starts`` and ``ends``.

    Piece i covers the UTF-8 bytes ``[starts[i], ends[i])`` of the original text. When one character
    produces several pieces, the last gets its span and the others get empty spans.
    ``round_trip`` decodes the ids into an extra ``decoded`` column in the same pass.
    """
    model = PieceModel(Path(model_file).read_bytes())

    def encode_block(block: pa.RecordBatch) -> dict:
        ids, starts, ends = model.encode(block["text"])
        columns = {
            "doc_id": block["doc_id"],
            "ids": ids,
            "starts": starts,
            "ends": ends,
        }
        return columns | {"decoded": model.decode(ids)} if round_trip else columns

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return map_blocks(
        select_texts(docs), encode_block, schema + ", decoded string" * round_trip
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into ``text``, skipping null elements and treating null arrays as empty."""
    model = PieceModel(Path(model_file).read_bytes())

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.decode, batches)

    ids = expr("coalesce(array_compact(ids), array())")
    return df.withColumn("text", arrow_udf(decode_ids, "string")(ids))


class PieceModel:
    """A SentencePiece model that is sent to executors as bytes and loaded lazily."""

    def __init__(self, model: bytes):
        self._model = model
        self._normalizer = Normalizer.of_model(model)
        self._is_bpe = is_bpe(model)

    def encode(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray, pa.ListArray]:
        """Return each text's piece ids and start and end byte offsets. Texts must be non-null."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized_texts, alignments = zip(*map(self._normalizer.normalize, raw_texts))
        data = np.frombuffer(b"".join(normalized_texts), np.uint8)
        offsets = sizes_to_offsets([len(text) for text in normalized_texts])
        pieces = encode_by_words(
            data, offsets, self._word_openings(data), self._segment
        )

        # Each text's alignment has an extra end offset, so shift positions by the text index.
        ids, widths = (field.to_numpy() for field in pieces.values.flatten())
        text_indices = np.repeat(
            np.arange(len(texts)), pieces.value_lengths().to_numpy()
        )
        ends = np.cumsum(widths) + text_indices
        alignments = np.concatenate(alignments)
        columns = ids, alignments[ends - widths], alignments[ends]
        return tuple(
            pa.ListArray.from_arrays(pieces.offsets, values) for values in columns
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into a string."""
        flat_ids = ids.values.to_numpy()
        bounds = pairwise(ids.offsets.to_numpy())
        decoded = [
            self._decoder.decode(flat_ids[start:stop].tolist())
            for start, stop in bounds
        ]
        return pa.array(decoded, pa.string())

    def _word_openings(self, data: np.ndarray) -> np.ndarray:
        """Mark the first ▁ of each run, if the model guarantees a piece boundary there."""
        is_start = np.zeros(len(data), bool)
        symbol_len = len(SPACE_SYMBOL)
        if self._keeps_words_apart:
            first, second, third = SPACE_SYMBOL
            is_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_start[symbol_len:] &= ~is_start[:-symbol_len]
        return is_start

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Segment each normalised word into pieces with an ``id`` and a ``width`` in bytes."""
        words = words.to_numpy(zero_copy_only=False).tolist()
        segmented = self._segmenter.encode(words, num_threads=1)
        offsets = sizes_to_offsets([len(ids) for ids in segmented])
        ids = np.fromiter(chain.from_iterable(segmented), np.int32, offsets[-1])
        widths = self._piece_widths[ids]

        # An unknown piece's width is the byte length of the text it replaces.
        unk_positions = np.flatnonzero(ids == self._segmenter.unk_id())
        for word_idx in np.unique(
            offsets.searchsorted(unk_positions, side="right") - 1
        ):
            surfaces = self._segmenter.encode_as_pieces(words[word_idx])
            widths[offsets[word_idx] : offsets[word_idx + 1]] = [
                len(s.encode()) for s in surfaces
            ]
        pieces = pa.StructArray.from_arrays([ids, widths], ["id", "width"])
        return pa.ListArray.from_arrays(offsets, pieces)

    @cached_property
    def _decoder(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _segmenter(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=disable_normalizer(self._model)
        )

    @cached_property
    def _pieces(self) -> list[str]:
        return self._segmenter.id_to_piece(list(range(self._segmenter.vocab_size())))

    @cached_property
    def _piece_widths(self) -> np.ndarray:
        is_byte = self._segmenter.is_byte(list(range(len(self._pieces))))
        return np.where(is_byte, 1, [len(piece.encode()) for piece in self._pieces])

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether BPE merges stay within words, i.e. no piece has ▁ after another character."""
        space = SPACE_SYMBOL.decode()
        return self._is_bpe and not any(
            space in piece.lstrip(space) for piece in self._pieces
        )
