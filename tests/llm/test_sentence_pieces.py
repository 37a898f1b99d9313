import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hirelake.llm import sentence_pieces
from hirelake.llm.sentence_pieces import PieceModel
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows

# Serialised SentencePiece entry for the user-defined symbol "ａｂ".
USER_SYMBOL = b"\x0a\x0a\x0a\x06" + "ａｂ".encode() + b"\x18\x04"


def with_normalization_rules(
    piece_file, rule_name, remove_extra_whitespaces=True, add_dummy_prefix=True
):
    """Return the serialised model with a built-in SentencePiece character map appended."""
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=add_dummy_prefix,
        escape_whitespaces=True,
        remove_extra_whitespaces=remove_extra_whitespaces,
    )
    return Path(piece_file).read_bytes() + normalizer.serialized_model_proto()


def edge_case_texts():
    rng = random.Random(4)
    fragments = [*"abE1   \n\t\x00\x07▁ａｂﬁ㍿é΅　​ｶﾞ資🎉", "the", "é"]
    generated = (
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)
    )
    return [*(text or "" for text in EDGE_CASE_TEXTS), *generated]


def tokenize_with_source_text(model, text):
    ids, starts, ends = (
        column[0].as_py() for column in PieceModel(model).encode(pa.array([text]))
    )
    pieces = SentencePieceProcessor(model_proto=model).id_to_piece(ids)
    return [
        (p, text.encode()[start:end].decode())
        for p, start, end in zip(pieces, starts, ends)
    ]


@pytest.mark.parametrize(
    ("rule_name", "squeeze", "prefix", "symbols"),
    [
        ("identity", False, True, b""),
        ("nmt_nfkc", True, True, b""),
        ("nmt_nfkc", False, True, USER_SYMBOL),
        ("nfkc_cf", True, False, b""),
    ],
)
def test_token_ids_match_sentencepiece_and_spans_are_contiguous(
    piece_file, rule_name, squeeze, prefix, symbols
):
    model = with_normalization_rules(piece_file, rule_name, squeeze, prefix) + symbols
    texts = edge_case_texts()
    ids, starts, ends = (
        column.to_pylist() for column in PieceModel(model).encode(pa.array(texts))
    )
    assert ids == SentencePieceProcessor(model_proto=model).encode(texts)
    for text, text_starts, text_ends in zip(texts, starts, ends):
        assert text_starts[1:] == text_ends[:-1]
        spans = [
            text.encode()[start:end].decode()
            for start, end in zip(text_starts, text_ends)
        ]
        assert (
            "".join(spans) == text
            if rule_name == "identity"
            else "".join(spans) in text
        )


def test_token_offsets_map_to_original_text(piece_file):
    assert tokenize_with_source_text(
        with_normalization_rules(piece_file, "nmt_nfkc"), "  ｔｈｅ 　 ﬁrst 𓀀 "
    ) == [
        ("▁the", "ｔｈｅ"),
        ("▁first", " 　 ﬁrst"),
        ("▁", " "),
        ("<0xF0>", ""),
        ("<0x93>", ""),
        ("<0x80>", ""),
        ("<0x80>", "𓀀"),
    ]


@pytest.mark.usefixtures("small_blocks")
def test_edge_case_round_trip_matches_sentencepiece(spark, piece_file):
    processor = SentencePieceProcessor(model_file=piece_file)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(edge_case_texts()[-400:]),
        (None, "no id"),
        (5, "x"),
    ]
    expected = Counter(
        (doc_id, tuple(ids), processor.decode(ids), processor.decode(ids))
        for doc_id, text in docs
        for ids in [processor.encode(text or "")]
    )
    df = with_conflicting_columns(documents(spark, docs))
    encoded = sentence_pieces.encode(df, piece_file, round_trip=True)
    actual = rows(
        sentence_pieces.decode(encoded, piece_file), "doc_id", "ids", "decoded", "text"
    )
    assert (
        Counter((doc_id, tuple(ids), *texts) for doc_id, ids, *texts in actual)
        == expected
    )


def test_null_or_empty_ids_decode_to_empty_string(spark, piece_file):
    ids_df = spark.createDataFrame([(None,), ([],), ([None],)], "ids array<int>")
    assert rows(sentence_pieces.decode(ids_df, piece_file), "text") == [("",)] * 3


def test_empty_input_and_null_text(spark, piece_file):
    assert rows(sentence_pieces.encode(documents(spark, []), piece_file)) == []
    encoded = sentence_pieces.encode(
        documents(spark, [(1, None)]), piece_file, round_trip=True
    )
    assert rows(encoded) == [(1, [], [], [], "")]
