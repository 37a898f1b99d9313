import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hirelake.llm import packing
from hirelake.llm.byte_bpe import STABLE_UNICODE_RANGES, ByteBpe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, shuffled_rows


@pytest.fixture(scope="module")
def library_ids(bpe_file):
    tokenizer = Tokenizer.from_file(bpe_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_gapless_sequences(packed, capacity):
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_token_ids_match_reference_tokenizer(bpe_file, library_ids):
    rng = random.Random(1)
    fragments = [*"ab1'sé.  \n\t\r\x1c  　資🎉́\U00011f04", "'ll", "<|endoftext|>"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5_000)
    ]
    stable_chars = (
        chr(code)
        for low, high in STABLE_UNICODE_RANGES
        for code in range(low, high + 1)
    )
    texts += [f"x {c}a{c}1{c}.{c}'s {c}" for c in stable_chars]
    encoded = ByteBpe(Path(bpe_file).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert encoded.to_pylist() == [library_ids(text) for text in texts]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Path(tokenizer_dir, "word_bpe_49k.json").read_text(encoding="utf-8"))


@pytest.mark.usefixtures("small_blocks")
def test_splits_only_long_documents_with_remainder_in_first_chunk(
    spark, bpe_file, library_ids
):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *(" a" * n for n in (62, 63, 64, 127, 128))]),
        (None, "x"),
    ] * 2
    expected = Counter()
    for doc_id, text in docs:
        token_ids = [*library_ids(text), 0]
        stops = sorted(range(len(token_ids), 0, -64))
        for chunk_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            token_bytes = np.array(token_ids[start:stop], "<u4").tobytes()
            expected[doc_id, chunk_index, start, stop - start, token_bytes] += 1
    df = with_conflicting_columns(documents(spark, docs))
    assert Counter(rows(packing.chunk_documents(df, bpe_file, capacity=64))) == expected


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert packing.best_fit([5, 7, 3, 4, 2, 1], 10) == (
        [0, 1, 1, 0, 4, 0],
        [0, 0, 7, 5, 0, 9],
    )


def test_tree_merge_combines_underfilled_bins_across_partitions(spark):
    chunks = spark.range(3_000).selectExpr("1 + pmod(hash(id), 40) AS length")
    packed = packing.pack(
        with_conflicting_columns(chunks), capacity=1_000, items_per_partition=12
    )
    min_sequences = math.ceil(
        sum(length for (length,) in rows(chunks, "length")) / 1_000
    )
    assert packed.count() == 3_000
    assert count_gapless_sequences(packed, 1_000) <= 1.2 * min_sequences
    assert set(rows(packed, "item", "size")) == {("own item", "own size")}


def test_full_chunks_get_dedicated_sequences_without_shuffling(spark):
    chunks = spark.range(2_000).selectExpr("IF(id < 20, 5, 10) AS length")
    with shuffled_rows(spark) as shuffle_counts:
        assert count_gapless_sequences(packing.pack(chunks, 10), 10) == 1_990
    assert max(shuffle_counts) <= 20


def test_packing_terminates_when_no_chunks_can_be_combined(spark):
    chunks = spark.range(300).selectExpr("60 AS length")
    assert (
        count_gapless_sequences(packing.pack(chunks, 100, items_per_partition=20), 100)
        == 300
    )


def test_invalid_lengths_get_null_offsets(spark):
    chunks = spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int")
    assert set(rows(packing.pack(chunks, 10), "length", "offset")) == {
        (None, None),
        (0, None),
        (11, None),
        (10, 0),
    }


@pytest.mark.usefixtures("small_blocks")
def test_sequences_preserve_all_document_tokens(spark, bpe_file, library_ids):
    rng = random.Random(2)
    docs = list(enumerate(generate_text(rng, rng.randrange(60)) for _ in range(200)))
    sequences = rows(packing.build_sequences(documents(spark, docs), bpe_file, 256))
    tokens_by_doc = defaultdict(list)
    for _, token_bytes, doc_ids, offsets in sequences:
        for doc_id, chunk in zip(
            doc_ids, np.split(np.frombuffer(token_bytes, "<u4"), offsets[1:])
        ):
            tokens_by_doc[doc_id] += chunk.tolist()
    assert tokens_by_doc == {doc_id: [*library_ids(text), 0] for doc_id, text in docs}
    assert len(sequences) <= sum(map(len, tokens_by_doc.values())) / 256 + 2


def test_empty_input(spark, bpe_file):
    assert rows(packing.build_sequences(documents(spark, []), bpe_file)) == []
