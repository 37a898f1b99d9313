import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import jaccard_join, link_check
from hirelake.llm.parity_sketch import (
    JaccardThreshold,
    build_bitmap_sketches,
    build_shingle_sets,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(docs, width=5, threshold_percent=80):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc: low if label == high else label
                for doc, label in component_ids.items()
            }
    return {
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def corpus():
    """Return (doc_id, text) rows for near-duplicate detection.

    Covers edge cases, a cluster of similar texts, a chain of incremental edits,
    shared passages, and shingle counts near each size band boundary.
    """
    rng = random.Random(5)
    cluster_text, passage, chain_text = (
        generate_text(rng, 120),
        generate_text(rng, 80),
        generate_text(rng, 60),
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        cluster_text.upper(),
        "a b a b a b a b",
        "b a b a b a",
    ]
    texts += [
        apply_random_edits(rng, cluster_text, rng.randrange(7)) for _ in range(90)
    ]
    texts += [f"{generate_text(rng, rng.randrange(40))}\n{passage}" for _ in range(30)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    for size in (4, 8, 12, 16, 28, 60, 124, 252, 1000):
        words = generate_text(rng, size * 5 // 4 + 5).split()
        texts += [" ".join(words[:n]) for n in (size + 4, len(words) - 1)]
        words = generate_text(rng, len(words)).split()
        texts += [" ".join(words[:n]) for n in (size + 4, len(words))]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 45), (3, 100)])
def test_components_match_brute_force(spark, width, percent):
    actual = jaccard_join.find_near_duplicates(
        documents(spark, corpus()), width, percent
    )
    assert set(rows(actual)) == brute_force_components(corpus(), width, percent)


@pytest.mark.usefixtures("small_blocks")
def test_components_match_brute_force_with_split_groups_and_hot_keys(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(link_check, "SLICE_WEIGHT", 6 * link_check.DOCUMENT_WEIGHT)
    actual = jaccard_join.find_near_duplicates(documents(strained_spark, corpus()))
    assert set(rows(actual)) == brute_force_components(corpus())


@pytest.mark.parametrize("spread", [2**64, 2**40], ids=["even", "all in one block"])
def test_sketches_of_similar_sets_satisfy_overlap_and_hamming_bounds(spread):
    rng = np.random.default_rng(0)
    threshold = JaccardThreshold(80)
    for overlap in [*range(1, 300), 5_000]:
        hashes = rng.integers(spread, size=overlap + overlap // 4, dtype=np.uint64)
        offset = rng.integers(overlap // 4 + 1)
        left, right = np.sort(hashes[: overlap + offset]), np.sort(hashes[offset:])
        assert threshold.links(left, right)

        band = min(len(left), len(right)).bit_length()
        a, b = (
            {s.band: s for s in threshold.sketches(shingle_set)}[band]
            for shingle_set in (left, right)
        )
        assert len(np.intersect1d(a.keys, b.keys)) >= max(a.needed, b.needed) >= 1
        bitmaps = build_bitmap_sketches([left, right])
        assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(
            np.setxor1d(left, right)
        )


def test_near_duplicate_tile_has_linear_comparison_and_edge_counts(monkeypatch):
    text = generate_text(random.Random(2), 200)
    calls = []
    original_links = JaccardThreshold.links
    shingle_sets = build_shingle_sets(pa.array([f"{text} {n}" for n in range(500)]), 5)
    tile = {
        "shingles": [s.tobytes() for s in shingle_sets],
        "component": range(500),
        "probe": [True] * 500,
    }
    monkeypatch.setattr(
        JaccardThreshold,
        "links",
        lambda *args: calls.append(1) or original_links(*args),
    )
    edges = link_check.merge_linked(pa.table(tile), JaccardThreshold(80))
    assert set(rows(edges)) == {(n, 0) for n in range(1, 500)}
    assert len(calls) == 499


def test_drop_near_duplicates_preserves_columns_and_handles_duplicate_and_null_ids(
    spark,
):
    text = generate_text(random.Random(1), 100)
    expected = [(1, text), (None, text), (3, None), (4, None), (5, "z")]
    docs = documents(spark, [*expected, (1, text), (2, f"{text} more"), (5, "a")])
    deduplicated = jaccard_join.drop_near_duplicates(with_conflicting_columns(docs))
    assert Counter(rows(deduplicated)) == Counter(
        rows(with_conflicting_columns(documents(spark, expected)))
    )


def test_empty_input(spark):
    assert rows(jaccard_join.find_near_duplicates(documents(spark, []))) == []
