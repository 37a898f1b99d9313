import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from hirelake.llm import exact_dedup
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows


def corpus():
    rng = random.Random(1)
    variants = [" ".join("hot text"), "hottext", "hot\ttext\n", "hot text", "Hot text"]
    texts = [*EDGE_CASE_TEXTS, *(rng.choice(variants) for _ in range(200))]
    texts += [f"text {rng.randrange(150)}" + " " * rng.randrange(2) for _ in range(300)]
    id_edge_cases = [
        (900, "twice"),
        (900, "twice"),
        (None, "twice"),
        (None, "alone"),
        (900, "other"),
    ]
    return [
        *enumerate(texts),
        *id_edge_cases,
        (-5, " " * 30 + "hottext"),
        (-5, " " * 30 + "hottext"),
    ]


def collect_duplicate_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        docs, key=lambda d: (-len(d[1] or ""), d[0] is None, d[0])
    ):
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(stripped.encode()).hexdigest()].append((doc_id, text))
    return groups


@pytest.mark.parametrize("counters", [1, 8, 4096])
def test_mark_duplicates_matches_brute_force(spark, counters):
    expected = Counter(
        (doc_id, members[0][0], len(members), rank == 0, digest)
        for digest, members in collect_duplicate_groups(corpus()).items()
        for rank, (doc_id, _) in enumerate(members)
    )
    docs = with_conflicting_columns(documents(spark, corpus()))
    assert Counter(rows(exact_dedup.mark_duplicates(docs, counters))) == expected


def test_drop_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    docs = with_conflicting_columns(documents(spark, corpus()))
    expected = documents(
        spark, (members[0] for members in collect_duplicate_groups(corpus()).values())
    )
    deduplicated = exact_dedup.drop_duplicates(docs, counters=8)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated) == rows(with_conflicting_columns(expected))


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(either_spark):
    rng = random.Random(2)
    ids = [None, None, *range(60)]
    docs = [
        (rng.choice(ids), f"{rng.randrange(90)}{' ' * (n % 3)}") for n in range(200)
    ]
    deduplicated = exact_dedup.drop_duplicates(
        documents(either_spark, docs), counters=8
    )
    assert Counter(rows(deduplicated)) == Counter(
        members[0] for members in collect_duplicate_groups(docs).values()
    )


def test_finds_every_digest_above_frequency_threshold(spark):
    digest_expr = "binary(string(IF(id % 6 < 2, id % 6, id))) AS digest"
    digests = spark.range(0, 30_000, numPartitions=5).selectExpr(digest_expr)
    frequent_digests = rows(exact_dedup.find_frequent_digests(digests, counters=6))
    assert {(b"0",), (b"1",)} <= set(frequent_digests)
    assert len(frequent_digests) <= 6


def test_empty_input(spark):
    assert rows(exact_dedup.mark_duplicates(documents(spark, []))) == []
    assert rows(exact_dedup.drop_duplicates(documents(spark, []))) == []
