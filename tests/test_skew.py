"""Compare the skew-safe operators with reference implementations, with and without hot keys."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest

from hirelake.analytics import bundles, course_fit
from hirelake.operators.components import connected_components
from hirelake.operators.quantiles import compute_medians
from hirelake.operators.skew import (
    broadcast_or_salted_join,
    salted_join,
    with_window_columns,
)
from hirelake.plans.catalog import QUERIES
from tests.support import assert_tables_equal, run_reference_query, rows

SKEWED_KEYS = ("hot", "hot", "hot", "warm", "cool", None)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_regular_join(strained_spark, how):
    key_expr = "IF(id % 3 = 0, id % 2, nullif(id, 7)) AS key"
    facts = strained_spark.range(300).selectExpr(key_expr, "id")
    lookup = strained_spark.range(1, 200, 2).selectExpr("id AS key", "-id AS looked_up")
    assert_tables_equal(
        salted_join(facts, lookup, ["key"], "id", how), facts.join(lookup, "key", how)
    )


def test_broadcast_or_salted_join_broadcasts_only_small_tables(spark, strained_spark):
    for session, expect_broadcast in ((spark, True), (strained_spark, False)):
        facts = session.range(40).selectExpr("id AS key", "id")
        lookup = session.range(20).selectExpr("id AS key", "-id AS looked_up")
        joined = broadcast_or_salted_join(facts, lookup, ["key"], "id")
        assert (
            "strategy=broadcast" in joined._jdf.queryExecution().toString()
        ) == expect_broadcast
        assert_tables_equal(joined, facts.join(lookup, "key", "left"))


def test_salted_join_accepts_precomputed_key_counts(strained_spark):
    facts = strained_spark.range(300).selectExpr(
        "IF(id % 3 = 0, 0, id % 70) AS key", "id"
    )
    key_counts = facts.groupBy("key").count()
    joined = salted_join(facts, key_counts, ["key"], "id", counted_in="count")
    assert_tables_equal(joined, facts.join(key_counts, "key"))


def test_salted_join_distributes_hot_key_across_partitions(strained_spark):
    session = strained_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.hirelake.hotKeyRows", "100")
    facts = session.range(8000).selectExpr("0L AS key", "id")
    joined = salted_join(facts, session.range(5).toDF("key"), ["key"], "id")
    rows_per_partition = Counter(rows(joined.selectExpr("spark_partition_id()")))
    assert rows_per_partition.total() == 8000
    assert max(rows_per_partition.values()) < 4000


def test_window_columns_match_python_reference(either_spark):
    rng = random.Random(2)
    labels = ("a", "b", None)
    data = [
        (rng.choice(SKEWED_KEYS), n, rng.randrange(5), rng.choice(labels))
        for n in range(200)
    ]
    df = either_spark.createDataFrame(data, "key string, n int, size int, tag string")

    expected = []
    for _, group_rows in groupby(
        sorted(data, key=lambda r: (str(r[0]), -r[1])), lambda r: r[0]
    ):
        group_rows = list(group_rows)
        running_totals = list(accumulate(row[2] for row in group_rows))
        tags = [None, *(row[3] for row in group_rows), None]
        for i, row in enumerate(group_rows):
            lag_lead_first = tags[i], tags[i + 2], tags[1]
            expected.append(
                (*row, running_totals[i], running_totals[-1], *lag_lead_first)
            )
    actual = with_window_columns(df, ["key"], ["-n"], ["size"], ["tag"], ["tag"])
    assert Counter(rows(actual)) == Counter(expected)


def test_medians_are_exact(either_spark):
    rng = random.Random(4)
    groups = {
        n: [rng.randrange(40) / 4 for _ in range(n)] for n in (0, 1, 2, 7, 500, 501)
    }
    counts = Counter(
        (size, value) for size, values in groups.items() for value in (*values, None)
    )
    histogram = either_spark.createDataFrame(
        [(*key, n) for key, n in counts.items()], "size int, value double, n bigint"
    )
    assert set(rows(compute_medians(histogram, ["size"]))) == {
        (size, size + 1, size, statistics.median(values) if values else None)
        for size, values in groups.items()
    }


def test_connected_components_on_chain_and_star_graphs(either_spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    edges += [("star", f"star{n}") for n in range(60)] + [
        ("pair1", "pair2"),
        ("loop", "loop"),
    ]
    labelled = rows(
        connected_components(either_spark.createDataFrame(edges, "a string, b string"))
    )
    assert sorted(node for node, _ in labelled) == sorted(
        {node for edge in edges for node in edge}
    )
    assert {(node[:4], component) for node, component in labelled} == {
        ("chai", "chain0"),
        ("star", "star"),
        ("pair", "pair1"),
        ("loop", "loop"),
    }


def test_connected_components_on_sorted_chain_and_empty_graph(spark):
    chain = spark.range(400).selectExpr("id AS a", "id + 1 AS b")
    assert set(rows(connected_components(chain))) == {(node, 0) for node in range(401)}
    assert rows(connected_components(chain.limit(0))) == []


@pytest.mark.parametrize(
    "name", ["skill_bundles", "syllabus_coverage", "curriculum_next_skills"]
)
def test_query_matches_reference_above_broadcast_limits(
    name, spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(bundles, "MAX_BROADCAST_SETS", 0)
    monkeypatch.setattr(course_fit, "MAX_BROADCAST_SKILLS", 0)
    assert_tables_equal(
        QUERIES[name](spark, odd_folder),
        run_reference_query(odd_folder, f"SELECT * FROM {name}"),
    )
