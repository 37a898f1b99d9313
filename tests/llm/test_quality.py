import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import quality
from hirelake.llm.factorization_machine import (
    FactorizationMachine,
    fit_factorization_machine,
)
from hirelake.llm.labelled import sample_training_data
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

LABELS = "doc_id long, quality int"
# Transformations that corrupt text to produce low-quality examples.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " >> "),
    lambda text: " ".join(text.split()[:3] * 40),
)


def make_sparse_vectors(*sparse_rows):
    entry_type = pa.struct({"index": pa.int32(), "value": pa.float32()})
    return pa.array(sparse_rows, pa.list_(entry_type))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(20, 300)) for _ in range(600)]
    docs = [
        (n, text if n % 4 else rng.choice(TEXT_CORRUPTIONS)(text))
        for n, text in enumerate(texts)
    ]
    labels = spark.createDataFrame([(n, int(n % 4 > 0)) for n in range(400)], LABELS)
    return with_conflicting_columns(documents(spark, docs)), labels


@pytest.fixture(scope="module")
def model(labelled):
    return quality.fit(*labelled)


def test_linear_time_scores_match_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        np.array([0.2]), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    row = [(1, 0.5), (4, -1.0), (5, 2.0), (8, 0.25)]
    margin = 0.2 + sum(fm.weights[i] * x for i, x in row)
    for (i, x), (j, y) in combinations(row, 2):
        margin += fm.factors[:, i] @ fm.factors[:, j] * x * y
    expected = 1 / (1 + np.exp([-margin, -0.2]))
    assert fm.probabilities(make_sparse_vectors(row, [])) == pytest.approx(expected)


def test_factorization_machine_learns_xor():
    features = make_sparse_vectors(
        *([(a, 1.0), (2 + b, 1.0)] for a in (0, 1) for b in (0, 1))
    )
    fm = fit_factorization_machine(
        features, np.array([0, 1, 1, 0]), 4, rank=2, steps=300, penalty=0
    )
    assert fm.probabilities(features) == pytest.approx([0, 1, 1, 0], abs=0.05)


@pytest.mark.usefixtures("small_blocks")
def test_held_out_accuracy(labelled, model):
    held_out = labelled[0].filter("doc_id >= 400")
    filtered = quality.drop_low_quality(held_out, model)
    assert filtered.columns == held_out.columns
    assert set(rows(filtered, "doc_id")) == {(n,) for n in range(400, 600) if n % 4}


def test_model_learns_from_metadata_features(spark):
    docs = spark.range(200).selectExpr(
        "id doc_id", "string(id) text", "nullif(id % 2, 0) kind"
    )
    labels = docs.filter("doc_id < 150").selectExpr("doc_id", "doc_id % 2 AS quality")
    filtered = quality.drop_low_quality(
        docs, quality.fit(docs, labels, ["kind"], steps=100)
    )
    assert rows(filtered, "kind") == [(1,)] * 100


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS * 2), (None, "x")])
    )
    scores = rows(quality.with_score(docs, model), "text", "score")
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) + 1
    assert all(
        0 <= score <= 1 and score == dict(scores)[text or ""] for text, score in scores
    )


def test_training_sample_respects_limit_and_skips_invalid_rows(spark):
    docs = documents(
        spark, [(1, "a"), (1, "b"), (2, "b"), (3, "c"), (4, None), (None, "d")]
    )
    labels = spark.createDataFrame(
        [(1, 0), (2, 1), (3, None), (4, 0), (9, 1), (None, 1)], LABELS
    )
    assert rows(sample_training_data(docs, labels, "quality", 10)) == [
        ("", 0),
        ("b", 1),
    ]
    assert sample_training_data(docs, labels, "quality", 1).count() == 1


def test_empty_training_and_scoring_inputs(spark, model):
    docs = documents(spark, [(1, "a text")])
    empty_docs = documents(spark, [])
    untrained_model = quality.fit(empty_docs, spark.createDataFrame([], LABELS))
    assert rows(quality.with_score(docs, untrained_model), "score") == [(0.5,)]
    assert rows(quality.with_score(empty_docs, model)) == []
