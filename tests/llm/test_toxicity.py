"""Tests for toxicity scoring. The insults are synthetic test data and do not target anyone."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hirelake.llm import toxicity
from hirelake.llm.toxicity_features import (
    Lexicon,
    extract_named_features,
    normalize_spellings,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

LABELS = "doc_id long, toxic int"
SLURS = [
    stem + suffix
    for stem in ("zorbq", "vrunt")
    for suffix in ("", "s", "o", "ux", "ity")
]


@pytest.fixture(scope="module")
def labelled(spark):
    rng, docs = random.Random(1), []
    for doc_id in range(900):
        words = generate_text(rng, rng.randrange(10, 300)).split()
        for _ in range((doc_id % 6 == 0) * (2 + len(words) // 50)):
            words.insert(rng.randrange(len(words)), rng.choice(SLURS))
        docs.append((doc_id, " ".join(words)))
    labels = [(n, int(n % 6 == 0)) for n in range(600)] + [
        (-n, 0) for n in range(1, 17)
    ]
    df = documents(spark, [*docs, *enumerate(EDGE_CASE_TEXTS, -len(EDGE_CASE_TEXTS))])
    return with_conflicting_columns(df), spark.createDataFrame(labels, LABELS)


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit(*labelled)


@pytest.mark.usefixtures("small_blocks")
def test_learned_lexicon_filters_toxic_held_out_documents(labelled, model):
    held_out = labelled[0].filter("doc_id >= 600")
    filtered = toxicity.drop_toxic(held_out, model)
    assert rows(filtered) == rows(held_out.filter("doc_id % 6 > 0"))
    assert filtered.columns == held_out.columns


def test_detects_obfuscated_spellings_and_unseen_suffixes(spark, model):
    filler = generate_text(random.Random(2), 60)
    texts = [
        f"Z0RBQ! {filler} v.r.u.n.t z0rbq5",
        f"zorbqish {filler} vruntling, you zorbqer",
    ]
    assert toxicity.drop_toxic(documents(spark, enumerate(texts)), model).isEmpty()


def test_normalize_spellings():
    words = pa.array(
        ["Idiot!!", "1d10t", "l-o-s-e-r", "$cum", "2024", "word$$$", "é", ""]
    )
    expected = ["idiot", "idiot", "loser", "scum", "", "word", "é", ""]
    assert normalize_spellings(words).to_pylist() == expected


def test_named_features_match_hand_computed_values():
    texts = pa.array(["YOU are an 1d1ot!!", "idiot a b c d e you", "sooo", ""])
    features = extract_named_features(
        texts, Lexicon(pa.array([], pa.string()), np.zeros(0))
    )
    assert features["insults"].tolist() == [1, 1, 0, 0]
    assert features["aimed at the reader"].tolist() == [1, 0, 0, 0]
    assert features["disguised insults"].tolist() == [1, 0, 0, 0]
    assert features["capitals rate"].tolist() == [0.25, 0, 0, 0]
    assert features["exclamation rate"].tolist() == [0.25, 0, 0, 0]
    assert features["stretching rate"].tolist() == [0, 0, 1, 0]


def test_calibration_is_monotonic(model):
    predictions = model.calibration.predictions.toArray()
    assert 0 <= predictions[0] < 0.1 and 0.9 < predictions[-1] <= 1
    assert (np.diff(predictions) >= 0).all()


def test_edge_case_scores_are_low_and_depend_only_on_text(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS * 2), (None, "x")])
    )
    scores = rows(toxicity.with_score(docs, model), "text", "score")
    assert len(scores) == 2 * len(EDGE_CASE_TEXTS) + 1
    assert all(
        0 <= score < 0.3 and score == dict(scores)[text or ""] for text, score in scores
    )
    assert rows(toxicity.with_score(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(0, 1), (1, 0), (2, None)], 0.5)]
)
def test_falls_back_to_base_rate_with_too_few_labels(spark, labels, score):
    docs = documents(spark, enumerate("abc"))
    model = toxicity.fit(docs, spark.createDataFrame(labels, LABELS))
    assert rows(toxicity.with_score(docs, model), "score") == [(score,)] * 3
