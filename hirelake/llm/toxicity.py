"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Fitting splits a bounded sample into folds and learns a lexicon from the labels. Training features
use out-of-fold lexicons to avoid target leakage, so they resemble the features of unseen texts.
The trees are trained on all folds but one, which is held out for calibration.

Scoring makes one pass over each full text and needs no shuffle. Null text is treated as empty, and
duplicate rows get the same score. If fewer than three folds contain both classes, every text gets
the base rate (the fraction of toxic examples), or 0 if there are no examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, pmod, xxhash64

from hirelake.llm.blocks import block_column, map_blocks
from hirelake.llm.documents import unused_column_name
from hirelake.llm.labelled import sample_training_data
from hirelake.llm.toxicity_features import (
    STRENGTH_TIERS,
    Lexicon,
    extract_named_features,
    normalize_spellings,
    extract_terms,
)
from hirelake.llm.words import split_words
from hirelake.session import materialize

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 100_000

_NUM_FOLDS = 5
_MIN_MIXED_FOLDS = 3
# Non-toxic pseudocount added to every term to avoid overconfident estimates for rare terms.
_SMOOTHING_COUNT = 2
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_NUM_FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. If ``trees`` is None, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    n_trees: int = 15,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model to ``labels.toxic`` on at most ``max_training_rows`` labelled documents.

    The lexicon is sent to every task and is capped at the ``max_terms`` strongest terms.
    """
    sample = sample_training_data(docs, labels, "toxic", max_training_rows)
    sample = sample.withColumn("example", xxhash64("text"))
    sample = sample.withColumn("fold", pmod("example", lit(_NUM_FOLDS)))
    class_counts = np.zeros((_NUM_FOLDS, 2))
    for fold, label, n in sample.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = n
    base_rate = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    mixed_folds = np.flatnonzero(class_counts.all(axis=1))
    if len(mixed_folds) < _MIN_MIXED_FOLDS:
        return ToxicityModel(base_rate)

    lexicon, *out_of_fold_lexicons = _learn_lexicons(sample, base_rate, max_terms)
    features = _features_column(sample, out_of_fold_lexicons, col("fold")).alias(
        "features"
    )
    # The features are small enough for one partition, and sorting makes training deterministic.
    examples = sample.select("example", "fold", "label", features).repartition(1)
    examples = materialize(examples.sortWithinPartitions("example"))

    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        stepSize=0.3,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.5",
        checkpointInterval=-1,
        seed=0,
    )
    is_held_out = col("fold") == int(mixed_folds[0])
    gbt_model = gbt.fit(examples.filter(~is_held_out))
    raw_scores = _with_raw_probability(
        examples.filter(is_held_out), gbt_model, "features", "vote"
    )
    calibrator = IsotonicRegression(featuresCol="vote").fit(raw_scores)
    return ToxicityModel(base_rate, lexicon, gbt_model, calibrator)


def with_score(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Set ``output_col`` to the probability that the text is toxic, preserving other columns."""
    if model.trees is None:
        return docs.withColumn(output_col, lit(model.base_rate))
    features_col, prob_col, score_col = (
        unused_column_name(docs, name) for name in ("features", "vote", "calibrated")
    )
    featurized = docs.withColumn(
        features_col, _features_column(docs, [model.lexicon], lit(0))
    )
    calibrator = (
        model.calibration.copy().setFeaturesCol(prob_col).setPredictionCol(score_col)
    )
    scored = calibrator.transform(
        _with_raw_probability(featurized, model.trees, features_col, prob_col)
    )
    return scored.drop(
        *{features_col, prob_col, output_col} - {score_col}
    ).withColumnRenamed(score_col, output_col)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = unused_column_name(docs, "score")
    return (
        with_score(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _with_raw_probability(
    df: DataFrame, gbt_model: GBTClassificationModel, features_col: str, prob_col: str
) -> DataFrame:
    """Add the GBT model's uncalibrated toxicity probability as ``prob_col``."""
    gbt_model = (
        gbt_model.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
    )
    scored = gbt_model.setRawPredictionCol("").setPredictionCol("").transform(df)
    return scored.withColumn(prob_col, vector_to_array(col(prob_col))[1])


def _features_column(
    docs: DataFrame, lexicons: Sequence[Lexicon], lexicon_idx: Column
) -> Column:
    """Build each text's feature vector using the lexicon selected by ``lexicon_idx``."""

    def featurize(block: pa.RecordBatch) -> pa.Array:
        lexicon_indices = block["choice"].to_numpy()
        feature_groups = (
            extract_named_features(
                block["text"].filter(lexicon_indices == i), lexicons[i]
            )
            for i in np.unique(lexicon_indices)
        )
        matrix = np.vstack(
            [np.column_stack(list(group.values())) for group in feature_groups]
        )
        matrix = matrix[np.argsort(np.argsort(lexicon_indices, kind="stable"))]
        return pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * matrix.shape[1], matrix.ravel()
        )

    return array_to_vector(
        block_column(docs, featurize, "array<double>", lexicon_idx.alias("choice"))
    )


def _learn_lexicons(
    sample: DataFrame, base_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return the full-sample lexicon, followed by an out-of-fold lexicon for each fold.

    A term's strength is its smoothed toxic rate, rescaled from [base rate, 1] to [0, 1].
    """

    def build_strength_expr(held_out_fold: int | None) -> str:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        toxic, clean = (
            " + ".join(f"{label}_{n}" for n in folds) for label in ("toxic", "clean")
        )
        toxic_rate = f"({toxic} - 1) / ({toxic} + {clean} - 1 + {_SMOOTHING_COUNT})"
        return f"greatest(({toxic_rate} - {base_rate}D) / {1 - base_rate}D, 0)"

    schema = ", ".join(["term string", *(f"{name} int" for name in _COUNT_COLUMNS)])
    counts = map_blocks(sample.select("text", "label", "fold"), _count_terms, schema)
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    scored_terms = totals.selectExpr(
        "term",
        f"{build_strength_expr(None)} AS overall",
        *(
            f"{build_strength_expr(fold)} AS without_{fold}"
            for fold in range(_NUM_FOLDS)
        ),
    )
    candidates = scored_terms.filter(
        greatest(*scored_terms.columns[1:]) >= min(STRENGTH_TIERS)
    )
    top_terms = candidates.orderBy(desc("overall"), "term").limit(max_terms)
    terms, *strengths = top_terms.toArrow().columns
    return [Lexicon(terms.combine_chunks(), column.to_numpy()) for column in strengths]


def _count_terms(block: pa.RecordBatch) -> dict:
    """Count term occurrences in a block by fold and label.

    Each distinct word counts once per document, so a stem is counted for each of its word forms.
    """
    words = split_words(block["text"])
    spellings = normalize_spellings(words.vocabulary).dictionary_encode()
    terms = extract_terms(spellings.dictionary).dictionary_encode()
    n_spellings = len(spellings.dictionary)
    n_terms = len(terms.dictionary)
    text_indices, word_ids, _ = words.tally(
        spellings.indices.to_numpy()[words.codes], n_spellings
    )

    # Row 0 holds the whole words. Mask stems equal to the whole word to avoid double counting.
    term_ids = terms.indices.to_numpy().reshape(-1, n_spellings)[:, word_ids]
    mask = term_ids != term_ids[0]
    mask[0] = True
    text_indices = np.broadcast_to(text_indices, term_ids.shape)[mask]
    term_ids = term_ids[mask]

    columns = (2 * block["fold"].to_numpy() + block["label"].to_numpy()).astype(
        np.int64
    )
    counts = np.bincount(
        columns[text_indices] * n_terms + term_ids,
        minlength=len(_COUNT_COLUMNS) * n_terms,
    )
    return {
        "term": terms.dictionary,
        **dict(zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), n_terms))),
    }
