"""A quality classifier: a factorisation machine over hashed words, structure and metadata.

Scoring makes one pass over each full text and needs no shuffle. Null text is treated as empty, null
metadata is a separate category, and duplicate rows get the same score. A model fitted without any
labels scores every row 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from hirelake.llm.blocks import block_column, sizes_to_offsets
from hirelake.llm.factorization_machine import (
    FactorizationMachine,
    fit_factorization_machine,
)
from hirelake.llm.labelled import sample_training_data
from hirelake.llm.words import TokenizedTexts, hash_strings, split_words

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 10_000

# The fraction of words matching each pattern is used as a structure feature.
_WORD_TYPE_PATTERNS = {
    "plain": r"^\pL\p{Ll}*[,.]?$",
    "shouted": r"\p{Lu}\p{Lu}",
    "without letters": r"^\PL+$",
    "with digits": r"\pN",
    "with symbols": r"[#$%&*+<=>@^_|~{}\\]",
    "with a run of punctuation": r"[\pP\pS][\pP\pS]",
    "ending a sentence": r"[\pL\pN][.!?。]$",
    "overlong": r"^.{25}",
}
# Feature index layout: structure features, then hashed metadata, then hashed words.
_FIRST_METADATA = 32
_FIRST_WORD = 1024
_N_FEATURES = 16_384
_SPARSE_VECTOR_TYPE = "array<struct<index: int, value: float>>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the SQL expressions for its categorical metadata."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
    rank: int = 4,
    steps: int = 600,
    reg_param: float = 1e-4,
) -> QualityModel:
    """Fit a model to ``labels.quality`` on at most ``max_training_rows`` labelled documents.

    Executors compute the features. Only the sparse vectors are collected for gradient descent.
    """
    categories = f"{_category_indices_expr(metadata)} AS categories"
    sample = sample_training_data(
        docs, labels, "quality", max_training_rows, categories
    )
    features = block_column(
        sample, feature_rows, _SPARSE_VECTOR_TYPE, col("categories")
    ).alias("features")
    examples = sample.select(
        xxhash64("text").alias("order"), "label", features
    ).toArrow()
    examples = examples.sort_by("order")
    vectors = examples["features"].combine_chunks()
    targets = examples["label"].to_numpy()
    fm_model = fit_factorization_machine(
        vectors, targets, _N_FEATURES, rank, steps, reg_param
    )
    return QualityModel(fm_model, tuple(metadata))


def with_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Set ``output_col`` to the probability of good quality, preserving other columns."""
    return docs.withColumn(output_col, _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(_score_column(docs, model) >= threshold)


def feature_rows(block: pa.RecordBatch) -> pa.ListArray:
    """Build a sparse feature vector from each ``text`` and its hashed metadata ``categories``."""
    words = split_words(block["text"])
    structure_features = compute_structure_features(block["text"], words)
    categories = block["categories"].flatten().to_numpy().reshape(len(block), -1)
    dense_indices = np.hstack([np.indices(structure_features.shape)[1], categories])
    dense_values = np.hstack([structure_features, np.ones(categories.shape)])

    n_buckets = _N_FEATURES - _FIRST_WORD
    buckets = (hash_strings(pc.utf8_lower(words.vocabulary)) % n_buckets).astype(
        np.int64
    )
    text_indices, buckets, counts = words.tally(buckets[words.codes], n_buckets)

    # Square roots of relative frequencies give the word features unit L2 norm at any text length.
    sizes = np.bincount(text_indices, minlength=len(block))
    starts = np.repeat(sizes_to_offsets(sizes)[:-1], dense_indices.shape[1])
    indices = np.insert(_FIRST_WORD + buckets, starts, dense_indices.ravel())
    values = np.insert(
        np.sqrt(counts / words.counts[text_indices]), starts, dense_values.ravel()
    )
    entries = pa.StructArray.from_arrays(
        [indices.astype(np.int32), values.astype(np.float32)], ["index", "value"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(sizes + dense_indices.shape[1]), entries
    )


def compute_structure_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute word-type ratios, repetition and length features per text, scaled to about [0, 1]."""
    n_words = np.maximum(words.counts, 1)
    text_indices, _, counts = words.tally(words.codes, len(words.vocabulary))
    n_distinct = np.bincount(text_indices, minlength=len(texts))
    concentration = np.bincount(
        text_indices, counts * (counts - 1.0), len(texts)
    ) / np.square(n_words)
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    mean_word_length = words.mean(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    return np.column_stack(
        [
            *(
                words.mean(words.matching(pattern))
                for pattern in _WORD_TYPE_PATTERNS.values()
            ),
            1 - np.log1p(n_distinct) / np.log1p(n_words),
            np.sqrt(concentration),
            words.mean(is_repeat),
            np.log1p(mean_word_length) / 4,
            np.log1p(words.counts / n_lines) / 8,
            np.log1p(words.counts) / 10,
            np.exp(-words.counts / 20),
        ]
    )


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    fm_model = model.machine

    def score_block(block: pa.RecordBatch) -> pa.Array:
        return pa.array(fm_model.probabilities(feature_rows(block)))

    categories = F.expr(_category_indices_expr(model.metadata)).alias("categories")
    return block_column(docs, score_block, "double", categories)


def _category_indices_expr(metadata: Sequence[str]) -> str:
    """Build a SQL expression that hashes each metadata value to a feature index."""
    indices = (
        f"{_FIRST_METADATA} + pmod(xxhash64({i}, {expr}), {_FIRST_WORD - _FIRST_METADATA})"
        for i, expr in enumerate(metadata)
    )
    return f"cast(array({', '.join(indices)}) AS array<long>)"
