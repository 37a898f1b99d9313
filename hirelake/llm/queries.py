"""Queries that run the operators with production settings on ``NAME.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from hirelake.llm import (
    exact_dedup,
    jaccard_join,
    line_dedup,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    toxicity,
)
from hirelake.llm.documents import select_texts
from hirelake.session import spread

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Predicates for the rows held out from each classifier's training set for evaluation.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
# Text size is the only metadata feature: language and source would bias scores by origin.
QUALITY_METADATA = ("floor(log2(coalesce(octet_length(text), 0) + 1))",)


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations``, with all columns."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def train_quality_model(spark: SparkSession, sf_dir: str) -> quality.QualityModel:
    """Fit the quality classifier, excluding the held-out labels."""
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {QUALITY_HELD_OUT}")
    return quality.fit(read_table(spark, sf_dir, "documents"), labels, QUALITY_METADATA)


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier, excluding the held-out labels."""
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {TOXICITY_HELD_OUT}")
    return toxicity.fit(read_table(spark, sf_dir, "documents"), labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and held-out flag."""
    scored = quality.with_score(
        _read_texts(spark, sf_dir), train_quality_model(spark, sf_dir)
    )
    return _select_predictions(scored, expr(QUALITY_HELD_OUT), quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    scored = toxicity.with_score(
        _read_texts(spark, sf_dir), train_toxicity_model(spark, sf_dir)
    )
    return _select_predictions(scored, expr(TOXICITY_HELD_OUT), toxicity.THRESHOLD)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.mark_duplicates(read_table(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard threshold 0.8 on five-word shingles."""
    return jaccard_join.find_near_duplicates(read_table(spark, sf_dir, "documents"))


def line_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its deduplicated text."""
    deduped = line_dedup.drop_repeated_lines(
        select_texts(read_table(spark, sf_dir, "documents"))
    )
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def sentencepiece_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model_file = _resolve_tokenizer_path(tokenizer_dir, SENTENCEPIECE_FILE)
    return sentence_pieces.encode(
        _read_texts(spark, sf_dir), model_file, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the 2,048-token sequences, with a checksum instead of ids."""
    chunks = checksummed_pieces(read_table(spark, sf_dir, "documents"), tokenizer_dir)
    return packing.pack(chunks.drop("ids"))


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of at most 2,048 token ``ids``, each with its ``ids_crc32``."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, BYTE_BPE_FILE)
    chunks = packing.chunk_documents(spread(select_texts(docs)), tokenizer_file)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(select_texts(read_table(spark, sf_dir, "documents")))


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
