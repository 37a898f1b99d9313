"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the table directory, whose
``documents`` and ``labels`` tables are used to train the classifiers. All stages except the last
filter rows and leave the columns unchanged. See the operator modules for how nulls, ties and
duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import exact_dedup, jaccard_join, packing, quality, queries, toxicity
from hirelake.session import make_unique_path
from hirelake.storage.files import write_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk's token IDs and position in a sequence."""
    return packing.pack(queries.checksummed_pieces(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to Parquet on shared storage."""
    output_dir = make_unique_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), output_dir, name)
    return docs
