"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from hirelake.session import materialize


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    *feature_exprs: str,
) -> DataFrame:
    """Sample up to ``max_rows`` rows with ``text``, the ``feature_exprs`` and a 0/1 ``label``.

    Documents are sampled by a hash of their id. Null labels and ids are ignored. Texts are
    deduplicated, and conflicting labels for the same id or text resolve to 1.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )

    examples = docs.selectExpr("doc_id", "coalesce(text, '') AS text", *feature_exprs)
    examples = examples.join(broadcast(sampled_labels), "doc_id")
    for partition_by, order_by in (
        ("doc_id", "text DESC"),
        ("xxhash64(text)", "label DESC, doc_id"),
    ):
        row_number = expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        )
        examples = examples.withColumn("place", row_number).filter("place = 1")
    return materialize(examples.drop("doc_id", "place"))
