import pyarrow as pa

from hirelake.llm.blocks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    BLOCK_BYTES,
    block_column,
    map_blocks,
)
from tests.support import rows

TEXT_BYTES = 100_000


def make_long_texts(session, count):
    return session.range(count, numPartitions=1).selectExpr(
        f"repeat('x', {TEXT_BYTES}) AS text"
    )


def test_spark_batches_respect_byte_limit(spark):
    texts = make_long_texts(spark.newSession(), 200)
    batch_sizes_df = map_blocks(
        texts, lambda batch: {"n": [len(batch)]}, "n long", block_bytes=1 << 30
    )
    sizes = [n for (n,) in rows(batch_sizes_df)]
    assert sum(sizes) == 200
    assert max(sizes) * TEXT_BYTES <= BATCH_BYTES + TEXT_BYTES


def test_custom_batch_size_is_preserved_and_blocks_respect_byte_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    texts = make_long_texts(session, 100)
    block_size = block_column(
        texts, lambda block: pa.repeat(len(block), len(block)), "long"
    )
    sizes = [n for (n,) in rows(texts.select(block_size.alias("n")))]
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
    assert len(sizes) == 100
    assert BLOCK_BYTES <= max(sizes) * TEXT_BYTES <= BLOCK_BYTES + TEXT_BYTES
