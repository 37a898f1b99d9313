"""Best-fit packing of tokenised documents into training sequences (Ding et al., ICML 2024).

``chunk_documents`` tokenises and splits documents, ``pack`` assigns each chunk a sequence and
offset, and ``build_sequences`` runs both and concatenates the token ids. Packing is hierarchical:
each partition runs best-fit on its chunks and emits its nearly full bins. Underfull bins become the
items of the next level, which has fewer partitions, up to the root of the tree.

Null text is treated as empty and produces a chunk containing only the EOS token. Every row is
packed, including duplicates and rows with a null id. Empty input produces empty output.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from hirelake.llm.blocks import map_blocks, sizes_to_offsets
from hirelake.llm.byte_bpe import ByteBpe
from hirelake.llm.documents import select_texts, unused_column_name
from hirelake.session import materialize

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0
ITEMS_PER_PARTITION = 50_000
MIN_FILL_RATIO = 0.98

_TOKENIZER_BLOCK_BYTES = 4 << 20
# Stop when a level merges less than this fraction of its items, as the rest do not fit together.
_MIN_PROGRESS = 0.001


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each
    chunk. ``eos_id`` is appended to every document. Only documents longer than ``capacity`` are
    split, and all their chunks except the first are full. Other columns of ``docs`` are ignored.
    """
    tokenizer = ByteBpe(Path(tokenizer_file).read_text(encoding="utf-8"))

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        tokens = tokenizer.encode(batch["text"])
        token_ids = np.insert(
            tokens.values.to_numpy(), tokens.offsets.to_numpy()[1:], eos_id
        )
        n_full_chunks, remainders = np.divmod(
            tokens.value_lengths().to_numpy(), capacity
        )
        doc_indices = np.repeat(np.arange(len(batch)), n_full_chunks + 1)
        first_chunk_indices = sizes_to_offsets(n_full_chunks + 1)[doc_indices]
        chunk_indices = np.arange(len(doc_indices)) - first_chunk_indices
        lengths = np.where(chunk_indices == 0, remainders[doc_indices] + 1, capacity)
        offsets = sizes_to_offsets(lengths)
        buffers = (4 * offsets).astype(np.int32), token_ids.astype("<u4", copy=False)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": offsets[:-1] - offsets[first_chunk_indices],
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(doc_indices), [None, *map(pa.py_buffer, buffers)]
            ),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(select_texts(docs), chunk_batch, schema, _TOKENIZER_BLOCK_BYTES)


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    items_per_partition: int = ITEMS_PER_PARTITION,
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Both are null for any other row. Other columns pass through; hierarchical packing uses only the
    lengths. A full chunk forms its own sequence and is assigned without a shuffle.
    """
    item_col = unused_column_name(chunks, "item")
    indexed = chunks.withColumn(item_col, monotonically_increasing_id())
    indexed = materialize(indexed.drop("sequence_id", "offset"))
    is_full = col("length").eqNullSafe(capacity)
    full_chunks = indexed.filter(is_full).selectExpr(
        "*", f"{item_col} AS sequence_id", "0L AS offset"
    )

    partial_chunks = indexed.filter(col("length").between(1, capacity - 1))
    items = materialize(
        partial_chunks.selectExpr(f"{item_col} AS item", "bigint(length) AS size")
    )
    assignments = _assign_bins(items, capacity, items_per_partition, level=0)
    assignments = assignments.toDF(item_col, "sequence_id", "offset")
    packed = indexed.filter(~is_full).join(assignments, item_col, "left")
    return full_chunks.drop(item_col).union(packed.drop(item_col))


def build_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return ``sequence_id``, token ``ids``, ``doc_ids`` and ``offsets`` per packed sequence."""
    packed = pack(chunk_documents(docs, tokenizer_file, capacity, eos_id), capacity)
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within the bin.
    """
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    bin_ids, offsets = [], []
    for index, size in enumerate(sizes):
        bin_id, free_space = index, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def _assign_bins(
    items: DataFrame, capacity: int, items_per_partition: int, level: int
) -> DataFrame:
    """Pack (``item``, ``size``) rows recursively and return (``item``, ``bin``, ``offset``).

    Each bin is identified by the id of its first item.
    """

    def pack_partition(partition: pa.Table) -> pa.Table:
        sorted_items = partition.sort_by(
            [("size", "descending"), ("item", "ascending")]
        )
        sizes = sorted_items["size"].to_numpy()
        bin_indices, offsets = best_fit(sizes.tolist(), capacity)
        bin_sizes = np.bincount(bin_indices, sizes).astype(np.int64)[bin_indices]
        bin_ids = sorted_items["item"].take(bin_indices)
        return pa.table(
            {
                "item": sorted_items["item"],
                "bin": bin_ids,
                "offset": offsets,
                "fill": bin_sizes,
            }
        )

    n_items = items.count()
    n_partitions = max(math.ceil(n_items / items_per_partition), 1)
    partitioned = items.withColumn(
        "part", expr(f"pmod(xxhash64({level}, item), {n_partitions})")
    )
    assignments = partitioned.groupBy("part").applyInArrow(
        pack_partition, "item long, bin long, offset long, fill long"
    )
    assignments = materialize(assignments)

    bins = assignments.filter("item = bin")
    if n_partitions == 1 or (
        level > 0 and bins.count() > (1 - _MIN_PROGRESS) * n_items
    ):
        return assignments.drop("fill")

    is_underfull = col("fill") < MIN_FILL_RATIO * capacity
    underfull_bins = bins.filter(is_underfull).selectExpr("bin AS item", "fill AS size")
    merged_bins = _assign_bins(
        underfull_bins, capacity, items_per_partition, level + 1
    ).toDF("bin", "outer_bin", "shift")
    reassigned = assignments.filter(is_underfull).join(merged_bins, "bin")
    completed = assignments.filter(~is_underfull).drop("fill")
    return completed.union(reassigned.selectExpr("item", "outer_bin", "shift + offset"))
