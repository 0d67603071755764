"""Pack tokenized documents into training sequences with few splits and little padding.

Documents longer than a sequence are split into chunks. Spark aggregates the chunks into a length histogram,
:mod:`tallyhouse.llm.cutting_stock` computes packing patterns for it, and the n-th chunk of each length is assigned to
the n-th slot of that length in the patterns.

Some lengths pack poorly: copies of a text just over half a sequence long leave the other half empty. In that case the
least-filled patterns are concatenated without padding, and chunks that cross a sequence boundary are split there.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import PassthroughColumns
from tallyhouse.llm.cutting_stock import (
    filled,
    select_bins_to_repack,
    solve_cutting_stock,
)
from tallyhouse.llm.tokenizing import ID_TYPE, TokenizerConfig, with_token_ids
from tallyhouse.operators.running import row_position, with_window_measures
from tallyhouse.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_use",
    "first_token",
    "stride",
]


def chunk_documents(
    docs: DataFrame, tokenizer_config: TokenizerConfig, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full ``text`` and split its token ids into chunks of at most ``capacity``.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``. A
    null or empty text yields one chunk containing the EOS id. Every row is treated as a separate document, even if it
    is a duplicate or has a null id. Other columns are ignored.
    """
    bytes_per_id = ID_TYPE.itemsize
    start = F.col("start")
    tokenized_df = with_token_ids(docs.select("doc_id", "text"), tokenizer_config)
    tokenized_df = tokenized_df.select(
        "doc_id",
        "ids",
        (F.length("ids") / bytes_per_id).cast("long").alias("doc_tokens"),
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))
    return tokenized_df.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "start",
        F.least(F.col("doc_tokens") - start, F.lit(capacity)).alias("length"),
        "doc_tokens",
        F.substring(
            "ids", (start * bytes_per_id + 1).cast("int"), capacity * bytes_per_id
        ).alias("ids"),
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, without splitting any chunk.

    Both start at 0 and leave no gaps. ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to
    ``capacity``. Chunks that tie on all three get distinct slots in unspecified order. Other columns pass through,
    unless the two output columns overwrite them. Empty input returns no sequences.
    """
    passthrough = PassthroughColumns(chunks.columns)
    chunks = _assign_chunk_ids(
        chunks.select(*passthrough.hidden(), "length", "doc_id", "start")
    )
    return passthrough.restore(
        _assign_placements(
            chunks, _plan_packing(chunks, capacity), Counter(), capacity
        ),
        "sequence_id",
        "offset",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int = SEQUENCE_TOKENS,
    keep_ids: bool = True,
    max_excess: float = 0.01,
) -> DataFrame:
    """Run :func:`chunk_documents`, add an ``ids_crc32`` checksum and place the chunks as in :func:`pack_chunks`.

    For any length distribution, the sequence count exceeds the theoretical minimum by at most the fraction
    ``max_excess``. Chunks are split in two only as needed to meet that bound. If ``keep_ids`` is false, token ids are
    neither materialized nor shuffled unless those splits need them, in which case the texts are tokenized again.
    """
    chunks = chunk_documents(docs, tokenizer_config, capacity)
    chunks = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    drop_columns = [] if keep_ids else ["ids"]
    numbered_df = _assign_chunk_ids(chunks.drop(*drop_columns))
    plan = _plan_packing(numbered_df, capacity)
    if not (unpadded_bins := select_bins_to_repack(plan, capacity, max_excess)):
        return _assign_placements(numbered_df, plan, unpadded_bins, capacity)
    placed_df = _assign_placements(
        numbered_df if keep_ids else _assign_chunk_ids(chunks),
        plan - unpadded_bins,
        unpadded_bins,
        capacity,
    )
    return _split_overflowing_chunks(placed_df, capacity).drop(*drop_columns)


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids``, plus its chunks' ``doc_ids`` and ``lengths`` for masking."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        capacity * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id", padded_ids, "pieces.doc_id", "pieces.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")


def _assign_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add a unique ``number`` to each chunk, materializing the result so that the ids are stable across reads."""
    return materialize(chunks.withColumn("number", F.monotonically_increasing_id()))


def _plan_packing(chunks: DataFrame, capacity: int) -> Counter:
    return solve_cutting_stock(
        dict(chunks.groupBy("length").count().collect()), capacity
    )


def _assign_placements(
    numbered_df: DataFrame, padded_bins: Counter, unpadded_bins: Counter, capacity: int
) -> DataFrame:
    """Replace each chunk's ``number`` with the ``sequence_id`` and ``offset`` at which it starts."""
    # Rank a narrow projection to keep the payload columns out of the window.
    order_by = ["doc_id", "start", "number"]
    ranked_df = with_window_measures(
        numbered_df.select("length", *order_by),
        ["length"],
        order_by,
        rank=row_position(),
    )
    # Safe to broadcast: the capacity bounds the number of lengths, and so of patterns, regardless of the chunk count.
    placed_df = ranked_df.join(
        F.broadcast(
            _build_placement_table(
                numbered_df.sparkSession, padded_bins, unpadded_bins, capacity
            )
        ),
        "length",
    )
    slot = F.col("rank") - F.col("first_rank")
    slots_per_bin = F.col("per_use")
    global_offset = (
        F.col("first_token")
        + F.floor(slot / slots_per_bin) * F.col("stride")
        + slot % slots_per_bin * F.col("length")
    )
    placed_df = placed_df.filter(
        (slot >= 0) & (F.col("rank") < F.col("end_rank"))
    ).select(
        "number",
        F.floor(global_offset / capacity).alias("sequence_id"),
        (global_offset % capacity).alias("offset"),
    )
    return numbered_df.join(placed_df, "number").drop("number")


def _build_placement_table(
    spark: SparkSession, padded_bins: Counter, unpadded_bins: Counter, capacity: int
) -> DataFrame:
    """Map each length in each pattern to its range of chunk ranks and their offsets in the concatenated sequences."""
    layouts = [
        (pattern, num_bins, capacity) for pattern, num_bins in padded_bins.items()
    ]
    layouts += [
        (pattern, num_bins, filled(pattern))
        for pattern, num_bins in unpadded_bins.items()
    ]
    rows, assigned, base_offset = [], Counter(), 0
    for pattern, num_bins, stride in layouts:
        offset = base_offset
        for length, count in pattern:
            rows.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + 1 + count * num_bins,
                    count,
                    offset,
                    stride,
                )
            )
            assigned[length] += count * num_bins
            offset += count * length
        base_offset += num_bins * stride
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_PLACEMENT_COLUMNS, columns))))


def _split_overflowing_chunks(placed_df: DataFrame, capacity: int) -> DataFrame:
    """Split chunks that cross a sequence boundary, moving the overflow to the start of the next sequence."""
    length = F.col("length")
    part_start = F.col("skipped")
    remaining_capacity = capacity - F.col("offset")
    is_head = part_start == 0
    parts_df = placed_df.withColumn(
        "skipped", F.explode(F.array(F.lit(0), remaining_capacity))
    ).filter(part_start < length)
    part_length = F.when(is_head, F.least(length, remaining_capacity)).otherwise(
        length - part_start
    )
    ids = F.substring(
        "ids",
        (part_start * ID_TYPE.itemsize + 1).cast("int"),
        (part_length * ID_TYPE.itemsize).cast("int"),
    )
    updated_columns = {
        "start": F.col("start") + part_start,
        "length": part_length,
        "ids": ids,
        "ids_crc32": F.crc32(ids),
        "sequence_id": F.col("sequence_id") + (~is_head).cast("long"),
        "offset": F.when(is_head, F.col("offset")).otherwise(0),
    }
    return parts_df.withColumns(updated_columns).drop("skipped")
