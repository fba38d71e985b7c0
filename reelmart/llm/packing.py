"""Pack documents into training sequences, splitting only those that exceed the sequence length.

`chunk_documents` splits documents into pieces, `pack` assigns the pieces to sequences, and
`assemble_sequences` concatenates them. Token ids are serialized as little-endian uint32 bytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from reelmart.llm.arrays import lengths_to_offsets, concat_ranges
from reelmart.llm.texts import iter_batch_slices, sanitize_text
from reelmart.llm.tokens import BATCH_BYTES, Vocabulary, broadcast_encoder
from reelmart.operators.partitions import spread
from reelmart.sources.scratch import materialize

PIECES_PER_GROUP = 16_384


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids`. A document that fits is a
    single piece. Longer ones are split so that all pieces but the first are full. Null text is
    treated as empty and yields only `end_id`. Duplicate rows and null document ids are processed
    like any other row.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, vocabulary)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], BATCH_BYTES):
                token_ids, token_counts = get_encoder().ids(batch["text"][row_slice])
                ids_with_eos = np.insert(token_ids, np.cumsum(token_counts), end_id)
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids_with_eos, token_counts + 1, capacity
                )

    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return spread(texts).mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, whose `length` must be 1 to `capacity`.

    Each sequence is filled contiguously from offset 0. Existing `sequence_id` and `offset` columns
    are replaced; all others are preserved. A full piece gets its own sequence with a negative id
    and is not shuffled. The rest are hash-partitioned into groups of about `pieces_per_group`,
    which therefore have similar length distributions, and each group is packed with
    `pack_sum_of_squares`. Which pieces share a sequence is independent of input partitioning and
    row order.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    full_pieces = pieces.filter(col("length") == capacity).selectExpr(
        "*", "-1 - monotonically_increasing_id() AS sequence_id", "0L AS offset"
    )
    partial_pieces = pieces.filter(~col("length").eqNullSafe(capacity))
    num_groups = max(math.ceil(partial_pieces.count() / pieces_per_group), 1)
    # Until packing, `sequence_id` holds the group id and `offset` the sort key within the group.
    row_hash = xxhash64(struct("*"))
    grouped_pieces = partial_pieces.select(
        "*",
        pmod(row_hash, lit(num_groups)).alias("sequence_id"),
        row_hash.alias("offset"),
    )

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin_by_group: dict[int, int] = {}
        for group, table in _iter_key_chunks(
            batches, "sequence_id", 2 * pieces_per_group
        ):
            bins, offsets = pack_sum_of_squares(table["length"].to_numpy(), capacity)
            bins += next_bin_by_group.get(group, 0)
            next_bin_by_group[group] = bins.max() + 1
            yield from (
                table.drop_columns(["sequence_id", "offset"])
                .append_column("sequence_id", pa.array(bins * num_groups + group))
                .append_column("offset", pa.array(offsets))
                .to_batches()
            )

    added_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    return full_pieces.union(
        grouped_pieces.repartitionById(num_groups, col("sequence_id").cast("int"))
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(pack_groups, StructType([*pieces.schema, *added_fields]))
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, concatenated `ids` and ordered `pieces`.

    The piece offsets mark the boundaries at which an attention mask should reset.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items by length and return each item's bin index and offset.

    Based on Csirik et al., "On the Sum-of-Squares Algorithm", 2006. With n[g] open bins of gap
    (remaining capacity) g, each item goes into the bin that minimizes the sum of n[g]^2, with ties
    broken by the smallest gap. This keeps a wide range of gaps available. Since all items are known
    up front, they are packed longest first, and a new bin is opened only when no open bin fits.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"every length must be from 1 to {capacity}")
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity, np.int64)
    num_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        residual_gaps = gap_counts[length:].nonzero()[0]
        if len(residual_gaps):
            cost_deltas = 2 * (
                gap_counts[residual_gaps] - gap_counts[residual_gaps + length]
            ) + (residual_gaps > 0)
            gap = int(residual_gaps[cost_deltas.argmin()]) + length
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
        bins[item], offsets[item] = bin_id, capacity - gap
    return bins, offsets


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), pieces_per_doc)
    piece_indices = concat_ranges(np.zeros_like(token_counts), pieces_per_doc)
    ends = (token_counts - (pieces_per_doc - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    byte_offsets = (lengths_to_offsets(ends - starts) * token_ids.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )


def _iter_key_chunks(
    batches: Iterator[pa.RecordBatch], key_col: str, max_rows: int
) -> Iterator[tuple[int, pa.Table]]:
    """Group batches sorted by `key_col` into (key, table) chunks of at most `max_rows` rows."""
    buffered, current_key, remaining = [], None, 0
    for batch in batches:
        keys, start = batch[key_col].to_numpy(), 0
        while start < len(keys):
            if keys[start] != current_key or not remaining:
                if buffered:
                    yield current_key, pa.Table.from_batches(buffered)
                buffered = []
                current_key = int(keys[start])
                remaining = max_rows
            num_rows = min(
                int(np.searchsorted(keys, current_key, "right")) - start, remaining
            )
            buffered.append(batch.slice(start, num_rows))
            start = start + num_rows
            remaining = remaining - num_rows
    if buffered:
        yield current_key, pa.Table.from_batches(buffered)
