"""Split CSV files of any size into blocks of complete records, in parallel.

A task that starts mid-file cannot tell whether its first line begins a record or continues a
quoted field, so it computes record boundaries for both quote states. A single pass over the
per-split summaries then resolves each split's actual starting state, and the few records that
span chunk boundaries are reassembled.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    max_by,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelmart.operators.joins import broadcast_if_small
from reelmart.sources.scratch import materialize

CHUNK_BYTES = 1 << 20
BYTE_ORDER_MARK = "\ufeff".encode()
# (file path, bytes of complete records, whether this is the file's first block)
Block = tuple[str, bytes, bool]

# A quote opens a field only at the field's start; within a quoted field, quotes are doubled.
_QUOTED_TEXT = r'(?:[^"]|"")*'
_REST = r'(?:[^",\r][^,\r]*)?[,\r]'
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:"{_QUOTED_TEXT}")?{_REST})*"{_QUOTED_TEXT}'
# Match lines that end inside a quoted field, for lines starting outside [0] or inside [1] one.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A(?:\xEF\xBB\xBF)?{_UNCLOSED_QUOTE_PATTERN}\z",
    rf'\A{_QUOTED_TEXT}(?:"{_REST}{_UNCLOSED_QUOTE_PATTERN})?\z',
)
_TRANSITION_TYPE = pa.struct(
    [("first", pa.int32()), ("last", pa.int32()), ("ends_inside", pa.bool_())]
)
_CHUNK_KEY_COLUMNS = ["file_hash", "split", "number"]
_BLOCK_COLUMNS = "file", "text", "split = 0 AND number = 0 AS opens_file"
_CHUNK_SCHEMA = (
    "file string, split long, number long, text binary, "
    "cases array<struct<first: int, last: int, ends_inside: boolean>>"
)


def parse_blocks(
    spark: SparkSession,
    path: str,
    parse: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
    schema: StructType,
    whole_file_bytes: int,
    multiline: bool = True,
) -> DataFrame:
    """Read files as blocks of complete records and apply `parse` to produce rows of `schema`.

    Files of up to `whole_file_bytes` are read as one block; larger files use Spark's text input
    splits. Large files are materialized to scratch storage for reassembly only if one of their
    lines has an unclosed quote. That check is skipped when `multiline` is false.
    """

    def parse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        return parse(tuple(value.as_py() for value in row) for row in rows)

    def parse_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return parse(
            (file, _join_lines(lines), split == chunk_index == 0)
            for file, split, chunk_index, lines in _batch_lines(batches)
        )

    is_small = col("_metadata.file_size") <= whole_file_bytes
    columns = "_metadata.file_path AS file", "BINARY(value) AS text"
    small_files = spark.read.text(path, wholetext=True).filter(is_small)
    lines = spark.read.text(path, lineSep="\n").filter(~is_small)
    lines = lines.selectExpr(*columns, "_metadata.file_block_start AS split")

    has_unclosed_quote = arrow_udf(
        lambda text: pc.match_substring_regex(text, _ENDS_IN_QUOTES_PATTERNS[0]),
        "boolean",
    )
    small_file_blocks = small_files.selectExpr(*columns, "true AS opens_file")
    if (
        multiline
        and not lines.filter("contains(text, '\"')")
        .filter(has_unclosed_quote("text"))
        .isEmpty()
    ):
        large_file_blocks = _align_to_record_boundaries(
            materialize(lines.mapInArrow(_build_chunks, _CHUNK_SCHEMA))
        )
        return small_file_blocks.union(large_file_blocks).mapInArrow(parse_rows, schema)
    return small_file_blocks.mapInArrow(parse_rows, schema).union(
        lines.mapInArrow(parse_lines, schema)
    )


def _batch_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, pa.Array]]:
    """Yield (file, split, index within the split, lines) for chunks of about `CHUNK_BYTES`."""
    current_split, chunk_index = None, 0
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        line_sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        keys = np.stack(
            [file_ids, batch["split"].to_numpy(), np.cumsum(line_sizes) // CHUNK_BYTES]
        )
        boundaries = np.flatnonzero(np.diff(keys).any(axis=0)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            split_key = batch["file"][start].as_py(), batch["split"][start].as_py()
            current_split, chunk_index = split_key, (
                chunk_index + 1 if split_key == current_split else 0
            )
            yield *split_key, chunk_index, batch["text"][start:end]


def _join_lines(lines: pa.Array) -> bytes:
    list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
    return pc.binary_join(list_array, pa.scalar(b"\n", lines.type))[0].as_py() + b"\n"


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield numbered chunks with quote transitions (`cases`) for both initial states of a split."""
    for file, split, chunk_index, lines in _batch_lines(batches):
        if chunk_index == 0:
            start_states = [False, True]
        transitions = _compute_quote_transitions(
            lines, pc.binary_length(lines).to_numpy() + 1, start_states
        )
        row = [
            [file],
            [split],
            [chunk_index],
            [_join_lines(lines)],
            pa.array([transitions], pa.list_(_TRANSITION_TYPE)),
        ]
        yield pa.record_batch(row, ["file", "split", "number", "text", "cases"])
        start_states = [transition[-1] for transition in transitions]


def _compute_quote_transitions(
    lines: pa.Array, line_sizes: np.ndarray, start_states: list[bool]
) -> list[tuple]:
    """Return the first and last record boundary offsets and final quote state per start state.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state after
    a line therefore depends only on the last reset and the number of toggles since.
    """
    end_state_if_outside, end_state_if_inside = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    toggle_counts = np.append(0, np.cumsum(end_state_if_outside & ~end_state_if_inside))
    last_reset = np.maximum.accumulate(
        np.append(0, end_state_if_outside == end_state_if_inside)
        * np.arange(len(toggle_counts))
    )
    transitions = []
    for start_state in start_states:
        in_quotes = (
            np.append(start_state, end_state_if_outside)[last_reset]
            + toggle_counts
            - toggle_counts[last_reset]
        ) % 2 == 1
        record_offsets = np.append(0, np.cumsum(line_sizes))[~in_quotes].tolist() or [
            None
        ]
        transitions.append((record_offsets[0], record_offsets[-1], bool(in_quotes[-1])))
    return transitions


def _align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Convert chunks into blocks that start and end on record boundaries."""
    splits_inside_quotes = broadcast_if_small(_find_splits_inside_quotes(chunks))
    resolved_chunks = (
        chunks.withColumn("file_hash", xxhash64("file"))
        .join(splits_inside_quotes, ["file_hash", "split"], "left")
        .selectExpr(
            "file", *_CHUNK_KEY_COLUMNS, "text", "inline(array(cases[nvl(state, 0)]))"
        )
    )
    complete_blocks = resolved_chunks.filter("first < last").withColumn(
        "text", expr("substr(text, first + 1, last - first)")
    )
    unaligned_chunks = resolved_chunks.filter("first IS DISTINCT FROM 0 OR ends_inside")
    return complete_blocks.selectExpr(*_BLOCK_COLUMNS).union(
        _reassemble_split_records(unaligned_chunks)
    )


def _reassemble_split_records(unaligned_chunks: DataFrame) -> DataFrame:
    """Reassemble each record that spans multiple chunks into its own block.

    Text before a chunk's `first` offset continues a record; text from `last` on starts the next.
    """
    file_window = Window.partitionBy("file").orderBy("split", "number")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A single task numbers each file's records, so shuffle only chunk positions, not their text.
    record_numbers = unaligned_chunks.select(
        *_CHUNK_KEY_COLUMNS, count("last").over(preceding_window).alias("begun")
    )
    fragments = unaligned_chunks.selectExpr(
        "file",
        *_CHUNK_KEY_COLUMNS,
        """stack(2, 0, substr(text, 1, nvl(first, length(text))), 1, substr(text, last + 1))
           AS (begins, text)""",
    )
    return (
        fragments.filter("length(text) > 0")
        .join(broadcast_if_small(record_numbers), _CHUNK_KEY_COLUMNS)
        .groupBy("file", expr("begun + begins AS record"))
        .agg(sort_array(collect_list(struct("split", "number", "text"))).alias("parts"))
        .selectExpr(
            "file",
            "aggregate(parts.text, X'', (text, more) -> concat(text, more))",
            "false",
        )
    )


def _find_splits_inside_quotes(chunks: DataFrame) -> DataFrame:
    """Return the splits that start inside a quoted field. Fail if a file ends inside one."""
    end_states = max_by("cases.ends_inside", "number").alias("ends")
    over_clause = "OVER (PARTITION BY file ORDER BY split)"
    unclosed_quote_error = "raise_error(concat('a quote never closes in ', file))"
    return (
        chunks.groupBy("file", "split")
        .agg(end_states)
        .selectExpr("*", f"count_if(ends[0] AND NOT ends[1]) {over_clause} AS flips")
        .selectExpr("*", "IF(ends[0] = ends[1], INT(ends[0]) + flips, NULL) AS decided")
        .selectExpr(
            "file",
            f"lead(split) {over_clause} AS next_split",
            f"INT((nvl(last(decided, true) {over_clause}, 0) + flips) % 2) AS state",
        )
        .filter("state = 1")
        .selectExpr(
            "xxhash64(file) AS file_hash",
            f"nvl(next_split, {unclosed_quote_error}) AS split",
            "state",
        )
    )
