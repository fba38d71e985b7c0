"""Checksums computed from formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    length,
    size,
    transform,
)

from reelmart.llm.chat import ChatTemplate, extract_loss_texts

_DIGEST_COLUMN_TYPES = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one digest row per conversation, using only its formatted text and loss spans.

    `turns_sha256` covers each turn's role and text, each followed by a line feed. `loss_chars` and
    `loss_sha256` cover all text under the loss mask. Both hashes use unescaped text. SHA-256 cannot
    be parallelized, so a conversation's segments are hashed incrementally, in order.
    """
    turns = template.parse(col("text"))
    lines = transform(
        turns, lambda turn: format_string("%s\n%s\n", turn["role"], turn["text"])
    )
    segments = formatted.select(
        col("conv_id").cast("long"),
        size(turns).alias("turns"),
        array_join(lines, "").alias("lines"),
        array_join(extract_loss_texts(template), "").alias("trained"),
        length("text").alias("chars"),
        "segment",
    )
    return (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .drop("segment")
        .mapInArrow(
            _digest_batches, ", ".join(map(" ".join, _DIGEST_COLUMN_TYPES.items()))
        )
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        _digest_conversation(*group) for group in groupby(segments, itemgetter(0))
    )
    types = [
        pa.int64() if dtype == "long" else pa.string()
        for dtype in _DIGEST_COLUMN_TYPES.values()
    ]
    while chunk := list(islice(digests, 4_096)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), types)), list(_DIGEST_COLUMN_TYPES)
        )


def _digest_conversation(conv_id: int | None, segments: Iterator[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, segment_turns, turns_text, loss_text, segment_chars in segments:
        turns_hash.update(turns_text.encode())
        loss_hash.update(loss_text.encode())
        n_turns += segment_turns
        loss_chars += len(loss_text)
        formatted_chars += segment_chars
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
