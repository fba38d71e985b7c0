"""Tests for sequence packing: token preservation, capacity limits and the sum-of-squares rule."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack,
    pack_sum_of_squares,
)
from reelmart.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.llm.test_tokens import library
from tests.support import data_folder

TOKENIZER_FILE = "byte_bpe_50k.json"


def count_sequences(chunks, capacity: int) -> int:
    """Assert that each sequence is contiguous and within `capacity`, then return the count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_each_placement_minimizes_sum_of_squares():
    lengths = np.random.default_rng(0).integers(1, 31, 400)
    capacity = 30
    gaps = {}
    bins, offsets = pack_sum_of_squares(lengths, capacity)

    def compute_placement_cost(bin_id: int, length: int) -> int:
        gap_counts = Counter((gaps | {bin_id: gaps[bin_id] - length}).values())
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for item in np.argsort(-lengths, kind="stable"):
        if candidate_bins := [
            bin_id for bin_id, gap in gaps.items() if gap >= lengths[item]
        ]:
            min_cost = min(
                compute_placement_cost(bin_id, lengths[item])
                for bin_id in candidate_bins
            )
            assert (
                bins[item] in candidate_bins
                and compute_placement_cost(bins[item], lengths[item]) == min_cost
            )
        assert offsets[item] == capacity - gaps.setdefault(bins[item], capacity)
        gaps[bins[item]] -= lengths[item]


def test_prefers_frequent_gap_size_over_best_fit():
    bins, _ = pack_sum_of_squares(np.array([7, 6, 6, 6, 2]), 10)
    assert bins[4] in bins[1:4]


def test_rejects_length_exceeding_capacity():
    with pytest.raises(ValueError):
        pack_sum_of_squares(np.array([11]), 10)


def test_documents_round_trip_through_packed_sequences(spark):
    boundary_texts = [" a" * count for count in (30, 31, 32, 63)]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *boundary_texts, *(random_text(n, n) for n in range(60))]
        )
    )
    chunks_df = chunk_documents(
        documents(spark, texts.items()), Vocabulary.load(TOKENIZER_FILE), 32, end_id=2
    )
    packed_df = pack(chunks_df, 32, pieces_per_group=20)
    count_sequences(packed_df.collect(), 32)

    restored = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == sequence.length
        for chunk in sequence.pieces:
            restored[chunk.doc_id][chunk.piece] = token_ids[chunk.offset :][
                : chunk.length
            ]
    for doc_id, text in texts.items():
        chunks = [restored[doc_id][i] for i in range(len(restored[doc_id]))]
        assert sum(chunks, []) == [*library(TOKENIZER_FILE)(text or ""), 2]
        assert all(len(chunk) == 32 for chunk in chunks[1:])


def test_duplicate_rows_with_null_ids_are_packed_in_batches(spark):
    chunks_df = chunk_documents(
        documents(spark, [(None, "a")] * 400), Vocabulary.load(TOKENIZER_FILE), 8, 2
    )
    packed_rows = pack(
        chunks_df.selectExpr("*", "'old' AS offset"), 8, pieces_per_group=10
    ).collect()
    assert len(packed_rows) == 400 and count_sequences(packed_rows, 8) == 100


def test_empty_input_returns_no_sequences(spark):
    chunks_df = chunk_documents(
        documents(spark, []), Vocabulary.load(TOKENIZER_FILE), 8, 2
    )
    assert assemble_sequences(pack(chunks_df, 8)).collect() == []


def test_query_packs_sample_data_close_to_lower_bound(spark):
    data_dir = data_folder("sf0.01")
    doc_rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_ids = {
        doc_id: np.array([*library(TOKENIZER_FILE)(text), 2], "<u4")
        for doc_id, text in doc_rows
    }
    chunks = queries.packed_pieces(spark, data_dir).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert count_sequences(chunks, 1024) <= 1.01 * math.ceil(total_tokens / 1024)
