"""Detect exact and near-exact copies of benchmark items in documents.

Item-sized windows of each document are hashed by `WalkHasher` and looked up in the benchmark index.
Every collision is then verified by exact edit distance. The index is shipped to the executors, so
the search needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from reelmart.llm.arrays import (
    distinct,
    find_matching_indices,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from reelmart.llm.edits import WINDOW_WORDS, WalkHasher, find_closest_passage
from reelmart.llm.texts import WordNormaliser, Words, map_texts, sanitize_text
from reelmart.operators.joins import broadcast_if_small
from reelmart.operators.partitions import spread
from reelmart.sources.scratch import materialize

# This much benchmark text produces an index of about 150 MB. Larger benchmarks need more passes.
BENCHMARK_BYTES_PER_PASS = 8 << 20
# Kana and ideographs are written without spaces, so each counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
_NGRAM_SIZE = 3
_BATCH_BYTES, _WINDOWS_AT_ONCE = 1 << 19, 2_048
_MATCHES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_id", "edits", "end_word"], pa.int64()))
)


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a passage to a benchmark item.

    Words are runs of letters, marks and digits, compared in lower case after NFKC normalisation. A
    passage matches if its word-level edit distance is at most `edit_share` of the item's length.
    Such a passage is found with probability at least `recall`; exact matches are always found.
    Items with fewer than `min_words` words must match exactly. An item longer than `WINDOW_WORDS`
    is split into equal windows, and a match on any one window also counts.
    """

    edit_share: float = 0.15
    recall: float = 0.99
    min_words: int = 5

    def edits(self, word_count):
        """Return the maximum number of edits allowed for `word_count` words."""
        return np.floor(self.edit_share * word_count + 1e-9).astype(np.int64)

    @cached_property
    def hasher(self) -> WalkHasher:
        """The hasher calibrated to the target recall."""
        return WalkHasher.for_recall(self.edit_share, self.recall)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Return one row per document row and matching benchmark item (`item_id`, `text`).

    The output has `doc_id`, `item_id`, and the `edits` of the closest match found, which ends after
    `end_word` words; ties go to the earliest match. Edits are measured against the whole item, so
    they include the words that an excerpt omits. Null and empty texts match nothing. Duplicate
    documents are each reported, items are deduplicated, and either id may be null. Other columns
    are ignored.
    """
    return _search_shards(
        documents, col("doc_id"), _shard_benchmark(benchmark, bytes_per_pass), tolerance
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Drop the rows that `find_contamination` would match, leaving the rest unchanged.

    The last pass filters rows as they are read. Earlier passes, needed only for a large benchmark,
    materialize just the digests of contaminated texts, so the corpus is never rewritten.
    """
    *earlier_shards, last_shard = _shard_benchmark(benchmark, bytes_per_pass)
    if earlier_shards:
        digest = unhex(sha2(sanitize_text("text"), 256)).alias("digest")
        contaminated_df = (
            _search_shards(documents, digest, earlier_shards, tolerance)
            .select("digest")
            .distinct()
        )
        keyed_df = documents.select(struct("*").alias("document"), digest)
        clean_df = keyed_df.join(
            broadcast_if_small(contaminated_df), "digest", "left_anti"
        )
        documents = clean_df.select("document.*")
    return documents.filter(F.size(_match_shard(last_shard, tolerance)) == 0)


def _shard_benchmark(benchmark: DataFrame, bytes_per_pass: int) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more shards of about `bytes_per_pass`."""
    item_id = col("item_id").cast("long")
    items_df = benchmark.select(item_id, sanitize_text("text").alias("text")).distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / bytes_per_pass)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return [items_df.filter(shard_id == i) for i in range(num_shards)]


def _search_shards(
    documents: DataFrame,
    key: Column,
    shards: list[DataFrame],
    tolerance: MatchTolerance,
) -> DataFrame:
    """Return every match with its row's `key`.

    Each pass is materialized before the next shard's index is built.
    """
    keyed_df = spread(documents.select(key, "text"))

    def search_shard(share: DataFrame) -> DataFrame:
        return keyed_df.select(
            keyed_df.columns[0], inline(_match_shard(share, tolerance))
        )

    materialized_dfs = [materialize(search_shard(shard)) for shard in shards[:-1]]
    return reduce(DataFrame.union, materialized_dfs, search_shard(shards[-1]))


def _match_shard(share: DataFrame, tolerance: MatchTolerance) -> Column:
    """Build an array column of the matches between `text` and one benchmark shard."""
    return map_texts(
        ItemIndex(share.toArrow(), tolerance).matches,
        "array<struct<item_id: long, edits: long, end_word: long>>",
        batch_bytes=_BATCH_BYTES,
    )


class ItemIndex:
    """Hash index over the word windows of a set of benchmark items.

    An item longer than `WINDOW_WORDS` is indexed as several equal windows. If the whole item is
    within the allowed edit ratio, so is at least one window. Items shorter than `min_words` need
    no windows: they are looked up by a hash of all their words.
    """

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._hasher = tolerance.hasher
        self._folding = WordNormaliser()
        self._ids = items["item_id"].to_pylist()
        self._items = words = self._words(items["text"].to_pylist())

        window_counts = -(-words.counts // WINDOW_WORDS) * (
            words.counts >= tolerance.min_words
        )
        self._item_of = item_idx = owners(lengths_to_offsets(window_counts))
        window_num = concat_ranges(np.zeros_like(window_counts), window_counts)
        self._start_in_item = (
            window_num * words.counts[item_idx] // window_counts[item_idx]
        )
        lengths = (window_num + 1) * words.counts[item_idx] // window_counts[
            item_idx
        ] - self._start_in_item
        starts = words.offsets[item_idx] + self._start_in_item
        self._lengths = distinct(lengths).tolist()
        self._window_starts = starts
        self._window_ends = starts + lengths

        # Maps word count to the sorted hashes of the short items and their item indices.
        self._short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in distinct(
            words.counts[(window_counts == 0) & (words.counts > 0)]
        ).tolist():
            short_items = np.flatnonzero(words.counts == size)
            hashes = words.grams(size)[words.offsets[short_items]]
            self._short[size] = np.sort(hashes), short_items[np.argsort(hashes)]

        keys = self._hasher.keys(words.hashes, starts, lengths, lengths)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._window_of = (order // keys.shape[1]).astype(np.int32)

        # Maps a trigram's hash to a bitmask of the lengths of the windows that contain it.
        trigram_counts = np.maximum(lengths - _NGRAM_SIZE + 1, 0)
        self._lengths_with = np.zeros(
            1 << max(int(trigram_counts.sum()).bit_length() + 2, 18), np.uint64
        )
        slots = self._slots(words)[concat_ranges(starts, trigram_counts)]
        length_masks = np.uint64(1) << np.repeat(lengths - 1, trigram_counts).astype(
            np.uint64
        )
        np.bitwise_or.at(self._lengths_with, slots, length_masks)

    def matches(self, texts: list[str]) -> pa.Array:
        """Return each text's verified matches as (`item_id`, `edits`, `end_word`) structs."""
        words = self._words(texts)
        best_matches: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
        verified: set[tuple[int, int]] = set()
        for item_spans, window_spans in self._suspect_passages(words):
            for text_idx, item_idx, start, stop in _merge_overlapping_passages(
                item_spans
            ):
                pattern = self._items.hashes[
                    slice(*self._items.offsets[item_idx : item_idx + 2])
                ]
                edits, match_end = find_closest_passage(
                    pattern.tolist(), words.hashes[start:stop].tolist()
                )
                match = edits, int(start + match_end - words.offsets[text_idx])
                best_matches[text_idx][item_idx] = min(
                    match, best_matches[text_idx].get(item_idx, match)
                )
                if edits <= self._tolerance.edits(len(pattern)):
                    verified.add((text_idx, item_idx))
            for text_idx, window_idx, start, stop in _merge_overlapping_passages(
                window_spans
            ):
                pair = text_idx, self._item_of[window_idx]
                if pair not in verified and self._holds_window(
                    words.hashes[start:stop], window_idx
                ):
                    verified.add(pair)
        results = [
            [
                (self._ids[item_idx], *best)
                for item_idx, best in by_item.items()
                if (text_idx, item_idx) in verified
            ]
            for text_idx, by_item in enumerate(best_matches)
        ]
        for text_idx, item_idx, match_end in self._short_copies(words):
            results[text_idx].append((self._ids[item_idx], 0, match_end))
        return pa.array(results, _MATCHES_TYPE)

    def _holds_window(self, passage: np.ndarray, window_idx: int) -> bool:
        pattern = self._items.hashes[
            self._window_starts[window_idx] : self._window_ends[window_idx]
        ]
        edits, _ = find_closest_passage(pattern.tolist(), passage.tolist())
        return edits <= self._tolerance.edits(len(pattern))

    def _short_copies(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, end) for each short item's first exact match per text."""
        for size, (hashes, items) in self._short.items():
            starts = np.flatnonzero(words.remaining() >= size)
            query_idx, match_idx = find_matching_indices(
                hashes, words.grams(size)[starts]
            )
            text_indices = (
                np.searchsorted(words.offsets, starts[query_idx], "right") - 1
            )
            ends = starts[query_idx] + size - words.offsets[text_indices]
            first = np.unique(text_indices * len(items) + match_idx, return_index=True)[
                1
            ]
            yield from zip(
                text_indices[first], items[match_idx[first]], ends[first].tolist()
            )

    def _suspect_passages(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate spans for whole items and for windows, per batch of collisions."""
        starts, lengths = self._windows(words)
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        available = words.offsets[text_indices + 1] - starts
        for batch_start in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            keys = self._hasher.keys(
                words.hashes, starts[batch], lengths[batch], available[batch]
            )
            window_idx, query_idx = self._collisions(keys)
            query_idx += batch_start
            text_idx = text_indices[query_idx]
            item_idx = self._item_of[window_idx]
            item_starts = starts[query_idx] - self._start_in_item[window_idx]
            item_lengths = self._items.counts[item_idx]
            item_margin = lengths[query_idx] + self._tolerance.edits(item_lengths)
            span_starts = np.maximum(item_starts - item_margin, words.offsets[text_idx])
            span_ends = np.minimum(
                item_starts + item_lengths + item_margin, words.offsets[text_idx + 1]
            )
            margin = lengths[query_idx] + self._tolerance.edits(lengths[query_idx])
            window_bounds = np.clip(
                [
                    starts[query_idx] - margin,
                    starts[query_idx] + lengths[query_idx] + margin,
                ],
                span_starts,
                span_ends,
            )
            yield np.stack([text_idx, item_idx, span_starts, span_ends]), np.stack(
                [text_idx, window_idx, *window_bounds]
            )

    def _collisions(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (indexed window, row of `keys`) pairs that share a hash key."""
        num_rows, num_tables = keys.shape
        query_idx, match_idx = find_matching_indices(self._keys, keys.ravel())
        pairs = (
            self._window_of[match_idx] * np.int64(num_rows) + query_idx // num_tables
        )
        return np.divmod(distinct(pairs), num_rows)

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of the candidate windows, sorted by start.

        An edit changes at most three of a window's trigrams. A window can therefore be pruned with
        no loss of recall if too few of its trigrams occur in the indexed windows of its length.
        """
        length_masks = self._lengths_with[self._slots(words)] * (
            words.remaining() >= _NGRAM_SIZE
        )
        positions = np.flatnonzero(length_masks)
        length_masks = length_masks[positions]
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        candidates = [np.empty(0, np.int64)]
        for length in self._lengths:
            span = length - _NGRAM_SIZE
            min_hits = span + 1 - _NGRAM_SIZE * int(self._tolerance.edits(length))
            hits = np.flatnonzero(length_masks & np.uint64(1 << length - 1))
            if min_hits < 1:
                starts = np.arange(len(words.hashes))
            elif len(hits) >= min_hits:
                first = hits[: len(hits) - min_hits + 1]
                last = hits[min_hits - 1 :]
                earliest = np.maximum(
                    positions[last] - span, words.offsets[text_indices[last]]
                )
                earliest[1:] = np.maximum(earliest[1:], positions[first[:-1]] + 1)
                starts = concat_ranges(
                    earliest, np.maximum(positions[first] - earliest + 1, 0)
                )
            else:
                continue
            candidates.append(starts * (WINDOW_WORDS + 1) + length)
        return np.divmod(np.sort(np.concatenate(candidates)), WINDOW_WORDS + 1)

    def _words(self, texts: list[str]) -> Words:
        normalised = self._folding.apply(texts)
        return normalised.words(
            normalised.points > 0,
            normalised.points - _CJK_CODE_POINTS.start < len(_CJK_CODE_POINTS),
        )

    def _slots(self, words: Words) -> np.ndarray:
        return words.grams(_NGRAM_SIZE).view(np.int64) & (len(self._lengths_with) - 1)


def _merge_overlapping_passages(
    passages: np.ndarray,
) -> Iterator[tuple[int, int, int, int]]:
    """Merge overlapping spans that have the same text and target (an item or a window).

    Each column of `passages`, and each yielded tuple, is (text index, target index, start, end).
    """
    text_idx, target_idx, span_starts, span_ends = passages[
        :, np.lexsort(passages[::-1])
    ]
    is_new = (
        run_start_mask(text_idx)
        | run_start_mask(target_idx)
        | (span_starts > np.roll(span_ends, 1))
    )
    for start, end in pairwise([*np.flatnonzero(is_new), len(target_idx)]):
        yield text_idx[start], target_idx[start], span_starts[start], span_ends[
            start:end
        ].max()
