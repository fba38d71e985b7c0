"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). N-grams stay within a word and
include its boundaries as characters, so inflected and compound insults match in any language. Long
texts are scored per passage as well as in full, so clean text cannot dilute a toxic passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, lit, log, xxhash64

from reelmart.llm.arrays import (
    list_array_to_ragged,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    ragged_to_list_array,
)
from reelmart.llm.texts import (
    BATCH_BYTES,
    Characters,
    WordNormaliser,
    iter_text_batches,
    map_texts,
)
from reelmart.llm.training import (
    MAX_LABELLED_ROWS,
    SparseRows,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from reelmart.operators.partitions import spread
from reelmart.sources.scratch import materialize

NGRAM_SIZES = range(4, 9)
HASH_BITS = 23
# Cap each text's contribution to an n-gram count so that a single text cannot dominate its ratio.
MAX_COUNT_PER_TEXT = 3
# Feature selection thresholds for an n-gram's G statistic (p < 0.0001) and absolute log ratio.
MIN_G_STATISTIC, MIN_LOG_RATIO = 15.0, math.log(2)
PENALTY, TOXIC_WEIGHT = 5.0, 4.0
# A feature is sqrt(n-gram count per RATE_CHARS), with PADDING_CHARS added to the text length.
RATE_CHARS, PADDING_CHARS = 1_000, 300
# Texts are split into equal blocks of at least this size. A passage is two adjacent blocks.
BLOCK_CHARS = 1_000
# One of n passages may score high by chance, so passage odds are divided by n to this power.
PASSAGE_DISCOUNT = 0.25
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramFeatures:
    """Vectorises texts as rates of the hashed n-grams in `grams` (sorted), scaled by `ratios`."""

    grams: np.ndarray
    ratios: np.ndarray
    folding: WordNormaliser = field(default_factory=WordNormaliser)

    def of(self, texts: list[str]) -> SparseRows:
        """Return one feature row per text."""
        characters = self.folding.apply(texts)
        return self._rows(
            *_count_ngrams(characters, self._wanted), np.diff(characters.offsets)
        )

    def with_passages(
        self, texts: list[str]
    ) -> tuple[SparseRows, SparseRows, np.ndarray]:
        """Return full-text features, passage features and the text index of each passage."""
        characters = self.folding.apply(texts)
        blocks, text_ids = _split_into_blocks(characters)
        block_ids, grams, counts = _count_ngrams(blocks, self._wanted)
        text_rows = self._rows(
            *_aggregate_counts(text_ids[block_ids], grams, counts),
            np.diff(characters.offsets),
        )

        # A passage is indexed by its first block and sums the counts of that block and the next.
        first_blocks = np.flatnonzero(text_ids[:-1] == text_ids[1:])
        bounds = np.searchsorted(block_ids, np.arange(len(blocks.offsets)))
        num_entries = bounds[first_blocks + 2] - bounds[first_blocks]
        indices = concat_ranges(bounds[first_blocks], num_entries)
        passage_counts = _aggregate_counts(
            owners(lengths_to_offsets(num_entries)), grams[indices], counts[indices]
        )
        lengths = blocks.offsets[first_blocks + 2] - blocks.offsets[first_blocks]
        return text_rows, self._rows(*passage_counts, lengths), text_ids[first_blocks]

    def _rows(
        self,
        row_ids: np.ndarray,
        grams: np.ndarray,
        counts: np.ndarray,
        lengths: np.ndarray,
    ) -> SparseRows:
        columns = np.searchsorted(self.grams, grams)
        values = self.ratios[columns] * np.sqrt(
            counts * RATE_CHARS / (lengths[row_ids] + PADDING_CHARS)
        )
        offsets = np.searchsorted(row_ids, np.arange(len(lengths) + 1))
        return SparseRows(columns, values, offsets, len(self.grams))

    @cached_property
    def _wanted(self) -> np.ndarray:
        feature_mask = np.zeros(1 << HASH_BITS, bool)
        feature_mask[self.grams] = True
        return feature_mask


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier with at most 2 ** HASH_BITS weights."""

    features: NgramFeatures
    weights: np.ndarray
    bias: float

    def score(self, text: str | Column = "text") -> Column:
        """Return each text's toxicity probability: the maximum over the text and its passages.

        Null text is scored as an empty string.
        """
        features = self.features
        weights = self.weights
        bias = self.bias

        def predict_proba(texts: list[str]) -> pa.Array:
            text_rows, passage_rows, text_ids = features.with_passages(texts)
            logits = text_rows.times(weights) + bias
            discounts = PASSAGE_DISCOUNT * np.log(np.bincount(text_ids)[text_ids])
            np.maximum.at(
                logits, text_ids, passage_rows.times(weights) + bias - discounts
            )
            return pa.array(sigmoid(logits))

        return map_texts(predict_proba, "double", text)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Fit a model of `labels.toxic` on the `text` of at most `max_rows` labelled documents.

    Texts are deduplicated and null labels are ignored. If a class is missing or no n-gram separates
    the classes, the model predicts the smoothed fraction of toxic labels for every text.
    """
    sample = sample_labelled_documents(documents, labels, "toxic", max_rows)
    features = _select_ngram_features(sample)
    if not len(features.grams):
        num_toxic, num_clean = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        return ToxicityModel(
            features, np.empty(0), math.log((num_toxic + 0.1) / (num_clean + 0.9))
        )

    def extract_features(texts: list[str]) -> pa.Array:
        rows = features.of(texts)
        arrays = rows.columns.astype(np.int32), rows.values.astype(np.float32)
        list_arrays = [ragged_to_list_array(array, rows.offsets) for array in arrays]
        return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])

    features_col = map_texts(
        extract_features, "struct<columns: array<int>, values: array<float>>"
    )
    examples = sample.select(
        "label", xxhash64("text").alias("order"), inline(F.array(features_col))
    )
    table = examples.toArrow().sort_by([("order", "ascending"), ("label", "ascending")])
    (columns, offsets), (values, _) = list_array_to_ragged(
        table["columns"]
    ), list_array_to_ragged(table["values"])
    rows = SparseRows(columns.astype(np.intp), values, offsets, len(features.grams))
    return ToxicityModel(
        features, *fit_logistic(rows, table["label"].to_numpy(), PENALTY, TOXIC_WEIGHT)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` per row, including duplicates and null ids, without a shuffle."""
    return spread(documents.select("doc_id", "text")).select(
        "doc_id", model.score().alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return documents.filter(model.score() < threshold)


def _select_ngram_features(sample: DataFrame) -> NgramFeatures:
    """Count n-grams by class and select those with a statistically significant log-count ratio."""
    normaliser = WordNormaliser()

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            for label, class_totals in enumerate(totals):
                for texts in iter_text_batches(
                    batch["text"].filter(batch["label"].to_numpy() == label)
                ):
                    _, grams, counts = _count_ngrams(normaliser.apply(texts))
                    np.add.at(
                        class_totals,
                        grams,
                        np.minimum(counts, MAX_COUNT_PER_TEXT).astype(np.int32),
                    )
        seen_grams = np.flatnonzero(totals[0] | totals[1]).astype(np.int32)
        yield pa.record_batch(
            [seen_grams, *totals[:, seen_grams].copy("C")], ["gram", "clean", "toxic"]
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = materialize(
        sample.mapInArrow(count_by_class, "gram int, clean int, toxic int")
    )
    num_clean, num_toxic = counts.agg(*sum_exprs).first()
    if not (num_clean and num_toxic):
        return NgramFeatures(np.empty(0, np.int64), np.empty(0), normaliser)

    priors = {
        "clean": num_clean / (num_clean + num_toxic),
        "toxic": num_toxic / (num_clean + num_toxic),
    }
    gram_total = col("clean") + col("toxic")
    g_statistic = 2 * sum(
        col(name) * log(greatest(name, lit(1)) / (gram_total * prior))
        for name, prior in priors.items()
    )
    log_ratio = log(
        (col("toxic") / priors["toxic"] + 1) / (col("clean") / priors["clean"] + 1)
    )
    selected = (
        counts.groupBy("gram")
        .agg(*sum_exprs)
        .filter((g_statistic >= MIN_G_STATISTIC) & (F.abs(log_ratio) >= MIN_LOG_RATIO))
        .select("gram", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("gram")
    )
    return NgramFeatures(
        selected["gram"].to_numpy().astype(np.int64),
        selected["ratio"].to_numpy(),
        normaliser,
    )


def _split_into_blocks(characters: Characters) -> tuple[Characters, np.ndarray]:
    """Return the characters with one row per block, and the text index of each block."""
    lengths = np.diff(characters.offsets)
    num_blocks = np.maximum(lengths // BLOCK_CHARS, 1)
    text_ids = owners(lengths_to_offsets(num_blocks))
    positions = concat_ranges(np.zeros_like(num_blocks), num_blocks)
    starts = (
        characters.offsets[text_ids]
        + positions * lengths[text_ids] // num_blocks[text_ids]
    )
    return (
        Characters(characters.points, np.append(starts, len(characters.points))),
        text_ids,
    )


def _count_ngrams(
    characters: Characters, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the n-grams starting in each row. Return (row, hash, count), sorted by row and hash."""
    code_points = np.pad(characters.points, (1, NGRAM_SIZES[-1]))
    keys, counts = [], []
    for offset in range(0, len(characters.points), BATCH_BYTES):
        starts, grams = _hash_ngrams(
            code_points[offset : offset + BATCH_BYTES + NGRAM_SIZES[-1]], feature_mask
        )
        row_ids = np.searchsorted(characters.offsets, offset + starts, "right") - 1
        batch_keys, batch_counts = np.unique(
            row_ids << HASH_BITS | grams, return_counts=True
        )
        keys.append(batch_keys)
        counts.append(batch_counts)
    return _aggregate_counts(
        *np.divmod(np.concatenate(keys), 1 << HASH_BITS), np.concatenate(counts)
    )


def _aggregate_counts(
    row_ids: np.ndarray, grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts by (row, n-gram) and return them sorted by that key."""
    keys = row_ids << HASH_BITS | grams
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    return (
        row_ids[order[run_starts]],
        grams[order[run_starts]],
        np.add.reduceat(counts[order], run_starts),
    )


def _hash_ngrams(
    code_points: np.ndarray, feature_mask: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and hashes of within-word n-grams. Trailing code points are lookahead only."""
    size = len(code_points) - NGRAM_SIZES[-1]
    hashes = np.ones(size, np.uint32)
    within_word = np.ones(size, bool)
    starts, grams = [], []
    for length in range(1, NGRAM_SIZES[-1] + 1):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[length - 1 :][:size] << 3
        ) * _HASH_MULTIPLIER
        if length > 2:
            within_word &= code_points[length - 2 :][:size] > 0
        if length in NGRAM_SIZES:
            buckets = hashes >> (32 - HASH_BITS)
            starts.append(
                np.flatnonzero(
                    within_word
                    if feature_mask is None
                    else within_word & feature_mask.take(buckets)
                )
            )
            grams.append(buckets[starts[-1]])
    return np.concatenate(starts), np.concatenate(grams)
