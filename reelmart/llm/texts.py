"""Vectorised text processing on flat arrays of code points and word hashes."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from reelmart.llm.arrays import (
    GOLDEN_RATIO,
    iter_chunk_bounds,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from reelmart.llm.memory import release_freed_memory

# Small enough for a batch's arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 17
# Unicode has no letters, digits or whitespace beyond this code point.
TABLE_CODE_POINTS = 0x33480


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of non-null `texts`, each covering at most `max_bytes` bytes.

    A text that exceeds the limit gets its own slice.
    """
    for start, end in iter_chunk_bounds(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes
    ):
        yield slice(start, end)


def iter_text_batches(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[list[str]]:
    """Yield a list of texts for each slice from `iter_batch_slices`."""
    return (
        texts[batch_slice].to_pylist()
        for batch_slice in iter_batch_slices(texts, max_bytes)
    )


def map_texts(
    batch_fn: Callable[[list[str]], pa.Array],
    return_type: str,
    column: str | Column = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `batch_fn` to a text column as an Arrow UDF, in batches of about `batch_bytes`."""

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [batch_fn(batch) for batch in iter_text_batches(texts, batch_bytes)]
        )
        release_freed_memory()
        return values

    return apply_in_batches(sanitize_text(column))


def build_character_table(char_fn: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table for `Characters.translate` by applying `char_fn` to each character."""
    return np.fromiter(
        (char_fn(chr(code_point)) for code_point in range(TABLE_CODE_POINTS)),
        dtype,
        TABLE_CODE_POINTS,
    )


@dataclass(frozen=True)
class Characters:
    """The code points of a batch of texts, as a ragged array. Each text is newline-terminated."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        return cls(
            np.frombuffer(encoded, "<u4"),
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    def translate(self, table: np.ndarray) -> "Characters":
        """Map each code point through a lookup table from `build_character_table`."""
        return Characters(table.take(self.points, mode="clip"), self.offsets)

    def words(
        self, is_word_char: np.ndarray, is_standalone: np.ndarray | None = None
    ) -> "Words":
        """Split the texts into words, defined as runs of `is_word_char` characters.

        A word character that is also marked `is_standalone` forms a single-character word.
        """
        continues_word = is_word_char[1:] & is_word_char[:-1]
        if is_standalone is not None:
            continues_word &= ~(is_standalone[1:] | is_standalone[:-1])
        starts = np.flatnonzero(is_word_char & ~np.append(False, continues_word))
        lengths = (
            np.flatnonzero(is_word_char & ~np.append(continues_word, False))
            + 1
            - starts
        )
        hashes = np.empty(len(starts), np.uint64)
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(lengths), BATCH_BYTES // 4
        ):
            hashes[start:end] = self._hash(starts[start:end], lengths[start:end])
        return Words(hashes, lengths, np.searchsorted(starts, self.offsets))

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        indices = concat_ranges(starts, lengths)
        positional_codes = (
            indices - np.repeat(starts - 1, lengths)
        ) << 21 | self.points[indices]
        return np.add.reduceat(
            mix64(positional_codes.view(np.uint64)), lengths_to_offsets(lengths)[:-1]
        )


@dataclass(frozen=True)
class Words:
    """The 64-bit hash and length of each word in a batch of texts, as a ragged array."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        ngram_hashes = self.hashes.copy()
        for shift in range(1, size):
            next_hashes = self.hashes[shift:] * (remaining[:-shift] > shift)
            ngram_hashes = mix64(ngram_hashes * GOLDEN_RATIO)
            ngram_hashes[:-shift] += next_hashes
        return ngram_hashes


class WordNormaliser:
    """Applies NFKC normalisation and lowercasing, keeping only letters, marks and digits."""

    def __init__(self):
        self._table = build_character_table(self._folded, np.uint32)

    def apply(self, texts: Sequence[str]) -> Characters:
        """Return the normalised, case-folded texts, with non-word characters mapped to 0."""
        normalised = [unicodedata.normalize("NFKC", text) for text in texts]
        return Characters.of(normalised).translate(self._table)

    @staticmethod
    def _folded(character: str) -> int:
        if unicodedata.category(character)[0] not in "LMN":
            return 0
        return ord(character.lower()[0].replace("ς", "σ"))
