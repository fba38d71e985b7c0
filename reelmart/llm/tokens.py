"""Token counts and token ids for full texts, exactly matching the tokenizer library's output.

Texts are split at safe boundaries, which no token can span. The segments are encoded in batches of
equal byte size to bound memory use for texts of any length, and each worker caches the segments it
has encoded. No shuffle is required.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length

from reelmart.llm.arrays import (
    iter_chunk_bounds,
    distinct,
    list_array_to_ragged,
    lengths_to_offsets,
)
from reelmart.llm.memory import release_freed_memory
from reelmart.llm.texts import iter_batch_slices, sanitize_text
from reelmart.operators.partitions import spread

BATCH_BYTES = 3 << 20
CACHED_SEGMENTS = 1_200_000
SEGMENTS_PER_CALL = 512
SEPARATORS = " ,."
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Synthetic text used to verify that splitting does not change a tokenizer's ids.
_PROBE_TEXT = "It's the 12 345 e-mails , a.b, isn't it?  Ça va \u0301x\n a\tb 日本 語 ' s ( at last ) ."


@dataclass(frozen=True)
class Vocabulary:
    """The content of a `tokenizers` file (.json) or a `sentencepiece` file (.model).

    The content is shipped to the executors, so the file only needs to exist on the driver.
    """

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def load(cls, file: str, folder: str | None = None) -> "Vocabulary":
        """Read `file`, an absolute path or one relative to `folder` (default `$TOKENIZER_DIR`)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(path.read_bytes(), path.suffix == ".model")

    def open(self) -> tuple[Callable[[list[str]], list[list[int]]], str]:
        """Return the library's batch encoder and the `SEPARATORS` that act as token boundaries."""
        if self.is_sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            pieces = model.id_to_piece(list(range(model.get_piece_size())))
            separators = (
                "" if any("▁" in piece.lstrip("▁") for piece in pieces) else " "
            )
            return lambda texts: model.encode(texts, num_threads=1), separators

        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        added_tokens = model.get_added_tokens_decoder().values()

        def is_token_boundary(separator: str) -> bool:
            return (
                model.pre_tokenizer is not None
                and len(model.pre_tokenizer.pre_tokenize_str(f"of{separator}the")) > 1
                and not any(
                    token.rstrip or separator in token.content.lstrip()
                    for token in added_tokens
                )
            )

        def encode(texts: list[str]) -> list[list[int]]:
            return [
                encoding.ids
                for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
            ]

        return encode, "".join(filter(is_token_boundary, SEPARATORS))


class Encoder:
    """Encodes Arrow arrays of non-null texts without adding BOS, EOS or other special tokens.

    A safe boundary lies between a word and a space, comma or full stop. A separator is used only
    if the tokenizer cannot merge across it. If none qualifies, texts are encoded without splitting.
    """

    def __init__(self, vocabulary: Vocabulary, batch_bytes: int = BATCH_BYTES):
        self._encode, candidate_separators = vocabulary.open()
        # sentencepiece prepends a space to every input, which replaces the one at the split point.
        self._drops_space = vocabulary.is_sentencepiece
        self._batch_bytes = batch_bytes
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        for separators in (candidate_separators, candidate_separators.strip(",."), ""):
            self._separators = separators.encode()
            if (
                self.ids(pa.array([_PROBE_TEXT]))[0].tolist()
                == self._encode([_PROBE_TEXT])[0]
            ):
                break

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        totals = np.zeros(len(texts), np.int64)
        for text_indices, cache_indices in self._batches(texts):
            counts = self._known_ids.value_lengths().to_numpy()[cache_indices]
            np.add.at(totals, text_indices, counts.astype(np.int64))
        return totals

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        id_batches = [np.empty(0, "<u4")]
        totals = np.zeros(len(texts), np.int64)
        for text_indices, cache_indices in self._batches(texts):
            ids, offsets = list_array_to_ragged(self._known_ids.take(cache_indices))
            id_batches.append(ids)
            np.add.at(totals, text_indices, np.diff(offsets))
        return np.concatenate(id_batches), totals

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the source text indices and cache indices for each batch of segments."""
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        segment_offsets = distinct(
            np.concatenate([text_offsets, self._safe_boundaries(data, text_offsets)])
        )
        text_start_counts = np.bincount(np.searchsorted(segment_offsets, text_offsets))
        text_indices = np.cumsum(text_start_counts) - 1
        for start, end in iter_chunk_bounds(segment_offsets, self._batch_bytes):
            buffers = pa.py_buffer(segment_offsets[start : end + 1]), pa.py_buffer(data)
            segments = pa.LargeStringArray.from_buffers(end - start, *buffers)
            if self._drops_space:
                trimmed = pc.utf8_slice_codeunits(segments, 1)
                segments = pc.if_else(
                    text_start_counts[start:end] > 0, segments, trimmed
                )
            yield text_indices[start:end], self._learn(segments)

    def _safe_boundaries(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return offsets of separators after an ASCII letter and spaces after a visible character."""
        is_separator = np.zeros(len(data) + 1, bool)
        for separator in self._separators:
            is_separator[:-1] |= data == separator
        is_separator[text_offsets], is_separator[text_offsets - 1] = False, False
        positions = np.flatnonzero(is_separator)
        prev_byte = data[positions - 1]
        lead_byte = data[positions - 2]
        # Two-byte characters from U+00C0 onward are never whitespace.
        after_visible = (prev_byte > ord(" ")) & (prev_byte < 0x7F) | (
            lead_byte >= 0xC3
        ) & (lead_byte <= 0xDF)
        after_letter = (prev_byte | 0x20) - ord("a") < 26
        return positions[after_letter | after_visible & (data[positions] == ord(" "))]

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached segments, and return the cache index of every segment."""
        if len(self._known) > CACHED_SEGMENTS:
            # Evict the newest entries, since frequent segments tend to be cached first.
            retained = slice(CACHED_SEGMENTS * 3 // 4)
            self._known, self._known_ids = (
                self._known[retained],
                self._known_ids[retained],
            )
        dict_encoded = segments.dictionary_encode()
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_hits = pc.index_in(self._known, dict_encoded.dictionary)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        ).to_numpy()
        uncached = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(uncached))

        id_batches = [self._known_ids]
        for start in range(0, len(uncached), SEGMENTS_PER_CALL):
            batch = uncached[start : start + SEGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            id_batches.append(pa.array(self._encode(batch.tolist()), _TOKEN_IDS_TYPE))
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays(id_batches)
        release_freed_memory()
        return cache_indices[dict_encoded.indices.to_numpy()]


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Broadcast `vocabulary` and return a getter that lazily creates one encoder per Python worker.

    Workers keep broadcast values between tasks, so the encoder is cached in the broadcast value.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                Vocabulary(*broadcast.value["vocabulary"])
            )
        return broadcast.value["encoder"]

    return get_encoder


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for the full `text` of each row.

    Null text is treated as empty and has zero tokens. Duplicate rows and null ids are preserved,
    and other columns are ignored. Only the counts are returned from the Python worker.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, vocabulary)

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        slices = iter_batch_slices(texts, BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [get_encoder().lengths(texts[batch_slice]) for batch_slice in slices]
            )
        )

    text = sanitize_text("text")
    return spread(documents.select("doc_id", "text")).select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        count_tokens_udf(text).alias("n_tokens"),
    )
