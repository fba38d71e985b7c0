"""Token counts and ids match what the tokenizer libraries return for unsplit texts."""

import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries, tokens
from reelmart.llm.tokens import Encoder, Vocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import data_folder

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


@cache
def library(file: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(file: str) -> Encoder:
    return Encoder(Vocabulary.load(file), batch_bytes=64)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_counts_match_library_for_edge_case_duplicate_and_long_rows(spark, file):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    rows.append((51, random_text(60_000, 1)))
    actual = count_tokens(documents(spark, rows), Vocabulary.load(file)).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(library(file)(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("   \n\t'sal1.,Σé\u0301\xa0\x85\u2003▁日<|>", max_size=30), max_size=5
    )
)
def test_splitting_preserves_token_ids(file, texts):
    ids, counts = encoder(file).ids(pa.array(texts, pa.string()))
    expected = [library(file)(text) for text in texts]
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == sum(expected, [])


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_library_receives_only_short_segments_even_on_cache_overflow(file, monkeypatch):
    encode, stops = Vocabulary.load(file).open()
    segments = []
    monkeypatch.setattr(
        Vocabulary,
        "open",
        lambda _: (lambda batch: segments.extend(batch) or encode(batch), stops),
    )
    monkeypatch.setattr(tokens, "CACHED_SEGMENTS", 100)
    text = random_text(5_000, 2)
    counts = Encoder(Vocabulary.load(file), batch_bytes=500).lengths(pa.array([text]))
    assert counts.tolist() == [len(library(file)(text))]
    assert max(map(len, segments)) < 200


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]
    )
    tokenizer = tokenizers.Tokenizer(model)
    tokenizer.enable_truncation(1)
    vocabulary = Vocabulary(tokenizer.to_str().encode(), is_sentencepiece=False)
    assert Encoder(vocabulary).ids(pa.array(["a aa a"]))[0].tolist() == [3, 3]


def test_empty_table_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), Vocabulary.load(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8.
    corrupt_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS string) AS text")
    row = count_tokens(corrupt_df, Vocabulary.load(TOKENIZER_FILES[1])).first()
    assert row.n_tokens == len(library(TOKENIZER_FILES[1])("a\ufffd"))


def test_token_counts_query_matches_library_on_full_sample(spark):
    folder = data_folder("sf0.001")
    rows = (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = {doc_id: len(library(TOKENIZER_FILES[0])(text)) for doc_id, text in rows}
    expected = {
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 2048)
        for doc_id, text in rows
    }
    assert set(map(tuple, queries.token_counts(spark, folder).collect())) == expected
