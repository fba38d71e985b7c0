"""Tests for stop word lists of any size and non-default keywords."""

import pytest

from reelmart import schemas
from reelmart.sources.archive import Archive
from reelmart.text.keywords import count_contexts
from reelmart.text.tokens import drop_stop_words, filter_out_stop_word_rows, tokenize
from tests.support import assert_matches_sql, assert_rows, make_df


def test_stop_word_list_over_inline_limit_falls_back_to_join(spark, archives):
    edge_case_archive = Archive(spark, archives["odd"])
    tokenized_df = tokenize(edge_case_archive.reviews.drop("landed_at"), "clean_words")
    cleaned_df = drop_stop_words(
        tokenized_df, "clean_words", edge_case_archive.stop_words, max_inline=1
    )
    assert_matches_sql(cleaned_df, "remove_stop_words", edge_case_archive.folder)


@pytest.mark.parametrize("max_inline", [0, 2])
def test_stop_word_rows_are_filtered_out(spark, max_inline):
    words_df = make_df(
        spark, schemas.STOP_WORDS, [("the",), ("the,",), ("end",), ("end",), (None,)]
    )
    stop_words_df = make_df(spark, schemas.STOP_WORDS, [("THE",), ("a",)])
    assert_rows(
        filter_out_stop_word_rows(words_df, stop_words_df, max_inline),
        [("the,",), ("end",), ("end",)],
    )


def test_count_contexts_finds_keyword_at_end_of_long_text(spark):
    text = "Bad " + "word " * 200_000 + "not  (BAD)! badly so-bad"
    contexts_df = count_contexts(
        make_df(spark, schemas.RAW_REVIEWS, [("1", "r1", text)]), "bad"
    )
    assert_rows(contexts_df, [("bad", "", 1, True), ("(bad)!", "not", 1, False)])
