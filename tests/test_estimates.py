"""Tests that approximate reports stay within their documented error bounds."""

import math

import pytest

from reelmart.reports.queries import approx_distinct_reviewers, approx_invoice_quantiles
from reelmart.text.queries import approx_frequent_words
from tests.support import data_folder, collect_rows, run_sql


@pytest.fixture(params=["large", "odd"])
def folder(request, archives) -> str:
    """Return the dataset path. sf0.1 is the smallest sample on which the sketches are lossy."""
    return data_folder("sf0.1") if request.param == "large" else archives["odd"]


def test_approx_distinct_reviewers_within_error_bounds(spark, folder):
    exact = {
        row[:2]: row[2]
        for row in collect_rows(run_sql("exact_distinct_accounts", folder))
    }
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(approx_distinct_reviewers(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_approx_invoice_quantiles_within_error_bounds(spark, folder):
    exact = dict(collect_rows(run_sql("sorted_invoice_totals", folder)))
    estimated = collect_rows(approx_invoice_quantiles(spark, folder))
    assert len(estimated) == len(exact)
    for country, invoice_count, *quantiles in estimated:
        totals = exact[country]
        assert invoice_count == len(totals) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * invoice_count), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * invoice_count) + 1, invoice_count
            )
            assert (
                totals[min_rank - 1] - 1e-6 <= estimate <= totals[max_rank - 1] + 1e-6
            )


def test_approx_frequent_words_within_error_bounds(spark, folder):
    estimated = {
        row[:2]: row[2] for row in collect_rows(approx_frequent_words(spark, folder))
    }
    for flag, word, exact_count, token_count in collect_rows(
        run_sql("exact_word_counts", folder)
    ):
        estimate = estimated.pop((flag, word), None)
        if estimate is None:
            assert exact_count < 0.002 * token_count, word
        else:
            assert (
                exact_count >= 0.001 * token_count
                and abs(estimate - exact_count) <= 0.001 * token_count
            ), word
    assert not estimated
