"""Tests for the side effects and failure conditions of data quality audits."""

import pytest

from reelmart import schemas
from reelmart.plans.cleaning import cast_purchases
from reelmart.quality import logs
from reelmart.quality.profile import profile_tables
from reelmart.quality.reconciliation import reconcile_purchases
from reelmart.sources.archive import Archive
from tests.support import assert_rows, at, make_df, make_purchase


def test_every_log_is_either_accepted_or_quarantined(spark, store, archives):
    landed_df = Archive(spark, archives["odd"]).logs
    quarantined_df = logs.quarantine_logs(landed_df, store)
    accepted_df = store.read(logs.ACCEPTED_TABLE)
    assert {row.reason for row in quarantined_df.collect()} == set(
        logs.FAILURE_CONDITIONS
    )
    complete_df = accepted_df.dropna(subset=["id_review", *schemas.FACT_MEMBERS.names])
    assert (
        accepted_df.count()
        == complete_df.count()
        == landed_df.count() - quarantined_df.count()
    )


def test_count_elements_uses_local_names_at_any_depth(spark):
    nested_xml = "<r>" + "<a>" * 1500 + "</a>" * 1500 + "</r>"
    namespaced_xml = '<r xmlns:n="u"><n:log><os/><n:os> </n:os></n:log></r>'
    rows = [
        ("1", namespaced_xml, at(2)),
        ("1", namespaced_xml, at(1)),
        ("2", nested_xml, at()),
    ]
    element_counts_df = logs.count_elements(make_df(spark, schemas.LANDED_LOGS, rows))
    expected = [("log", 2, 2, 0, 0, at(1)), ("log/os", 2, 4, 2, 2, at(1))]
    assert_rows(element_counts_df.filter("path LIKE 'log%'"), expected)
    assert element_counts_df.count() == 1502


def test_reconciliation_fails_on_missing_purchase_line(spark):
    raw_df = make_df(
        spark,
        schemas.RAW_PURCHASES,
        [make_purchase(1.0), make_purchase(2.0), make_purchase(None)],
    )
    with pytest.raises(
        Exception, match="2021-01-01 do not balance: 3 raw, 1 dropped, 1 loaded"
    ):
        reconcile_purchases(
            raw_df, cast_purchases(raw_df).filter("customer_id = '1'")
        ).collect()


def test_profile_compares_full_strings_and_treats_signed_zeros_as_equal(spark):
    long_prefix, nan = "é" * 100, float("nan")
    rows = [
        (long_prefix + "a", 0.0),
        (long_prefix + "b", -0.0),
        (" " * 99, nan),
        ("", None),
        (None, 1.0),
    ]
    profile_df = profile_tables(
        {"t": make_df(spark, "text STRING, number DOUBLE", rows)}
    )
    assert_rows(
        profile_df,
        [("t", "text", 5, 1, 4, 2, 101), ("t", "number", 5, 2, 2, None, None)],
    )
