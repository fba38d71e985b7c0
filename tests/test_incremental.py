"""Tests that incremental loads are unaffected by batch boundaries, replays and interruptions."""

from pathlib import Path

import pytest

from reelmart import schemas
from reelmart.incremental.dimensions import StableDimensions
from reelmart.incremental.facts import IncrementalFacts
from reelmart.incremental.logs import MonthlyLogs
from reelmart.incremental.purchases import PurchaseLines
from reelmart.incremental.reviews import CurrentReviews
from reelmart.operators import lookup
from reelmart.plans.cleaning import extract_logs
from reelmart.sources import tables
from reelmart.sources.archive import Archive
from reelmart.sources.folders import unique_name
from reelmart.sources.replay import deliveries
from reelmart.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    log_xml,
    make_purchase,
    rows_scanned,
    spy_on_key_lookups,
    write_large_archive,
)

ALTERNATE_CUTOFFS = ["2021-03-14 02:30:00", "2022-09-30"]


@pytest.fixture
def odd(spark, archives) -> Archive:
    return Archive(spark, archives["odd"])


def test_resent_purchases_are_deduplicated_by_content(store, odd):
    first, second, third = deliveries(odd.purchases, ALTERNATE_CUTOFFS)
    for batch_df in (first, second, first, third, odd.purchases):
        PurchaseLines(store).merge(batch_df)
    assert_matches_sql(
        PurchaseLines(store).table.read(), "purchase_incremental_load", odd.folder
    )


def test_review_upsert_is_order_independent_and_idempotent(store, odd):
    first, second, third = deliveries(odd.reviews, ALTERNATE_CUTOFFS)
    for batch_df in (third, first, second, first):
        CurrentReviews(store).upsert(batch_df, unique_name())
    current_df = store.read("reviews_current").drop("review_str")
    assert_matches_sql(current_df, "reviews_upsert", odd.folder)


def test_fact_merge_handles_interrupted_and_replayed_batches(store, odd, monkeypatch):
    feeds = [
        deliveries(feed, ALTERNATE_CUTOFFS)
        for feed in (odd.reviews, odd.logs, odd.purchases)
    ]
    first, second, third = zip(*feeds)
    facts = IncrementalFacts(store)
    failing_facts = IncrementalFacts(store)
    facts.merge(*third, "third")
    before = facts.table.read().toArrow()
    monkeypatch.setattr(failing_facts.table, "merge", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_facts.merge(*second, "second")
    assert_rows(store.read("facts_current"), before)
    for batch, label in ((first, "first"), (second, "second"), (first, "first")):
        facts.merge(*batch, label)
    assert_matches_sql(
        store.read("facts_current"), "facts_incremental_merge", odd.folder
    )


def test_late_arriving_log_updates_only_its_month_partition(spark, store):
    def get_file_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(store.root).rglob("*.parquet")
        }

    initial_rows = [
        ("1", log_xml("01-05-2021")),
        ("2", log_xml("02-05-2021")),
        (None, None),
    ]
    MonthlyLogs(store).merge(make_df(spark, schemas.RAW_LOGS, initial_rows))
    before = get_file_mtimes()
    table = MonthlyLogs(Store(spark, f"other_{unique_name()}", store.root))
    for _ in range(2):
        table.merge(
            make_df(
                spark, schemas.RAW_LOGS, [*initial_rows, ("3", log_xml("01-09-2021"))]
            )
        )
    after = get_file_mtimes()
    assert before.items() <= after.items()
    assert [path.parent.name for path in after.keys() - before.keys()] == [
        "log_month=2021-01-01"
    ]
    assert table.read().count() == 4


def test_new_dimension_members_preserve_existing_surrogate_keys(spark, store):
    for batch_id, locations in [
        (1, ["Mossby"]),
        (2, ["Aldmere", None, "Mossby"]),
        (3, ["Aldmere"]),
    ]:
        logs_df = make_df(
            spark, schemas.RAW_LOGS, [("1", log_xml(location=loc)) for loc in locations]
        )
        StableDimensions(store).merge(extract_logs(logs_df), batch_id)
    assert_rows(
        store.read("stable_dim_location"), [(1, "Mossby"), (2, None), (3, "Aldmere")]
    )
    assert store.read("stable_dim_date").dtypes == [
        ("id_dim_date", "bigint"),
        ("log_date", "date"),
    ]


def test_rejects_batch_arriving_after_its_resend(spark, store):
    lines = PurchaseLines(store)
    lines.merge(make_df(spark, schemas.LANDED_PURCHASES, [(*make_purchase(), at(9))]))
    with pytest.raises(ValueError, match="out of order"):
        lines.merge(
            make_df(
                spark,
                schemas.LANDED_PURCHASES,
                [(*make_purchase(n), at(1)) for n in (1, 2)],
            )
        )
    assert_rows(lines.table.read(), [(*make_purchase("1"), at(9))])


def test_small_batch_scans_only_matching_parquet_pages(
    spark, store, tmp_path, monkeypatch
):
    facts = IncrementalFacts(store)
    scans = spy_on_key_lookups(monkeypatch, lookup, tables)
    for count in (30_000, 2):
        batch = Archive(spark, write_large_archive(tmp_path / str(count), count))
        facts.merge(batch.reviews, batch.logs, batch.purchases, str(count))
    assert len(scans) == 5 and max(map(rows_scanned, scans)) < 4_500
    assert_rows(
        facts.table.read().groupBy("review_count").count(), [(1, 29_998), (8, 2)]
    )
