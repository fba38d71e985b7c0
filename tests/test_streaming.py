"""Tests for streaming restarts, batch replays and time window boundaries."""

from functools import partial
from pathlib import Path

import pytest

from reelmart import schemas
from reelmart.plans.cleaning import to_exported_lines, flag_reviews
from reelmart.sources import tables
from reelmart.sources.archive import LOG_FEED, PURCHASE_FEED, REVIEW_FEED, Archive
from reelmart.sources.folders import Folder
from reelmart.sources.replay import deliveries
from reelmart.sources.scratch import get_shared_folder
from reelmart.sources.tables import BATCH_COLUMN
from reelmart.streaming import events, matching, sessions, staging, totals
from reelmart.streaming.alerts import ALERTS_TABLE, MissingLogAlerts
from reelmart.streaming.queries import stream_purchase_load
from reelmart.streaming.runtime import StreamingArchive, StreamRunner
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    data_folder,
    log_xml,
    plan_of,
    make_purchase,
    rows_scanned,
    settings,
    task_counts,
    spy_on_key_lookups,
    write_archive,
    write_large_archive,
    write_csv,
)


@pytest.fixture
def streams(store) -> StreamRunner:
    return StreamRunner(store)


@pytest.fixture
def inbox(spark, tmp_path) -> StreamingArchive:
    return StreamingArchive(spark, str(tmp_path))


def remove_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_incoming_csv_files_are_loaded_exactly_once_across_restarts(
    tmp_path, streams, inbox
):
    (tmp_path / PURCHASE_FEED).mkdir()
    for file_id in (7, 8):
        # Synthetic data; the second record intentionally has too few fields.
        records = [make_purchase(file_id), ("1", "A")]
        write_csv(
            tmp_path / PURCHASE_FEED / f"{file_id}.csv", schemas.RAW_PURCHASES, records
        )
        staging.load_purchase_stream(
            streams, inbox.csv_files(PURCHASE_FEED)
        ).awaitTermination()
        remove_last_commit(streams.checkpoint(staging.PURCHASES_TABLE))
    loaded_df = streams.store.read(staging.PURCHASES_TABLE).drop(BATCH_COLUMN)
    assert_rows(loaded_df, [(7, *make_purchase("7")), (8, *make_purchase("8"))])
    quarantine_df = streams.store.read(staging.PURCHASE_QUARANTINE_TABLE).drop(
        BATCH_COLUMN
    )
    assert_rows(
        quarantine_df, [(file_id, 2, "1,A", "wrong_field_count") for file_id in (7, 8)]
    )


def test_small_files_do_not_create_one_task_per_file(spark, tmp_path):
    # Synthetic data.
    text = "header\n100,A,lamp,1,2021-01-01 00:00:00,2.5,7,Albrenia\n"
    folder = write_archive(
        tmp_path, raw_files=[(n, PURCHASE_FEED, text) for n in range(120)]
    )
    with task_counts(spark) as tasks:
        loaded_df = stream_purchase_load(spark, folder)
    assert_rows(
        loaded_df.select("file_id", "customer_id"), [(n, "7") for n in range(120)]
    )
    assert max(tasks) <= 2 * spark.sparkContext.defaultParallelism


def test_future_dated_purchase_does_not_mark_others_late(tmp_path, streams, inbox):
    for purchases in (
        [(*make_purchase(date=at(5000)), at(0)), (*make_purchase(date=None), at(0))],
        [
            (*make_purchase(date=at(1)), at(8)),
            (*make_purchase(date=at(1)), at(8, microseconds=1)),
        ],
    ):
        write_archive(tmp_path, user_purchase=purchases)
        totals.total_revenue(streams, inbox.purchases).awaitTermination()
    window_starts = [
        at(day - offset).date() for day in (1, 5000) for offset in range(7)
    ]
    assert_rows(
        streams.store.read(totals.REVENUE_TABLE),
        [(s, "Albrenia", 1, 2.5) for s in window_starts],
    )
    assert streams.store.read(totals.LATE_LINES_TABLE).count() == 2


def test_out_of_order_files_lose_no_rows_with_one_file_per_trigger(
    spark, tmp_path, streams
):
    sample = Archive(spark, data_folder("sf0.01"))
    inbox = StreamingArchive(spark, str(tmp_path), max_files=1)
    for feed in (REVIEW_FEED, LOG_FEED):
        sample.read(feed).repartition(3).write.parquet(inbox.path(feed))
    monitor = MissingLogAlerts(streams)
    jobs = {
        sessions.SESSIONS_TABLE: partial(
            sessions.track_sessions, streams, inbox.reviews
        ),
        matching.MATCHES_TABLE: partial(
            matching.match_streams, streams, inbox.reviews, inbox.logs
        ),
        ALERTS_TABLE: partial(monitor.start, inbox.reviews, inbox.logs),
    }
    for name, start_query in jobs.items():
        start_query().awaitTermination()
        remove_last_commit(streams.checkpoint(name))
        start_query().awaitTermination()
    monitor.close()

    assert_matches_sql(
        sessions.read_all_sessions(streams), "stream_review_sessions", sample.folder
    )
    matches_df = streams.store.read(matching.MATCHES_TABLE).drop(BATCH_COLUMN)
    assert_matches_sql(matches_df, "stream_review_log_join", sample.folder)
    active_alerts_df = monitor.alerts.read().exceptAll(monitor.withdrawn.read())
    assert_matches_sql(active_alerts_df, "stream_reviews_without_log", sample.folder)


def test_join_window_bounds_are_inclusive(tmp_path, streams, inbox):
    logs = [
        ("r", log_xml(), at(7)),
        ("r", log_xml(), at(7, microseconds=1)),
        ("r", None, at(-7)),
    ]
    for batch in ({REVIEW_FEED: [("1", "r", "good", at())]}, {LOG_FEED: logs}):
        write_archive(tmp_path, **batch)
        matching.match_streams(streams, inbox.reviews, inbox.logs).awaitTermination()
    matches_df = streams.store.read(matching.MATCHES_TABLE)
    assert_rows(matches_df.select("log_landed_at"), [(at(7),), (at(-7),)])


def test_batches_outside_time_range_are_pruned(spark, store):
    event_log = events.EventLog(
        store, "seen", "logs", schemas.struct(id=schemas.BIGINT)
    )
    for start in (0, 100, 200):
        batch_df = spark.range(start, start + 100).selectExpr(
            "id", "id AS micros", "'logs' AS feed"
        )
        event_log.add(batch_df, f"from-{start}", events.get_spans_by_feed(batch_df))
    recent_df = event_log.read(events.Span(250, 999))
    assert recent_df.count() == 50 and rows_scanned(recent_df) <= 100


def test_hot_key_in_later_batch_triggers_skew_join(
    spark, tmp_path, streams, inbox, monkeypatch
):
    plans = []
    original_join_within = events.join_within

    def spy_join_within(*args):
        (joined_df := original_join_within(*args)).collect()
        plans.append(plan_of(joined_df))
        return joined_df

    monkeypatch.setattr(events, "join_within", spy_join_within)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    with settings(spark, skew_join_conf):
        write_archive(tmp_path, log_reviews=[("hot", log_xml(), at())])
        matching.match_streams(streams, inbox.reviews, inbox.logs).awaitTermination()
        for _ in range(4):
            write_archive(
                tmp_path,
                movie_reviews=[(str(n), "hot", "", at()) for n in range(1_000)],
            )
        matching.match_streams(streams, inbox.reviews, inbox.logs).awaitTermination()
    assert streams.store.read(matching.MATCHES_TABLE).count() == 4_000
    assert any("skew=true" in plan for plan in plans)


def test_small_batches_scan_few_rows_and_clean_up_scratch_files(
    spark, tmp_path, streams, monkeypatch
):
    history = Archive(spark, write_large_archive(tmp_path, 30_000))
    static_dfs = flag_reviews(history.reviews), to_exported_lines(history.purchases)
    start_query = partial(
        totals.total_facts,
        streams,
        StreamingArchive(spark, str(tmp_path), max_files=1).logs,
        *static_dfs,
    )
    start_query().awaitTermination()
    scans = spy_on_key_lookups(monkeypatch, totals, tables)
    scratch = Folder(spark, get_shared_folder(spark))
    names_before = scratch.names()
    for _ in range(3):
        write_large_archive(tmp_path, 2)
    start_query().awaitTermination()
    assert len(scans) == 6 and max(map(rows_scanned, scans)) < 4_500
    assert scratch.names() == names_before
    assert (
        streams.store.read(totals.FACTS_TABLE).filter("review_count = 4").count() == 2
    )


def test_alert_is_raised_only_after_timeout(tmp_path, streams, inbox):
    def ingest_and_get_alert_ids(reviews, logs) -> list[str]:
        write_archive(tmp_path, movie_reviews=reviews, log_reviews=logs)
        MissingLogAlerts(streams).start(inbox.reviews, inbox.logs).awaitTermination()
        return [
            row.id_review for row in MissingLogAlerts(streams).alerts.read().collect()
        ]

    pending_reviews = [
        ("1", "in time", "", at()),
        ("1", "too late", "", at()),
        ("1", "last", "", at(30)),
    ]
    assert ingest_and_get_alert_ids(pending_reviews, [("other", None, at(7))]) == []
    logs = [("in time", None, at(7)), ("too late", None, at(7, microseconds=1))]
    assert ingest_and_get_alert_ids([], logs) == ["too late"]
    monitor = MissingLogAlerts(streams)
    monitor.close()
    monitor.close()
    assert_rows(monitor.alerts.read(), [("too late", "1", at()), ("last", "1", at(30))])


def test_open_session_is_restored_after_restart(tmp_path, streams, inbox):
    for timestamps in (
        [at(), at(hours=1)],
        [at(hours=3), at(hours=5, microseconds=1), at(9)],
    ):
        write_archive(
            tmp_path, movie_reviews=[("1", "r", "good", ts) for ts in timestamps]
        )
        sessions.track_sessions(streams, inbox.reviews).awaitTermination()
    isolated_ts = at(hours=5, microseconds=1)
    closed_sessions = [
        ("1", at(), at(hours=3), 3, 3),
        ("1", isolated_ts, isolated_ts, 1, 1),
    ]
    assert_rows(
        sessions.read_all_sessions(streams),
        [*closed_sessions, ("1", at(9), at(9), 1, 1)],
    )


def test_running_stream_processes_one_file_per_trigger(spark, store, tmp_path):
    inbox = StreamingArchive(spark, str(tmp_path), max_files=1)
    for _ in range(3):
        write_archive(tmp_path, user_purchase=[(*make_purchase(), at())])
    query = totals.total_customer_spend(
        StreamRunner(store, "100 milliseconds"), inbox.purchases
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert [progress.numInputRows for progress in query.recentProgress][:3] == [1, 1, 1]
    assert_rows(store.read(totals.CUSTOMER_SPEND_TABLE), [("1", 3, 7.5, at())])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
