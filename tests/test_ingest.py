"""Tests for file parsing, record quarantine and exactly-once loading."""

import csv
import io
from random import Random

import pytest

from reelmart import schemas
from reelmart.ingest import records
from reelmart.ingest.ledger import FileLoader
from reelmart.sources.archive import LOG_FEED, PURCHASE_FEED, REVIEW_FEED
from tests.support import assert_rows, at, make_df

# Synthetic test data with one invalid record per quarantine reason.
PURCHASE_CSV = (
    "header\n"
    "1,A,poster,2,2021-01-01 00:00:00,2.5,12.9,X\n"
    "1,A,poster,2,2021-01-01 00:00:00,2.5,,X\n"
    "1,A,poster,two,2021-01-01 00:00:00,2.5,12,X\n"
    "1,A,poster\n"
)
FILES = [
    (1, PURCHASE_FEED, PURCHASE_CSV),
    (2, LOG_FEED, "a,b\nr1,<x/>"),
    (3, "other", "a\n1"),
]
EXPECTED_LEDGER = [
    (1, PURCHASE_FEED, 4, 1, 1, 1, 1),
    (2, LOG_FEED, 1, 0, 0, 0, 1),
    (3, "other", None, None, None, None, None),
]


def test_random_csv_records_round_trip(spark, store):
    rng, files, expected = Random(5), [], []
    fragments = ["a", " ", '"', ",", "\\", "\n", "\r\n", "\n\n", "#", "é"]
    for file_id in range(60):
        rows = [
            [
                "".join(rng.choices(fragments, k=rng.randrange(4)))
                for _ in range(field_count)
            ]
            for field_count in rng.choices([2, 3, 3, 3, 4], k=30)
        ]
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows([["x", "y", "z"], [], *rows])
        files.append((file_id, REVIEW_FEED, buffer.getvalue()))
        expected += [
            (file_id, *[f or None for f in row]) for row in rows if len(row) == 3
        ]
    parsed_df = records.parse_files(
        make_df(spark, schemas.DELIVERED_FILES, files), REVIEW_FEED, store
    )
    assert_rows(parsed_df, expected)
    assert store.read(f"{REVIEW_FEED}_quarantine").count() == 60 * 30 - len(expected)


def test_unclosed_quote_is_isolated_to_its_file_and_long_field_is_not_truncated(
    spark, store
):
    long_field = '""\n' * 50_000
    files = [
        (1, LOG_FEED, 'a,b\n1,"open\n2,x\n'),
        (2, LOG_FEED, f'a,b\n3,"{long_field}"'),
    ]
    parsed_df = records.parse_files(
        make_df(spark, schemas.DELIVERED_FILES, files), LOG_FEED, store
    )
    assert_rows(parsed_df.filter("file_id = 2"), [(2, "3", '"\n' * 50_000)])


def test_every_record_is_loaded_or_quarantined_once(spark, store):
    FileLoader(store).load(make_df(spark, schemas.DELIVERED_FILES, FILES[:1]))
    loader = FileLoader(store)
    assert_rows(
        loader.load(make_df(spark, schemas.DELIVERED_FILES, FILES)), EXPECTED_LEDGER
    )
    expected_row = (1, "1", "A", "poster", 2, at(), 2.5, "12", "X")
    assert_rows(loader.tables[PURCHASE_FEED].read(), [expected_row])
    expected_reasons = [
        (1, 2, "no_customer"),
        (1, 3, "unreadable_values"),
        (1, 4, "wrong_field_count"),
    ]
    assert_rows(loader.quarantine.read().drop("record"), expected_reasons)


def test_load_recovers_from_failure_before_ledger_write(spark, store, monkeypatch):
    files_df = make_df(spark, schemas.DELIVERED_FILES, FILES)
    failing_loader = FileLoader(store)
    monkeypatch.setattr(failing_loader.ledger, "append", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_loader.load(files_df.filter("file_id = 1"))
    loader = FileLoader(store)
    with pytest.raises(ValueError, match="interrupted load"):
        loader.load(files_df.filter("file_id = 2"))
    assert_rows(loader.load(files_df), EXPECTED_LEDGER)
    assert loader.tables[PURCHASE_FEED].read().count() == 1
