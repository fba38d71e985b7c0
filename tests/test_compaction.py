"""Compaction preserves every row, sizes files by month, and skips already compacted months."""

from datetime import date

import pytest

from reelmart import schemas
from reelmart.plans.compaction import compact_by_month, get_monthly_file_stats
from reelmart.plans.purchases import open_typed_table
from reelmart.sources.journal import Journal
from tests.support import assert_rows, at, make_df, make_purchase, collect_rows

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


@pytest.fixture
def table(spark, store):
    typed_table = open_typed_table(spark, store.name("typed"))
    for customer_id in "112":
        rows = [
            make_purchase(customer_id, 2, date=day)
            for day in (at(), at(), at(40), None)
        ]
        typed_table.append(make_df(spark, schemas.TYPED_PURCHASES, rows))
    return typed_table


def test_compaction_partitions_by_month_and_skips_compacted_months(spark, store, table):
    original_rows = collect_rows(table.read())
    compact_by_month(table)
    assert_rows(store.read("typed").drop("batch"), original_rows)
    expected_stats = [
        (JANUARY, 6, 2, 12, 1),
        (FEBRUARY, 3, 2, 6, 1),
        (None, 3, 2, 6, 1),
    ]
    assert_rows(get_monthly_file_stats(table).drop("bytes"), expected_stats)

    compacted_folders = table.folders()
    compact_by_month(table)
    assert table.folders() == compacted_folders

    table.append(make_df(spark, schemas.TYPED_PURCHASES, [make_purchase("3")]))
    compact_by_month(table)
    assert len(set(table.folders()) & set(compacted_folders)) == 2
    assert not set(table.folders()) & set(table.superseded_folders())
    reopened_table = open_typed_table(spark, store.name("reopened"), table.folder)
    assert_rows(reopened_table.read(), [*original_rows, make_purchase("3")])


def test_large_month_is_split_into_files_near_target_size(spark, table):
    purchases_df = (
        table.read()
        .filter("month(invoice_date) = 1")
        .limit(1)
        .selectExpr(
            "* EXCEPT (detail)",
            "explode(transform(sequence(1, 20000), n -> md5(STRING(n)))) AS detail",
        )
    )
    table.append(purchases_df)
    compact_by_month(table, target_bytes=100_000)
    files_df = table.read_folders(table.folders()).select(
        "_metadata.file_path", "_metadata.file_size"
    )
    assert max(size for _, size in files_df.distinct().collect()) <= 200_000
    january = (
        get_monthly_file_stats(table).filter(f"invoice_month = '{JANUARY}'").first()
    )
    assert (
        january.row_count == 20_006
        and 3 < january.files <= 1 + 2 * january.bytes / 100_000
    )


def test_failed_compaction_leaves_table_unchanged(store, table, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    original_rows = collect_rows(store.read("typed"))
    monkeypatch.setattr(Journal, "restate", raise_connection_error)
    with pytest.raises(ConnectionError):
        compact_by_month(table)
    assert_rows(store.read("typed"), original_rows)
