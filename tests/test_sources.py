"""Tests for CSV feeds, atomic table writes, the catalog, scratch storage and the JDBC database."""

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelmart import schemas
from reelmart.session import run_concurrently
from reelmart.sources import catalog, replay
from reelmart.sources.csv_feeds import CsvSettings, read_feed
from reelmart.sources.database import Database
from reelmart.sources.folders import Folder, remove_if_owned, unique_name
from reelmart.sources.journal import MARKERS_PER_PAGE, Journal
from reelmart.sources.scratch import materialize, get_shared_folder
from reelmart.sources.store import Store
from reelmart.sources.tables import KeyedTable
from tests.support import (
    assert_rows,
    at,
    make_df,
    plan_of,
    make_purchase,
    collect_rows,
    write_csv,
)

COUNTS_SCHEMA = schemas.struct(key=schemas.STRING, n=schemas.BIGINT)


def create_df_with_failing_task(spark):
    """Return a `COUNTS_SCHEMA` DataFrame whose last task fails after the others have written."""
    df = spark.range(80, numPartitions=8)
    return df.selectExpr(
        "STRING(id) AS key", "IF(id < 79, id, raise_error('lost task')) AS n"
    )


def test_csv_round_trip_preserves_text(spark):
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        "#",
        "é\N{POPCORN}",
        "null",
        "\x00",
    ]
    texts = [None, "long " * 20_000, *map("".join, product(fragments, repeat=2))]
    rows = [(None, None, None), *[(text, "1", text) for text in texts]]
    path = replay.as_csv(make_df(spark, schemas.RAW_REVIEWS, rows), schemas.RAW_REVIEWS)
    assert_rows(read_feed(spark, path, schemas.RAW_REVIEWS), rows)


def test_csv_round_trip_preserves_typed_values(spark):
    rows = [
        make_purchase(
            float("nan"), -(2**31), float("inf"), datetime(2021, 3, 14, 2, 30, 0, 1)
        ),
        make_purchase(4e10, None, 3.41666666667, datetime(1500, 1, 1)),
        make_purchase(None, 0, None, None),
    ]
    path = replay.as_csv(
        make_df(spark, schemas.RAW_PURCHASES, rows), schemas.RAW_PURCHASES
    )
    assert_rows(read_feed(spark, path, schemas.RAW_PURCHASES), rows)


@pytest.mark.parametrize("multiline", [True, False])
def test_columns_are_read_by_position_with_custom_timestamp_format(
    spark, tmp_path, multiline
):
    path = tmp_path / "lines.csv"
    path.write_bytes(
        b"a,b,c,d,e,f,g,h\r\n100,A,poster,1,1/2/2021 8:05,2.5,1.0,Albrenia\r\n"
    )
    options = CsvSettings((), "M/d/yyyy H:mm", multiline, whole_file_bytes=0)
    purchases_df = read_feed(spark, str(path), schemas.RAW_PURCHASES, options)
    assert_rows(purchases_df, [make_purchase(date=datetime(2021, 1, 2, 8, 5))])


def test_parse_error_reports_column_and_value(spark, tmp_path):
    path = write_csv(
        tmp_path / "lines.csv", schemas.RAW_PURCHASES, [make_purchase(quantity="many")]
    )
    with pytest.raises(Exception, match="unreadable quantity: many"):
        read_feed(spark, path, schemas.RAW_PURCHASES).collect()


def test_failed_append_adds_no_rows_and_allows_label_reuse(spark, store):
    table = store.batch_table("counts", COUNTS_SCHEMA)
    table.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "first")
    with pytest.raises(Exception, match="lost task"):
        table.append(create_df_with_failing_task(spark), "second")
    assert_rows(store.read("counts"), [("a", 1, 1)])
    assert table.append(make_df(spark, COUNTS_SCHEMA, [("b", 2)]), "second")
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_table_is_recovered_when_missing_from_catalog(spark, store):
    store.batch_table("counts", COUNTS_SCHEMA).append(
        make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "a/b+c %"
    )
    reopened = Store(spark, f"other_{unique_name()}", store.root).batch_table(
        "counts", COUNTS_SCHEMA
    )
    assert not reopened.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "a/b+c %")
    assert_rows(reopened.read(), [("a", 1)])


def test_replace_retains_superseded_files(spark, store):
    table = store.batch_table("counts", COUNTS_SCHEMA)
    table.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    table.replace(make_df(spark, COUNTS_SCHEMA, [("b", 2)]))
    assert_rows(store.read("counts"), [("b", 2, 2)])
    [old_folder] = table.superseded_folders()
    assert list(Path(old_folder).glob("*.parquet"))


def test_keyed_table_merges_null_keys_and_compacts(spark, store):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = KeyedTable(
        spark, store.name("sums"), store.folder("sums"), COUNTS_SCHEMA, ["key"], 2
    )
    for label in "abbc":
        table.merge(
            make_df(spark, COUNTS_SCHEMA, [(None, 1), (label, 1)]), label, sum_by_key
        )
    assert table.versions.live_batches() == 1
    assert not table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", 9)]), "a")
    table.upsert(make_df(spark, COUNTS_SCHEMA, [("c", 5)]), "d")
    for df in (table.read(), store.read("sums")):
        assert_rows(df, [(None, 3), ("a", 1), ("b", 1), ("c", 5)])


def test_keyed_table_snapshots_remain_readable_after_compaction(spark, store):
    table = KeyedTable(
        spark, store.name("sums"), store.folder("sums"), COUNTS_SCHEMA, ["key"], 2
    )
    snapshots = [table.read()]
    for n in range(3):
        table.upsert(make_df(spark, COUNTS_SCHEMA, [("a", n)]), str(n))
        snapshots.append(table.read())
    assert [collect_rows(df) for df in snapshots] == [
        [],
        [("a", 0)],
        [("a", 1)],
        [("a", 2)],
    ]


def test_failed_publish_preserves_existing_table(spark, store):
    store.publish(make_df(spark, COUNTS_SCHEMA, [("old", 1)]), "counts")
    with pytest.raises(Exception, match="lost task"):
        store.publish(create_df_with_failing_task(spark), "counts")
    assert_rows(store.read("counts"), [("old", 1)])
    assert_rows(
        store.publish(make_df(spark, COUNTS_SCHEMA, [("new", 2)]), "counts"),
        [("new", 2)],
    )


def test_store_supports_paths_with_spaces_and_quotes(spark, tmp_path):
    store = Store(spark, f"odd_{unique_name()}", str(tmp_path / "the shop's data"))
    store.batch_table("appended", COUNTS_SCHEMA).append(
        make_df(spark, COUNTS_SCHEMA, [("a", 1)])
    )
    for _ in range(2):
        assert_rows(store.publish(store.read("appended"), "published"), [("a", 1, 1)])


def test_managed_table_is_never_replaced(spark, store):
    make_df(spark, COUNTS_SCHEMA, [("a", 1)]).write.saveAsTable(store.name("managed"))
    with pytest.raises(ValueError, match="left alone"):
        catalog.register_external(
            spark, store.name("managed"), store.folder("other"), COUNTS_SCHEMA
        )
    assert store.read("managed").count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_finishes_other_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


@pytest.fixture
def database(spark) -> Database:
    """Return an in-memory Derby database embedded in the Spark JVM, with no server or port."""
    return Database(
        spark, f"jdbc:derby:memory:{unique_name()};create=true", connections=3
    )


def test_partitioned_database_read_returns_each_row_once(spark, database):
    rows = [(None, -1), (at(), 0), *[(at(day), day) for day in range(10)]]
    database.append(make_df(spark, "sold TIMESTAMP_NTZ, n INT", rows), "sales")
    sales_df = database.read("sales", "sold")
    assert_rows(sales_df, rows)
    assert sales_df.select(spark_partition_id()).distinct().count() == 3
    assert "ReadSchema: struct<n:int>" in plan_of(sales_df.select("n"))


def test_database_append_does_not_duplicate_rows_on_task_retry(
    spark, database, monkeypatch
):
    original_write = Database._write
    monkeypatch.setattr(
        Database, "_write", lambda *args: [original_write(*args) for _ in "12"]
    )
    rows = [("a", 1), ("a", 1), (None, 2)]
    database.append(make_df(spark, COUNTS_SCHEMA, rows), "counts")
    assert_rows(spark.read.jdbc(database.url, "counts"), rows)


def test_failed_database_append_adds_no_rows(spark, database):
    database.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "counts")
    database._execute('ALTER TABLE counts ADD CHECK ("n" < 79)')
    with pytest.raises(Exception, match="check constraint"):
        database.append(spark.range(80).selectExpr("'b' AS key", "id AS n"), "counts")
    assert_rows(spark.read.jdbc(database.url, "counts"), [("a", 1)])


def test_large_journal_lists_one_page_per_write(spark, tmp_path, monkeypatch):
    listing_sizes, original_count = [], Folder.count
    monkeypatch.setattr(
        Folder,
        "count",
        lambda folder: listing_sizes.append(original_count(folder))
        or listing_sizes[-1],
    )
    journal = Journal(spark, str(tmp_path))
    for i in range(200):
        journal.record(str(i), journal.fresh_folder())
    assert len(listing_sizes) == 200 and max(listing_sizes) < MARKERS_PER_PAGE
    assert Journal(spark, str(tmp_path)).entries() == journal.entries()


def test_remove_if_owned_skips_folders_not_created_by_this_run(spark, tmp_path):
    assert not remove_if_owned(spark, str(tmp_path)) and tmp_path.exists()
