"""A CSV file is read in parallel without losing or altering records. All files are synthetic."""

import gzip
from collections import Counter
from random import Random

import pytest

from reelmart import schemas
from reelmart.plans.purchases import count_markers, load_purchases
from reelmart.sources import csv_blocks, replay
from reelmart.sources.csv_feeds import COMMON_NULL_MARKERS, CsvSettings, read_feed
from tests.support import (
    assert_rows,
    at,
    plan_of,
    make_purchase,
    settings,
    task_counts,
    write_csv,
)

SPLIT_READ_SETTINGS = CsvSettings(whole_file_bytes=0)
PARAMETRIZE_READ_MODES = pytest.mark.parametrize(
    "way", [CsvSettings(), SPLIT_READ_SETTINGS], ids=["whole", "split"]
)
NULL_MARKER_SETTINGS = CsvSettings(null_markers=COMMON_NULL_MARKERS)
HEADER = "cid,id_review,review_str"


@pytest.fixture(autouse=True)
def tiny_splits(spark, monkeypatch):
    monkeypatch.setattr(csv_blocks, "CHUNK_BYTES", 300)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield


def read(spark, tmp_path, text: str, csv_settings: CsvSettings):
    (tmp_path / "reviews.csv").write_bytes(text.encode())
    return read_feed(
        spark, str(tmp_path / "reviews.csv"), schemas.RAW_REVIEWS, csv_settings
    )


def written(field: str | None) -> str:
    if field is None or field and not set(field) & set(',"\r\n'):
        return field or ""
    return '"' + field.replace('"', '""') + '"'


@PARAMETRIZE_READ_MODES
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_across_split_boundaries(
    spark, tmp_path, line_end, way
):
    fragments = [
        "\n",
        "\r\n",
        "\r",
        '"',
        ",",
        " ",
        "\\",
        "é",
        "NA",
        f"\n{HEADER}\n",
        '\n1,2,"3"\n',
    ]
    rng = Random(0)
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3))
        for _ in range(400)
    ]
    rows[200:200] = [
        (None, None, None),
        ("1", "long", "a,b,c\n" * 1_500),
        ("2", "wide", "x" * 7_000),
    ]
    text = line_end.join(
        ["\N{BYTE ORDER MARK}" + HEADER, *(",".join(map(written, row)) for row in rows)]
    )
    assert_rows(read(spark, tmp_path, text, way), rows)


def test_large_file_is_split_across_tasks_by_default(spark, tmp_path, monkeypatch):
    monkeypatch.undo()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        path = write_csv(
            tmp_path / "lines.csv", schemas.RAW_PURCHASES, [make_purchase()] * 200_000
        )
        purchases_df = read_feed(spark, path, schemas.RAW_PURCHASES)
        rows_per_task = (
            purchases_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        len(rows_per_task) >= 9 and sum(count for _, count in rows_per_task) == 200_000
    )


def test_records_longer_than_a_chunk_are_reassembled_in_parallel(spark, tmp_path):
    rows = [(str(n), "r", f'line "{n}",\r\n' * (40 + n)) for n in range(120)]
    write_csv(tmp_path / "even.csv", schemas.RAW_REVIEWS, rows[::2])
    write_csv(tmp_path / "odd.csv", schemas.RAW_REVIEWS, rows[1::2])
    no_coalesce_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        reviews_df = read_feed(
            spark, str(tmp_path), schemas.RAW_REVIEWS, SPLIT_READ_SETTINGS
        )
        actual = reviews_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_rows([row[:-1] for row in actual], rows)
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 4


def test_single_line_records_are_serialized_to_python_once(spark, tmp_path):
    rows = [(str(n), "r", 'with, "quotes"') for n in range(300)]
    text = "\n".join([HEADER, *(",".join(map(written, row)) for row in rows)])
    reviews_df = read(spark, tmp_path, text, SPLIT_READ_SETTINGS)
    assert_rows(reviews_df, rows)
    plan_above_union, branches = plan_of(reviews_df).split("Union", 1)
    assert "MapInArrow" not in plan_above_union and branches.count(
        "MapInArrow"
    ) == branches.count("FileScan")


@PARAMETRIZE_READ_MODES
@pytest.mark.parametrize("later", ["plain", '"with, a comma"'])
def test_unterminated_quote_fails_the_job(spark, tmp_path, later, way):
    text = "\n".join([HEADER, '1,1,"left open on purpose', *[f"2,2,{later}"] * 999])
    with pytest.raises(Exception, match="a quote never closes"):
        read(spark, tmp_path, text, way).collect()


@PARAMETRIZE_READ_MODES
def test_rows_with_unescaped_quotes_or_wrong_field_count_are_kept(spark, tmp_path, way):
    text = f'{HEADER}\n1,a,a 5" disc\n\n2,b,"Jaws" was good\n3\n4,d,e,extra\n5,f,"two\nlines"\n'
    expected = [
        ("1", "a", 'a 5" disc'),
        ("2", "b", '"Jaws" was good'),
        ("3", None, None),
    ]
    assert_rows(
        read(spark, tmp_path, text, way),
        [*expected, ("4", "d", "e"), ("5", "f", "two\nlines")],
    )


@PARAMETRIZE_READ_MODES
def test_reads_folder_with_empty_compressed_and_header_only_files(spark, tmp_path, way):
    (tmp_path / "empty.csv").touch()
    (tmp_path / "header.csv").write_text(HEADER)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f'{HEADER}\n1,a,"b\nc"\n'.encode())
    )
    assert_rows(
        read_feed(spark, str(tmp_path), schemas.RAW_REVIEWS, way), [("1", "a", "b\nc")]
    )


def test_purchase_with_missing_field_fails_the_load(spark, store, tmp_path):
    path = write_csv(
        tmp_path / "lines.csv",
        schemas.RAW_PURCHASES,
        [make_purchase(), make_purchase()[:-1]],
    )
    with pytest.raises(Exception, match="7 fields instead of 8"):
        load_purchases(spark, path, store.name("typed"))
    assert store.read("typed").isEmpty()


def test_null_markers_are_stored_as_null_and_counted(spark, store, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_bytes(
        b'header\r\n1,"NA","two\r\nlines",N/A,2021-01-01 00:00:00,,7.0, NA\r\n'
        b"2,NA,None,1,null,1.5,#N/A N/A,na\r\n"
    )
    loaded_df = load_purchases(
        spark, str(path), store.name("typed"), settings=NULL_MARKER_SETTINGS
    )
    assert_rows(loaded_df, [("1", None, "two\r\nlines", None, at(), None, "7", " NA")])
    assert_rows(
        count_markers(spark, str(path), NULL_MARKER_SETTINGS),
        [
            ("stock_code", "NA", 1, 1),
            ("quantity", "N/A", 0, 1),
            ("unit_price", "", 0, 1),
            ("invoice_date", "null", 1, 0),
            ("customer_id", "#N/A N/A", 1, 0),
        ],
    )
    with pytest.raises(Exception, match="unreadable"):
        load_purchases(spark, str(path), store.name("typed"))


def test_unparsable_value_fails_the_load_even_with_null_customer_id(
    spark, store, tmp_path
):
    path = write_csv(
        tmp_path / "lines.csv",
        schemas.RAW_PURCHASES,
        [make_purchase("NA", quantity="None")],
    )
    with pytest.raises(Exception, match="unreadable quantity: None"):
        load_purchases(spark, path, store.name("typed"), settings=NULL_MARKER_SETTINGS)


def test_feed_with_enough_partitions_is_written_without_a_shuffle(spark):
    num_partitions = spark.sparkContext.defaultParallelism - 1
    logs_df = spark.range(0, 90, 1, num_partitions).selectExpr(
        "STRING(id) AS id_review", "'<a/>' AS log"
    )
    with task_counts(spark) as tasks_per_stage:
        folder = replay.as_csv(logs_df, schemas.RAW_LOGS)
    assert tasks_per_stage == [num_partitions]
    assert_rows(read_feed(spark, folder, schemas.RAW_LOGS), logs_df)
