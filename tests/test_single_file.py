"""Tests for writing a feed to a single CSV file in parallel. All records are synthetic."""

import csv

import pytest

from reelmart.sources.single_file import write_single_file
from tests.support import make_df, task_counts

SAMPLE_STRINGS = ["plain", "a,b", 'say "é"', "two\nlines", "cr\r\nlf", " \\ ", "", None]


def read_csv_records(path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_each_task_writes_its_own_partition(spark, tmp_path, line_end):
    df = (
        spark.range(0, 600, 1, 6)
        .filter("id DIV 100 != 2")
        .selectExpr("STRING(id)", "'é\n' AS b")
    )
    with task_counts(spark) as tasks:
        write_single_file(df, str(tmp_path), line_end)
    lines = [
        "id,b",
        *(f'{row_id},"é\n"' for row_id in range(600) if row_id // 100 != 2),
        "",
    ]
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [
        line_end.join(lines).encode()
    ]
    assert set(tasks) == {6}


def test_fields_are_quoted_when_needed(spark, tmp_path):
    df = make_df(spark, "a STRING, b STRING", [(text, text) for text in SAMPLE_STRINGS])
    records = read_csv_records(write_single_file(df, f"{tmp_path}/a folder"))
    assert records == [["a", "b"], *([text or ""] * 2 for text in SAMPLE_STRINGS)]


def test_non_empty_output_folder_is_rejected(spark, tmp_path):
    (tmp_path / "earlier.csv").write_text("a\n")
    with pytest.raises(FileExistsError):
        write_single_file(make_df(spark, "a STRING", []), str(tmp_path))


def test_writes_single_file_to_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.feeds.link./out"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    df = spark.range(0, 600, 1, 6).selectExpr("STRING(id)", "'a,\nb' AS text")
    with task_counts(spark) as tasks:
        write_single_file(df, "viewfs://feeds/out/raw", "\r\n")
    (file,) = tmp_path.glob("raw/[!.]*")
    assert read_csv_records(file) == [
        ["id", "text"],
        *([str(n), "a,\nb"] for n in range(600)),
    ]
    assert set(tasks) == {6}
