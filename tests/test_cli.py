"""End-to-end CLI tests, from argument parsing to stored tables."""

import shlex

import pytest

from reelmart import schemas
from reelmart.cli import deliveries, streams
from reelmart.cli.main import build_parser
from reelmart.registry import get_all_queries
from reelmart.sources.folders import unique_name
from tests.support import (
    assert_matches_sql,
    assert_rows,
    log_xml,
    make_purchase,
    write_csv,
)

MERGED_TABLES = {
    "files": "file_ledger",
    "purchases": "purchases_merged",
    "reviews": "reviews_current",
    "logs": "logs_by_month",
    "dimensions": "stable_dim_os",
    "facts": "facts_current",
}
STREAMING_TABLES = {
    "reviews": "streamed_reviews",
    "logs": "streamed_logs",
    "daily-counts": "daily_log_counts",
    "customer-spend": "customer_spend",
    "revenue": "revenue_windows",
    "facts": "streamed_facts",
    "matches": "review_log_matches",
    "missing-logs": "reviews_without_log",
    "sessions": "review_sessions",
}


@pytest.fixture
def run(spark):
    def run_command(command: str) -> None:
        args = build_parser().parse_args(shlex.split(command))
        args.run(spark, args)

    return run_command


@pytest.fixture
def raw(tmp_path):
    write_csv(tmp_path / "reviews.csv", schemas.RAW_REVIEWS, [("1", "r1", "Superb")])
    write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, [("r1", log_xml())])
    write_csv(tmp_path / "lines.csv", schemas.RAW_PURCHASES, [make_purchase()])
    return tmp_path


def test_input_and_output_are_required(run, capsys):
    with pytest.raises(SystemExit):
        run("stage-logs")
    stderr = capsys.readouterr().err
    assert "required: --input-file/--input_file, --output-path/--output_path" in stderr


def test_help_lists_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    stdout = capsys.readouterr().out
    assert all(f"  {name}\n" in stdout for name in get_all_queries())


def test_individual_job_commands(run, store, raw):
    def build_output_args(table: str) -> str:
        return f"--output-path {raw}/{table} --table {store.name(table)}"

    run(
        f"stage-reviews --input-file {raw}/reviews.csv --keyword superb {build_output_args('reviews')}"
    )
    run(
        f"stage-logs --input-file {raw}/logs.csv --strict --single-line {build_output_args('logs')}"
    )
    typed_table_args = f"--typed-table {store.name('typed')} --folder {raw}/typed"
    run(f"load-purchases --input-file {raw}/lines.csv {typed_table_args}")
    run(f"export-purchases {typed_table_args} {build_output_args('export')}")
    assert_rows(store.read("reviews"), [("1", "r1", 1)])
    assert store.read("logs").first().device == "Mobile"
    assert_rows(store.read("export"), [("1", 1, 2.5)])


def test_raw_storage_null_marker_and_compaction_commands(
    spark, run, store, raw, capsys
):
    for feed, record in {
        "reviews": ("1", "r1", "Superb"),
        "logs": ("r1", log_xml()),
    }.items():
        run(f"store-{feed} --input_file {raw}/{feed}.csv --output_path {raw}/{feed}")
        assert_rows(spark.read.parquet(f"{raw}/{feed}"), [record])
    write_csv(
        raw / "lines.csv", schemas.RAW_PURCHASES, [make_purchase(), make_purchase("NA")]
    )
    typed_table_args = f"--typed-table {store.name('typed')} --folder {raw}/typed"
    for _ in range(2):
        run(
            f"load-purchases --input-file {raw}/lines.csv --null-markers {typed_table_args}"
        )
    run(f"compact-purchases {typed_table_args}")
    assert_rows(store.read("typed"), [(*make_purchase("1"), 3)] * 2)
    run(f"count-markers --input-file {raw}/lines.csv")
    assert "customer_id 'NA': 1 dropped, 0 loaded" in capsys.readouterr().out


def test_build_check_and_refresh_from_one_configuration(spark, run, raw, capsys):
    database = f"shop_{unique_name()}"
    (raw / "shop.toml").write_text(f"""
        reviews_file = "{raw}/reviews.csv"
        logs_file = "{raw}/logs.csv"
        purchases_file = "{raw}/lines.csv"
        root = "{raw}/warehouse"
        database = "{database}"
        names.facts = "facts"
        policy.retries = 0
        purchases_csv.null_markers = ["?"]
        """)
    run(f"build --config {raw}/shop.toml")
    write_csv(
        raw / "lines.csv",
        schemas.RAW_PURCHASES,
        [make_purchase()] * 2 + [make_purchase("?")],
    )
    run(f"refresh --config {raw}/shop.toml")
    run(f"check --config {raw}/shop.toml")
    assert_rows(spark.table(f"{database}.facts"), [(1, 1, 1, 1, 5.0, 0, 2)])
    stdout = capsys.readouterr().out
    assert "changed" in stdout and "measures_match: 0 violations" in stdout

    spark.sql("SELECT '1' AS customer_id").write.parquet(f"{raw}/leavers")
    run(f"erase --config {raw}/shop.toml --customers {raw}/leavers")
    assert spark.table(f"{database}.facts").isEmpty()


def test_each_file_in_drop_folder_is_loaded_once(run, store, tmp_path):
    (tmp_path / "user_purchase").mkdir()
    for name in ("monday", "tuesday"):
        write_csv(
            tmp_path / f"user_purchase/{name}.csv",
            schemas.RAW_PURCHASES,
            [make_purchase()],
        )
        run(
            f"load-files --drop-folder {tmp_path} --root {store.root} --database {store.database}"
        )
    assert_rows(
        store.read("user_purchase").drop("file_id", "batch"), [make_purchase("1")] * 2
    )


@pytest.mark.parametrize("job", deliveries.JOBS)
def test_merge(run, store, archives, job):
    store_args = f"--root {store.root} --database {store.database}"
    run(f"merge {job} --delivery {archives['odd']} --number 1 {store_args}")
    assert not store.read(MERGED_TABLES[job]).isEmpty()


def test_stream_purchase_files(run, store, tmp_path):
    (tmp_path / "user_purchase").mkdir()
    write_csv(
        tmp_path / "user_purchase/monday.csv", schemas.RAW_PURCHASES, [make_purchase()]
    )
    run(
        f"stream purchase-files --inbox {tmp_path} --root {store.root} --database {store.database}"
    )
    assert_rows(
        store.read("streamed_purchases").drop("file_id", "batch"), [make_purchase("1")]
    )


@pytest.mark.parametrize(
    "job", [job for job in streams.JOBS if job != "purchase-files"]
)
def test_stream(run, store, archives, job):
    run(
        f"stream {job} --inbox {archives['odd']} --root {store.root} --database {store.database}"
    )
    assert not store.read(STREAMING_TABLES[job]).isEmpty()


def test_query(spark, run, archives, tmp_path):
    run(
        f"query cohort_retention --archive {archives['odd']} --output-path {tmp_path}/result"
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(result_df, "cohort_retention", archives["odd"])
