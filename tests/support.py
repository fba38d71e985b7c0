"""Shared test helpers for building small inputs, running DuckDB, and comparing results."""

import csv
import math
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.registry import load_sql
from reelmart.sources.archive import TABLES


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2021-01-01."""
    return datetime(2021, 1, 1) + timedelta(days=days, **timedelta_kwargs)


def log_xml(
    date="04-25-2021", device="Mobile", location="Aldmere", os="Lumen", **extra_fields
) -> str:
    """Build a session log in the standard XML layout, omitting fields that are None."""
    fields = {
        "logDate": date,
        "device": device,
        "location": location,
        "os": os,
        **extra_fields,
    }
    body = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in fields.items() if text is not None
    )
    return f"<reviewlog><log>{body}</log></reviewlog>"


def make_purchase(
    customer_id=1.0,
    quantity=1,
    unit_price=2.5,
    date=at(),
    invoice="100",
    stock_code="A",
) -> tuple:
    """Build a raw purchase line."""
    return (
        invoice,
        stock_code,
        "poster",
        quantity,
        date,
        unit_price,
        customer_id,
        "Albrenia",
    )


def make_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_archive(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each archive table. Omitted tables get a file with no rows."""
    for table, schema in TABLES.items():
        table_path = folder / f"{table}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        part_file = table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(schema, tables.get(table, [])), part_file)
    return str(folder)


def write_csv(path: Path, schema: StructType, rows: Sequence[tuple]) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([schema.names, *rows])
    return str(path)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config values and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def task_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc, counts = spark.sparkContext, []

    def run_marker_stage() -> int:
        job_group = uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(0, 1, 1, 1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        (job_id,) = sc.statusTracker().getJobIdsForGroup(job_group)
        return sc.statusTracker().getJobInfo(job_id).stageIds[0]

    first_stage_id = run_marker_stage() + 1
    yield counts
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, run_marker_stage())
    )
    counts.extend(
        stage.numTasks for stage in stages if stage and stage.numCompletedTasks
    )


def plan_of(result: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once `result` is collected."""
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_scanned(scan: DataFrame) -> int:
    """Execute a filtered scan and return the number of rows it reads from files."""
    scan.collect()
    leaves = scan._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def spy_on_key_lookups(monkeypatch, *modules) -> list[DataFrame]:
    """Patch `near_keys` in the given modules and return a list that records each resulting scan."""
    scans, near_keys = [], modules[0].near_keys

    def record_scan(*args) -> DataFrame:
        scans.append(scan := near_keys(*args))
        return scan

    for module in modules:
        monkeypatch.setattr(module, "near_keys", record_scan)
    return scans


def write_large_archive(folder: Path, num_customers: int) -> str:
    """Write an archive with one review, log and purchase, and so one fact row, per customer."""
    logs = (
        log_xml(f"{at(n % 700):%m-%d-%Y}", location=str(n))
        for n in range(num_customers)
    )
    return write_archive(
        folder,
        movie_reviews=[(str(n), str(n), "good", at()) for n in range(num_customers)],
        log_reviews=[(str(n), log, at()) for n, log in enumerate(logs)],
        user_purchase=[(*make_purchase(n), at()) for n in range(num_customers)],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql(query_name)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in floats
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list<{data_type.value_type}>"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the named SQL query."""
    actual = result.toArrow()
    expected = run_sql(query_name, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows(actual, expected)
