"""Small-file compaction of the typed purchase table, by invoice month."""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    xxhash64,
)

from reelmart.functions.dates import month_start
from reelmart.functions.money import total
from reelmart.sources.tables import BatchTable

TARGET_FILE_BYTES = 128 << 20
# Small files predict compression poorly, so a month may need another pass using its actual size.
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class _FolderMonthStats:
    """File statistics for one month in one folder. A file's bytes are prorated by row count."""

    folder: str
    month: str
    files: int
    bytes: float
    largest: int


def compact_by_month(table: BatchTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each invoice month, and undated lines, into separate files of about `target_bytes`.

    Already compacted months are skipped, so the operation is idempotent. The new files replace
    the old ones in a single journal entry. The old files remain on disk in the table's
    `superseded_folders`, and the table continues to accept appends.
    """
    retained, pending = [], table.folders()
    for _ in range(_MAX_ATTEMPTS):
        folder_stats = _collect_folder_stats(table, pending)
        files_per_month = _find_months_to_compact(folder_stats, target_bytes)
        to_rewrite = {
            stats.folder for stats in folder_stats if stats.month in files_per_month
        }
        retained += [folder for folder in pending if folder not in to_rewrite]
        if not (
            pending := files_per_month
            and _rewrite_months(table, sorted(to_rewrite), files_per_month)
        ):
            break
    if set(folders := [*retained, *pending]) != set(table.folders()):
        table.restate(folders)


def get_monthly_file_stats(table: BatchTable) -> DataFrame:
    """Return the row, customer, unit, file and byte counts for each `invoice_month`."""
    lines = table.read_folders(table.folders()).select(
        month_start("invoice_date").alias("invoice_month"),
        "customer_id",
        "quantity",
        "_metadata.file_path",
        "_metadata.file_size",
    )
    files = lines.select("invoice_month", "file_path", "file_size").distinct()
    return (
        lines.select("invoice_month", "customer_id", "quantity")
        .unionByName(files, allowMissingColumns=True)
        .groupBy("invoice_month")
        .agg(
            count_if(col("file_path").isNull()).alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            total("quantity").alias("units"),
            count("file_path").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )


def _month_name() -> Column:
    return coalesce(month_start("invoice_date").cast("string"), lit("undated"))


def _collect_folder_stats(
    table: BatchTable, folders: list[str]
) -> list[_FolderMonthStats]:
    file_stats = (
        table.read_folders(folders)
        .groupBy(
            "_metadata.file_path", "_metadata.file_size", _month_name().alias("month")
        )
        .count()
        .withColumn(
            "bytes",
            expr("file_size * (count / sum(count) OVER (PARTITION BY file_path))"),
        )
    )
    # Table folders are either `data-<name>` or `data-<name>/part=<value>`.
    folder = regexp_extract("file_path", r"/(data-\w+(?:/part=[^/]+)?)/[^/]+$", 1)
    stats = file_stats.groupBy(folder, "month").agg(
        count("*"), F.sum("bytes"), F.max("file_size")
    )
    return [
        _FolderMonthStats(f"{table.folder}/{name}", *rest)
        for name, *rest in stats.collect()
    ]


def _find_months_to_compact(
    folder_stats: list[_FolderMonthStats], target_bytes: int
) -> dict[str, int]:
    """Return the target file count for each month that needs compaction."""
    stats_by_month = defaultdict(list)
    months_per_folder = defaultdict(int)
    for stats in folder_stats:
        stats_by_month[stats.month].append(stats)
        months_per_folder[stats.folder] += 1
    files_per_month = {}
    for month, month_stats in sorted(stats_by_month.items()):
        total_bytes = sum(stats.bytes for stats in month_stats)
        needs_split = any(
            months_per_folder[stats.folder] > 1 or stats.largest > 2 * target_bytes
            for stats in month_stats
        )
        if (
            needs_split
            or sum(stats.files for stats in month_stats)
            > 1 + 2 * total_bytes / target_bytes
        ):
            files_per_month[month] = math.ceil(total_bytes / target_bytes)
    return files_per_month


def _rewrite_months(
    table: BatchTable, folders: list[str], file_counts: dict[str, int]
) -> list[str]:
    """Rewrite `folders` using one partition per output file.

    Rows are hashed by source file and row index, so duplicate rows are also spread evenly.
    """

    def lookup_by_month(values) -> Column:
        return map_from_arrays(lit(list(file_counts)), lit(list(values)))[_month_name()]

    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    partition_id = (
        lookup_by_month(accumulate(file_counts.values()))
        - 1
        - pmod(row_hash, lookup_by_month(file_counts.values()))
    )
    df = table.read_folders(folders).withColumn("task", partition_id.cast("int"))
    return table.write_parts(
        df.repartitionById(sum(file_counts.values()), "task"), _month_name()
    )
