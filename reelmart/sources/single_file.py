"""Write a feed of any size as a single CSV file, with each task writing its own byte range."""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, nvl, replace, when

from reelmart.sources.folders import Folder, make_unique_path, remove_if_owned

FILE_NAME = "records.csv"


def write_single_file(df: DataFrame, folder: str, line_sep: str = "\n") -> str:
    """Write string columns to one CSV file with a header in an empty `folder`, and return its path.

    Nulls and empty strings become empty fields. `df` may be evaluated twice, so its partitioning
    must be deterministic, like that of a stored table. Spark's CSV writer is unsuitable here:
    it writes one file per task and replaces line feeds inside fields with `line_sep`.
    """
    spark = df.sparkSession
    output_folder = Folder(spark, folder)
    if output_folder.count():
        raise FileExistsError(folder)
    output_folder.create()
    header = (",".join(df.columns) + line_sep).encode()
    records = df.select(
        concat_ws(",", *map(_format_csv_field, df.columns)).alias("record")
    )
    if local_path := output_folder.mount_path():
        _write_partitions_at_offsets(
            records, f"{local_path}/{FILE_NAME}", header, line_sep.encode()
        )
    else:
        parts_path = make_unique_path(folder, "_parts")
        records.write.text(parts_path, compression="none", lineSep=line_sep)
        output_folder.add_joined(FILE_NAME, header, f"{parts_path}/part-*")
        remove_if_owned(spark, parts_path)
    return f"{folder}/{FILE_NAME}"


def _format_csv_field(name: str) -> Column:
    text = col(name)
    needs_quoting = (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(needs_quoting, quoted).otherwise(nvl(text, lit("")))


def _write_partitions_at_offsets(
    records: DataFrame, path: str, header: bytes, line_sep: bytes
) -> None:
    """Compute partition sizes, then write each at its byte offset. Task retries are idempotent."""

    def measure_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        size = sum(int(batch["size"].to_numpy().sum()) for batch in batches)
        yield pa.record_batch(
            {"part": [TaskContext.get().partitionId()], "size": [size]}
        )

    record_sizes = records.selectExpr(
        f"octet_length(record) + {len(line_sep)}L AS size"
    )
    partition_sizes = dict(
        record_sizes.mapInArrow(measure_partition, "part long, size long").collect()
    )
    offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=len(header)))
    )
    with open(path, "xb") as file:
        file.write(header)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        bytes_written = 0
        with open(path, "r+b") as file:
            file.seek(offsets.get(partition_id, 0))
            for batch in batches:
                lines = batch["record"].to_numpy(zero_copy_only=False)
                bytes_written += file.write(line_sep.join([*lines, b""]))
        if bytes_written != partition_sizes.get(partition_id, 0):
            raise RuntimeError(f"the rows changed while {path} was written")
        yield pa.record_batch({"written": [bytes_written]})

    binary_records = records.selectExpr("BINARY(record) AS record")
    binary_records.mapInArrow(write_partition, "written long").collect()
