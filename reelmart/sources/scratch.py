"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.folders import Folder, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which Spark ML then checkpoints to as well.

    Only a session that runs on a single machine may go without the setting.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the shared folder. It is deleted on application exit."""
    path = f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{unique_name()}"
    Folder(spark, path).create_temporary()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage by writing to Parquet and reading it back.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Leaves no files behind, so it suits streaming jobs."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
