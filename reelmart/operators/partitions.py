"""Repartitioning helpers that increase parallelism for inputs with few partitions."""

from pyspark.sql import DataFrame


def spread(df: DataFrame, enough: float = 1) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has too few partitions.

    Large inputs already have plenty of partitions and are not shuffled. `enough` is the minimum
    ratio of partitions to cores; lower it when the work costs little more than a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= enough * parallelism:
        return df
    return df.repartition(parallelism)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys` before an operation that multiplies its rows.

    Adaptive query execution would coalesce these partitions based on their input size; an explicit
    partition count prevents that.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
