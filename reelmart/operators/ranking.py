"""Exact ranks and cumulative sums without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct

# Values are split into 2 ** RANGE_BITS range partitions.
RANGE_BITS = 8


def cumulative_weights_sql(
    source: str, group_cols: Sequence[str] = (), range_bits: int = RANGE_BITS
) -> str:
    """Return SQL that adds `position`, the cumulative sum of `weight` by ascending `value`.

    `source` is a query with one row per `value` in each `group_cols` group. Nulls sort first.
    When every weight is 1, `position` is the row number.

    The values with the smallest hashes form a uniform sample and are used as range boundaries.
    Each range is sorted independently, after an offset row holding the total of all prior ranges.
    Boundaries are deterministic and independent of partitioning, so nothing has to be
    materialized and the query can be used as a view definition.
    """
    group_prefix = "".join(f"`{column}`, " for column in group_cols)
    search_steps = ", ".join(str(2**bit) for bit in reversed(range(range_bits)))
    return f"""
        WITH source AS ({source}),
        posts AS (
            SELECT value FROM source ORDER BY xxhash64(value), value LIMIT {2**range_bits - 1}
        ),
        ranged AS (
            SELECT {group_prefix}value, weight, size(fences) AS last_range,
                   aggregate(array({search_steps}), 0, (passed, step) ->
                       IF(get(fences, passed + step - 1) <= value, passed + step, passed)
                   ) AS value_range
            FROM (SELECT *, (SELECT sort_array(collect_list(value)) FROM posts) fences FROM source)
        ),
        stacked AS (
            SELECT {group_prefix}value_range, true AS is_value, value, weight FROM ranged
            UNION ALL
            SELECT {group_prefix}value_range, false, NULL, sum(sum(weight)) OVER (
                PARTITION BY {group_prefix}last_range ORDER BY value_range
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            )
            FROM ranged GROUP BY {group_prefix}last_range, value_range
        )
        SELECT {group_prefix}value, weight, position
        FROM (
            SELECT *, sum(weight) OVER (
                PARTITION BY {group_prefix}value_range ORDER BY is_value, value NULLS FIRST
                ROWS UNBOUNDED PRECEDING
            ) AS position
            FROM stacked
        )
        WHERE is_value
    """


def add_cumulative_weights(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Apply `cumulative_weights_sql` to a DataFrame of `group_cols`, `value` and `weight`.

    The input is scanned three times.
    """
    return df.sparkSession.sql(
        cumulative_weights_sql("SELECT * FROM {rows}", group_cols), rows=df
    )


def compute_rank_ranges(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each distinct `value` per group with its `first` and `last` rank in sorted order.

    These ranks are sufficient to compute exact medians and quantiles.
    """
    counts = df.groupBy(*group_cols, col(value_col).alias("value")).agg(
        count("*").alias("weight")
    )
    return add_cumulative_weights(counts, group_cols).selectExpr(
        *group_cols, "value", "position - weight + 1 AS first", "position AS last"
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with the row number in `rank`.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def most_frequent(count_col: str, *columns: str) -> Column:
    """Aggregate to the struct of `columns` with the highest `count_col`, the smallest on ties."""
    return F.min(struct((-col(count_col)).alias("_rarity"), *columns))
