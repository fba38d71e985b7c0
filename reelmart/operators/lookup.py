"""Look up a small batch of keys in a large table using predicate pushdown."""

from os.path import commonprefix

from pyspark.sql import DataFrame

from reelmart.sources.catalog import identifier, literal

# Above this many keys nearly every page matches, so a pushdown filter is not worth building.
MAX_KEYS = 10_000
MAX_RANGES = 64


def near_keys(table_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows in `table_df` whose string or date `key` is in `keys_df`.

    The keys are covered by a few ranges, split where adjacent keys share the shortest prefix. The
    filter is pushed down to the scan, which skips all other pages if the table is sorted by `key`.
    """
    distinct_keys = (
        keys_df.select(key).distinct().limit(MAX_KEYS + 1).toArrow()[key].to_pylist()
    )
    if len(distinct_keys) > MAX_KEYS:
        return table_df
    sorted_keys = [
        str(value)
        for value in sorted(value for value in distinct_keys if value is not None)
    ]
    split_candidates = sorted(
        range(1, len(sorted_keys)),
        key=lambda i: len(commonprefix(sorted_keys[i - 1 : i + 1])),
    )
    split_points = sorted(split_candidates[: MAX_RANGES - 1])
    column = identifier(key)
    range_predicates = [
        f"({column} >= {literal(sorted_keys[start])} AND {column} <= {literal(sorted_keys[end - 1])})"
        for start, end in zip([0, *split_points], [*split_points, len(sorted_keys)])
        if sorted_keys
    ]
    return table_df.filter(
        " OR ".join(
            [
                *range_predicates,
                f"{column} IS NULL" if None in distinct_keys else "false",
            ]
        )
    )


def filter_by_keys(table_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose non-null `key` is in `keys_df`, pruning with `near_keys`."""
    return near_keys(table_df, keys_df, key).join(keys_df.select(key), key, "left_semi")
