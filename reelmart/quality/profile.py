"""Column profiling for raw tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from reelmart import schemas
from reelmart.sources.catalog import literal

# Strings over this many bytes are grouped by their SHA-256 digest (64 hex characters).
_MAX_VALUE_LENGTH = 63


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, missing and distinct counts per column, plus blanks and max length for strings.

    Null and NaN count as missing. Each column is scanned separately, which totals one read of a
    columnar file. Values are aggregated before the shuffle, so a hot value costs one row per task.
    """
    profiles = [
        _profile_column(table_name, df, field)
        for table_name, df in tables.items()
        for field in df.schema
    ]
    return reduce(DataFrame.union, profiles)


def _profile_column(table_name: str, df: DataFrame, field: StructField) -> DataFrame:
    values = df.select(df[field.name].alias("value"))
    string_metrics = ["BIGINT(NULL) AS blank", "INT(NULL) AS max_length"]
    if field.dataType == schemas.STRING:
        values = values.selectExpr(
            f"IF(octet_length(value) > {_MAX_VALUE_LENGTH}, sha2(value, 256), value) AS value",
            r"value < '!' AND NOT value RLIKE r'\S' AS is_blank",
            "length(value) AS length",
        )
        string_metrics = [
            "nvl(sum(count) FILTER (WHERE is_blank), 0) AS blank",
            "max(length) AS max_length",
        ]
    elif field.dataType in (schemas.FLOAT, schemas.DOUBLE):
        values = values.selectExpr("nanvl(value, NULL) AS value")
    value_counts = values.groupBy(*values.columns).count()
    return value_counts.selectExpr(
        f"{literal(table_name)} AS table_name",
        f"{literal(field.name)} AS column_name",
        "nvl(sum(count), 0) AS row_count",
        "nvl(sum(count) FILTER (WHERE value IS NULL), 0) AS missing",
        "count(value) AS distinct_values",
        *string_metrics,
    )
