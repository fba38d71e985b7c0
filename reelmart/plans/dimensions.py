"""The four dimension views, which assign surrogate keys to distinct values in the staged logs.

Keys are consecutive from 1 in ascending value order, with nulls first and strings sorted by code
point. They are recomputed on every read, so a new value shifts all subsequent keys and facts must
be rebuilt along with the staged logs. See `reelmart.incremental.dimensions` for stable keys.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from reelmart.functions.dates import season_sql
from reelmart.operators.ranking import cumulative_weights_sql
from reelmart.plans.names import TableNames
from reelmart.session import run_concurrently
from reelmart.sources.catalog import create_view, identifier
from reelmart.sources.scratch import materialize


@dataclass(frozen=True)
class Dimension:
    """A log field `column` and its surrogate `key`; `role` names its `TableNames` attribute."""

    name: str
    column: str
    key: str
    role: str

    def view(self, names: TableNames) -> str:
        """Return the name of this dimension's view."""
        return getattr(names, self.role)

    def read(self, spark: SparkSession, names: TableNames) -> DataFrame:
        """Read the dimension members from the view."""
        return spark.table(identifier(self.view(names)))


DATE = Dimension("date", "log_date", "id_dim_date", "dim_date")
DEVICE = Dimension("device", "device", "id_dim_device", "dim_devices")
LOCATION = Dimension("location", "location", "id_dim_location", "dim_location")
OS = Dimension("os", "os", "id_dim_os", "dim_os")
TEXT_DIMENSIONS = (DEVICE, LOCATION, OS)
DIMENSIONS = (DATE, *TEXT_DIMENSIONS)


def create_season_function(spark: SparkSession, name: str) -> None:
    """Register the month-to-season SQL UDF in the catalog for use by any query or view."""
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {identifier(name)}(month_number BIGINT) RETURNS STRING "
        f"RETURN {season_sql('month_number')}"
    )


def create_dimension(
    spark: SparkSession, dimension: Dimension, names: TableNames
) -> None:
    """Create a persistent dimension view over the staged logs, plus the season UDF for `DATE`."""
    members_sql = (
        f"SELECT value, 1L AS weight "
        f"FROM (SELECT DISTINCT {dimension.column} AS value FROM {identifier(names.logs)})"
    )
    columns = [f"position AS {dimension.key}", f"value AS {dimension.column}"]
    if dimension == DATE:
        create_season_function(spark, names.season_function)
        columns += [
            f"BIGINT({part}(value)) AS {part}" for part in ("day", "month", "year")
        ]
        columns += [f"{identifier(names.season_function)}(month(value)) AS season"]
    query = f"SELECT {', '.join(columns)} FROM ({cumulative_weights_sql(members_sql)})"
    create_view(spark, dimension.view(names), query)


def create_dimensions(spark: SparkSession, names: TableNames) -> None:
    """Create the season UDF and all four dimension views."""
    run_concurrently(
        spark, *[partial(create_dimension, spark, d, names) for d in DIMENSIONS]
    )


def snapshot_dimensions(
    spark: SparkSession, names: TableNames
) -> dict[Dimension, DataFrame]:
    """Materialize the current rows of each dimension view.

    Dimensions grow with the data, so no broadcast hint is applied. With accurate size statistics,
    Spark broadcasts those that fit instead of shuffling facts on a low-cardinality key like device.
    """

    def snapshot(dimension: Dimension) -> tuple[Dimension, DataFrame]:
        return dimension, materialize(dimension.read(spark, names))

    return dict(
        run_concurrently(
            spark, *[partial(snapshot, dimension) for dimension in DIMENSIONS]
        )
    )


def unpivot_members(
    logs: DataFrame,
    *passthrough_cols: str,
    dimensions: tuple[Dimension, ...] = DIMENSIONS,
) -> DataFrame:
    """Unpivot staged logs to one row per log and `dimension`, with the string value in `member`.

    Dates are formatted as yyyy-MM-dd, which sorts chronologically.
    """
    members = [
        struct(
            lit(d.name).alias("dimension"), col(d.column).cast("string").alias("member")
        )
        for d in dimensions
    ]
    return logs.select(*passthrough_cols, inline(array(*members)))
