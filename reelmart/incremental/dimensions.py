"""Drift detection for sort-based surrogate keys, and dimensions with stable keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from reelmart import schemas
from reelmart.functions.dates import wall_clock
from reelmart.operators.ranking import add_cumulative_weights
from reelmart.plans.dimensions import DIMENSIONS, unpivot_members
from reelmart.sources.catalog import create_view, identifier
from reelmart.sources.scratch import materialize
from reelmart.sources.store import Store

MEMBERS_SCHEMA = schemas.struct(
    dimension=schemas.STRING,
    member_id=schemas.BIGINT,
    member=schemas.STRING,
    delivery=schemas.INT,
)


def detect_key_drift(staged_logs: DataFrame, cutoff: str) -> DataFrame:
    """Return members whose surrogate key differs from a build on logs landed before `cutoff`.

    `now_means` is the member that a fact row stored with the old key would now reference.
    """
    was_known = F.min("landed_at") < wall_clock(cutoff)
    members = materialize(
        unpivot_members(staged_logs, "landed_at")
        .groupBy("dimension", col("member").alias("value"))
        .agg(was_known.alias("was_known"), lit(1).alias("weight"))
    )
    old_keys = add_cumulative_weights(members.filter("was_known"), ["dimension"])
    new_keys = add_cumulative_weights(members, ["dimension"])
    return (
        old_keys.selectExpr("dimension", "value AS member", "position AS old_id")
        .join(
            new_keys.selectExpr("dimension", "value AS member", "position AS new_id"),
            ["dimension", "member"],
        )
        .filter("new_id != old_id")
        .join(
            new_keys.selectExpr(
                "dimension", "position AS old_id", "value AS now_means"
            ),
            ["dimension", "old_id"],
        )
        .select("dimension", "member", "old_id", "new_id", "now_means")
    )


class StableDimensions:
    """Dimensions with immutable surrogate keys; each new member gets the next available key.

    All four dimensions share one table, so a delivery updates them atomically. Each is also
    exposed for joins as a view with its own column names and types, such as `stable_dim_date`.
    """

    def __init__(self, store: Store, name: str = "dimension_members"):
        self.table = store.batch_table(name, MEMBERS_SCHEMA)
        for dimension in DIMENSIONS:
            data_type = schemas.FACT_MEMBERS[dimension.column].dataType.simpleString()
            create_view(
                store.spark,
                store.name(f"stable_{dimension.role}"),
                f"""
                SELECT member_id AS {dimension.key}, CAST(member AS {data_type}) AS {dimension.column}
                FROM {identifier(self.table.name)} WHERE dimension = '{dimension.name}'
                """,
            )

    def merge(self, staged_logs: DataFrame, delivery_number: int) -> None:
        """Append new members, assigning the next keys in ascending member order, nulls first."""
        if str(delivery_number) in self.table.labels():
            return
        existing = self.table.read()
        incoming = unpivot_members(staged_logs).distinct()
        new_members = incoming.subtract(existing.select("dimension", "member"))
        weighted = materialize(
            new_members.selectExpr("dimension", "member AS value", "1 AS weight")
        )
        max_ids = existing.groupBy("dimension").agg(F.max("member_id").alias("last_id"))
        keyed_members = (
            add_cumulative_weights(weighted, ["dimension"])
            # Safe to broadcast: one row per dimension.
            .join(broadcast(max_ids), "dimension", "left")
            .withColumn("member_id", expr("coalesce(last_id, 0) + position"))
            .withColumns({"member": col("value"), "delivery": lit(delivery_number)})
        )
        self.table.append(keyed_members, str(delivery_number))
