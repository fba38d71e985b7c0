"""Erasure of customers and their purchases, reviews and session logs from a built warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmart import schemas
from reelmart.operators.joins import MAX_BROADCAST_ROWS
from reelmart.plans.warehouse import Warehouse
from reelmart.sources.catalog import identifier
from reelmart.sources.folders import Folder, remove_if_owned, unique_name
from reelmart.sources.journal import Journal
from reelmart.sources.scratch import materialize

ERASURE_REQUEST_SCHEMA = schemas.struct(customer_id=schemas.STRING)


class ErasureIncomplete(RuntimeError):
    """Raised when tables are restated but `folders` from earlier runs may contain erased rows."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(["the tables are restated; to finish, remove:", *folders])
        )
        self.folders = folders


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Restate the warehouse, excluding every `customer_id` in `customers`.

    Deletes their purchase lines, their reviews and all logs that reference those reviews.
    Dimensions and facts are rebuilt from the remaining stored rows. Raw files are not read, and
    must be purged separately before a later refresh. The request is persisted first, so the next
    call resumes an interrupted erasure.

    Superseded files are deleted only if this application wrote them. Folders from earlier runs
    are reported in `ErasureIncomplete` for their owner to delete.
    """
    spark = warehouse.spark
    journal = Journal(spark, f"{warehouse.config.root}/erasures")
    folder = journal.fresh_folder("request")
    customers.select("customer_id").to(ERASURE_REQUEST_SCHEMA).distinct().write.parquet(
        folder
    )
    journal.record(f"erasure-{unique_name()}", folder)

    for request in journal.entries():
        builds = warehouse.builds()
        if not any(build.startswith(request.label) for build in builds):
            customer_ids = spark.read.schema(ERASURE_REQUEST_SCHEMA).parquet(
                request.folder
            )
            # Completed stages are reused only if they were derived from the current build.
            warehouse.restate(
                f"{request.label}-{len(builds)}",
                *_exclude_customers(warehouse, customer_ids),
            )

    request_folders = [
        entry.folder
        for entry in journal.entries()
        if Folder(spark, entry.folder).count()
    ]
    superseded = [*warehouse.superseded_folders(), *request_folders]
    if remaining := [
        folder for folder in superseded if not remove_if_owned(spark, folder)
    ]:
        raise ErasureIncomplete(remaining)


def erase_and_measure(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Run `erase_customers` and return each table's `control_totals` with its `rows_before`."""
    counts_before = materialize(
        warehouse.control_totals().selectExpr("table_name", "row_count rows_before")
    )
    erase_customers(warehouse, customers)
    return counts_before.join(warehouse.control_totals(), "table_name")


def _exclude_customers(
    warehouse: Warehouse, customer_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Filter `customer_ids` out of the current build's typed purchases, staged reviews and logs."""
    names = warehouse.pinned_names()
    lines, reviews, logs = (
        warehouse.spark.table(identifier(name))
        for name in (names.purchases_typed, names.reviews, names.logs)
    )
    customer_ids = _broadcast_ids_if_small(customer_ids)
    join_condition = reviews["cid"] == customer_ids["customer_id"]
    erased_review_ids = reviews.join(customer_ids, join_condition, "left_semi").select(
        "id_review"
    )
    return (
        lines.join(customer_ids, "customer_id", "left_anti"),
        reviews.join(customer_ids, join_condition, "left_anti"),
        logs.join(_broadcast_ids_if_small(erased_review_ids), "id_review", "left_anti"),
    )


def _broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but without writing the erased ids to scratch storage."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids
