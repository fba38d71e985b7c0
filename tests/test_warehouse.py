"""End-to-end tests for warehouse build failures, restarts, refreshes and customer erasure."""

from collections import defaultdict
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart import schemas
from reelmart.plans.erasure import ErasureIncomplete, erase_customers
from reelmart.plans.stages import RunPolicy, StageFailed
from reelmart.plans.warehouse import STAGES, Warehouse, WarehouseConfig
from reelmart.quality.integrity import find_invalid_keys
from reelmart.sources import folders
from reelmart.sources.folders import unique_name
from reelmart.sources.journal import Journal
from tests.support import (
    assert_rows,
    make_df,
    log_xml,
    plan_of,
    make_purchase,
    settings,
    write_csv,
)

DAY = date(2021, 4, 25)
FACT = (DAY, "Spring", "Mobile", "Aldmere", "Lumen", 5.0, 2, 2)
# Synthetic log, intentionally truncated so that a strict build fails.
MALFORMED_LOG = ("r9", "<reviewlog><log>")


@pytest.fixture
def config(tmp_path) -> WarehouseConfig:
    reviews = [("1", "r1", "good"), ("2", "r2", "bad")]
    return WarehouseConfig(
        write_csv(tmp_path / "reviews.csv", schemas.RAW_REVIEWS, reviews),
        write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, [("r1", log_xml())]),
        write_csv(
            tmp_path / "lines.csv",
            schemas.RAW_PURCHASES,
            [make_purchase()] * 2 + [make_purchase(2)],
        ),
        root=str(tmp_path / "warehouse"),
        database=f"shop_{unique_name()}",
        strict_logs=True,
    )


def create_tracked_warehouse(spark, config) -> tuple[Warehouse, dict[str, list[str]]]:
    """Return a warehouse and a dict that records the outcomes reported by each stage."""
    outcomes = defaultdict(list)
    policy = RunPolicy(listener=lambda stage, outcome: outcomes[stage].append(outcome))
    return Warehouse(spark, config, policy), outcomes


def test_failed_stage_blocks_downstream_stages_and_restart_resumes(
    spark, tmp_path, config
):
    write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, [MALFORMED_LOG])
    warehouse, outcomes = create_tracked_warehouse(spark, config)
    with pytest.raises(StageFailed, match="stage_logs"):
        warehouse.build()
    independent_stages = ["load_purchases", "export_purchases", "stage_reviews"]
    assert outcomes.pop("stage_logs") == ["retrying", "failed"]
    assert outcomes == dict.fromkeys(independent_stages, ["finished"])

    write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, [("r1", log_xml())])
    warehouse, outcomes = create_tracked_warehouse(
        spark, replace(config, database=f"forgot_{unique_name()}")
    )
    warehouse.build()
    assert outcomes == {
        s: ["skipped" if s in independent_stages else "finished"] for s in STAGES
    }
    assert_rows(warehouse.facts(), [FACT])

    warehouse, outcomes = create_tracked_warehouse(spark, config)
    warehouse.build()
    assert outcomes == dict.fromkeys(STAGES, ["skipped"])
    assert_rows(warehouse.facts(), [FACT])


def test_crash_between_load_and_journal_write_does_not_duplicate_purchases(
    spark, config, monkeypatch
):
    original_record = Journal.record

    def crash_on_stage(journal, label, *args):
        if label == "load_purchases":
            raise ConnectionError("lost the store")
        return original_record(journal, label, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Journal, "record", crash_on_stage)
        Warehouse(spark, config).build(only=["load_purchases"])
    warehouse = Warehouse(spark, config)
    warehouse.build(only=["load_purchases", "export_purchases"])
    assert spark.table(warehouse.names.purchases_export).count() == 3


def test_failed_refresh_preserves_existing_facts_and_can_be_resumed(
    spark, tmp_path, config
):
    warehouse, outcomes = create_tracked_warehouse(spark, config)
    warehouse.build()
    assert_rows(
        warehouse.changes().select("location", "change"), [("Aldmere", "added")]
    )
    # The new location sorts first, so the existing location's surrogate key changes.
    logs = [("r1", log_xml()), ("r2", log_xml(location="Abbeyford"))]
    write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, [*logs, MALFORMED_LOG])
    with pytest.raises(StageFailed):
        warehouse.refresh("2021-05-01")
    assert_rows(warehouse.facts(), [FACT])

    write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, logs)
    warehouse.refresh("2021-05-01")
    assert outcomes["load_purchases"] == ["finished", "finished", "skipped"]
    expected_change = (
        DAY,
        "Mobile",
        "Abbeyford",
        "Lumen",
        "added",
        2.5,
        0,
        1,
        None,
        None,
        None,
    )
    assert_rows(warehouse.changes(), [expected_change])


def test_unknown_stages_are_rejected(spark, config):
    with pytest.raises(ValueError, match="unknown stages"):
        Warehouse(spark, config).build(only=["fact"])


def test_facts_stay_consistent_with_dimensions_when_any_table_swap_call_fails(
    spark, tmp_path, config, monkeypatch
):
    original_sql = spark.sql
    original_create_table = spark.catalog.createTable
    warehouse = Warehouse(spark, config)
    warehouse.build()
    logs = [("r1", log_xml()), ("r2", log_xml(location="Abbey"))]
    write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, logs)
    names = warehouse.names
    old_spend = {"Aldmere": 5.0}
    new_spend = {"Aldmere": 5.0, "Abbey": 2.5}

    def read_spend_by_location() -> dict | None:
        if not spark.catalog.tableExists(names.facts):
            return None
        locations = sorted(row.location for row in spark.table(names.logs).collect())
        facts = spark.table(names.facts).collect()
        return {
            locations[fact.id_dim_location - 1]: fact.amount_spent for fact in facts
        }

    def inject_failure(failure_index: int, call_counter, func):
        def wrapper(sql_or_table: str, *args, **kwargs):
            modifies_public_table = (
                f"`{config.database}`." in sql_or_table
                and not sql_or_table.startswith("DESCRIBE")
            )
            if modifies_public_table and next(call_counter) == failure_index:
                assert read_spend_by_location() in (old_spend, None, new_spend)
                raise ConnectionError("lost the catalog")
            return func(sql_or_table, *args, **kwargs)

        return wrapper

    for failure_index in count():
        call_counter = count()
        monkeypatch.setattr(
            spark, "sql", inject_failure(failure_index, call_counter, original_sql)
        )
        monkeypatch.setattr(
            spark.catalog,
            "createTable",
            inject_failure(failure_index, call_counter, original_create_table),
        )
        try:
            warehouse.refresh("next")
            break
        except ConnectionError:
            assert (
                read_spend_by_location() == old_spend
                and "next" not in warehouse.builds()
            )
    assert failure_index > 10 and read_spend_by_location() == new_spend
    assert find_invalid_keys(spark, names).isEmpty()


def test_duplicate_orphaned_and_stale_facts_are_reported(spark, config):
    warehouse = Warehouse(spark, config)
    warehouse.build()
    invalid_facts = [
        (1, 1, 1, 1, 5.0005, 2, 2),
        (1, 1, 1, 1, None, 2, 2),
        (1, 9, None, 1, 5.0, 2, 2),
    ]
    make_df(spark, schemas.FACTS, invalid_facts).write.insertInto(warehouse.names.facts)
    assert_rows(
        find_invalid_keys(spark, warehouse.names),
        [(1, 1, 1, 1, 3, 0, 1), (1, 9, None, 1, 1, 2, 1)],
    )


def test_interrupted_erasure_resumes_and_removes_all_customer_data(
    spark, tmp_path, config
):
    # The customer and phone number are synthetic.
    logs = [
        ("r1", log_xml()),
        ("r2", log_xml(location="Abbey", phoneNumber="555-770077")),
    ]
    reviews = [
        ("1", "r1", "good"),
        ("770077", "r2", "bad"),
        ("3", "r2", "bad"),
        (None, None, ""),
    ]
    write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, logs)
    write_csv(tmp_path / "reviews.csv", schemas.RAW_REVIEWS, reviews)
    write_csv(
        tmp_path / "lines.csv",
        schemas.RAW_PURCHASES,
        [make_purchase(), make_purchase(770077)] * 2,
    )
    warehouse = Warehouse(spark, config)
    warehouse.build()

    def fail_after_reviews(stage: str, outcome: str) -> None:
        if (stage, outcome) == ("stage_reviews", "finished"):
            raise ConnectionError

    failing_warehouse = Warehouse(spark, config, RunPolicy(listener=fail_after_reviews))
    customer_ids_df = make_df(
        spark, "customer_id STRING", [("770077",), ("770077",), ("unknown",), (None,)]
    )
    with pytest.raises(ConnectionError):
        erase_customers(failing_warehouse, customer_ids_df)
    erase_customers(warehouse, customer_ids_df.limit(0))

    assert_rows(warehouse.facts(), [FACT])
    assert_rows(spark.table(warehouse.names.dim_location), [(1, "Aldmere")])
    assert_rows(
        spark.table(warehouse.names.reviews).select("cid"), [("1",), ("3",), (None,)]
    )
    for file in Path(config.root).rglob("part-*"):
        content = (
            file.read_text()
            if file.suffix == ".csv"
            else pq.read_table(file).to_pylist()
        )
        assert "770077" not in str(content)


def test_erasure_does_not_shuffle_stored_tables(spark, config, monkeypatch):
    warehouse, plans = Warehouse(spark, config), []
    warehouse.build()
    original_restate = warehouse.restate

    def spy_restate(build_id, *tables):
        plans.extend(map(plan_of, tables))
        original_restate(build_id, *tables)

    monkeypatch.setattr(warehouse, "restate", spy_restate)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        erase_customers(warehouse, make_df(spark, "customer_id STRING", [("1",)]))
    assert warehouse.facts().isEmpty()
    assert len(plans) == 3 and not any("hashpartitioning" in plan for plan in plans)


def test_erasure_reports_folders_from_previous_runs_without_deleting_them(
    spark, config, monkeypatch
):
    warehouse = Warehouse(spark, config)
    warehouse.build()
    monkeypatch.setattr(folders, "_made_in_this_run", set())
    with pytest.raises(ErasureIncomplete) as exc_info:
        erase_customers(warehouse, make_df(spark, "customer_id STRING", [("1",)]))
    assert warehouse.facts().isEmpty()
    assert exc_info.value.folders == warehouse.superseded_folders()
    assert len(exc_info.value.folders) == 5
