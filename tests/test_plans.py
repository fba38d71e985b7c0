"""Tests for the physical plans used when inputs are too large to broadcast."""

import re

import pytest

from reelmart.ingest.ledger import FileLoader
from reelmart.plans.cleaning import extract_logs, flag_reviews, cast_purchases
from reelmart.registry import get_all_queries
from reelmart.sources.archive import LOG_FEED, Archive
from tests.support import plan_of, settings


@pytest.fixture
def final_plan(spark, archives, monkeypatch):
    """Return a function that captures the plans of a query's intermediate writes and result."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget
    write_spy = property(lambda df: plans.append(plan_of(df)) or get_writer(df))
    monkeypatch.setattr(df_class, "write", write_spy)

    def capture_plans(name: str) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result_df = get_all_queries()[name](spark, archives["sample"])
            result_df.collect()
        return "\n".join([*plans, plan_of(result_df)])

    return capture_plans


def test_cleaning_never_shuffles_and_only_xml_uses_python_udfs(spark, archives):
    archive = Archive(spark, archives["sample"])
    for cleaned_df in (
        flag_reviews(archive.reviews),
        cast_purchases(archive.purchases),
    ):
        assert not re.search("Exchange|Python", plan_of(cleaned_df))
    assert "Exchange" not in plan_of(extract_logs(archive.logs))


@pytest.mark.parametrize(
    "name",
    [
        "facts_platform_cube",
        "fact_loss_audit",
        "shared_ip_bursts",
        "dim_spelling_variants",
    ],
)
def test_each_document_is_parsed_once(final_plan, name):
    assert final_plan(name).count("ArrowEvalPython [parse_logs") == 1


def test_facts_purchase_scan_uses_column_pruning_and_predicate_pushdown(final_plan):
    plan = final_plan("facts_calendar_rollup")
    assert (
        "ReadSchema: struct<quantity:int,unit_price:double,customer_id:double>" in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id)" in plan


def test_review_text_is_pruned_when_flag_is_unused(final_plan):
    assert "review_str" not in final_plan("fanout_audit")


def test_files_are_filtered_before_parsing(spark, store, archives, monkeypatch):
    loader, appended_dfs = FileLoader(store), []
    monkeypatch.setattr(
        loader.tables[LOG_FEED], "append", lambda df, _: appended_dfs.append(df)
    )
    loader.load(Archive(spark, archives["sample"]).files)
    plan = plan_of(appended_dfs[0])
    assert plan.index("LeftSemi") > plan.rindex("Generate")


def test_dimension_sort_is_partitioned_by_value_range(final_plan):
    plan = final_plan("dim_location")
    assert "Exchange hashpartitioning(value_range" in plan and "row_number" not in plan
