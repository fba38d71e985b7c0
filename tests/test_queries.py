"""Tests of every query against its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from reelmart.registry import get_all_queries, has_sql
from tests.support import assert_matches_sql, plan_of

QUERIES = get_all_queries()


def assert_scalable_plan(df: DataFrame) -> None:
    plan = plan_of(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


def check(spark, name: str, folder: str) -> None:
    """Check a query's result and plan. Results without reference SQL are validated elsewhere."""
    result_df = QUERIES[name](spark, folder)
    if has_sql(name):
        assert_matches_sql(result_df, name, folder)
    else:
        result_df.collect()
    assert_scalable_plan(result_df)


@pytest.fixture(scope="module", autouse=True)
def written_plans_are_checked(spark):
    """Check the plan of every write too, since a materialised table's plan is only a scan."""
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: assert_scalable_plan(df) or get_writer(df)),
        )
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, archives):
    """Run the selected checks concurrently, since a single check leaves most cores idle."""
    items = [item for item in request.session.items if item.path == request.path]
    selected = [
        item.callspec.params for item in items if "outcomes" in item.fixturenames
    ]
    cases = [(case["name"], case["data"]) for case in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(check, spark, name, archives[data])
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_returns_expected_result(outcomes, name, data):
    outcomes[name, data].result()


def test_plan_check_detects_cross_join_on_write(spark, store):
    with pytest.raises(AssertionError):
        store.publish(spark.range(2).crossJoin(spark.range(2).toDF("other")), "product")
