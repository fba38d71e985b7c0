"""Tests for correctness and skew handling in joins, rankings and connected components."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.operators import ranking
from reelmart.operators.components import connected_components
from reelmart.operators.joins import HotKeys, splittable_join
from reelmart.operators.lookup import near_keys
from reelmart.operators.versions import REVIEW_PRECEDENCE, get_latest_records
from tests.support import assert_rows, at, make_df, plan_of, settings


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 0 THEN id % 500 END AS key"
    return spark.range(60_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    names_df = spark.range(400).selectExpr("id AS key", "STRING(id) AS name")
    salted_df = HotKeys.of(skewed, "key", rows_per_slice=100).join(
        skewed, names_df, ["key"], how
    )
    assert_rows(salted_df, skewed.join(names_df, "key", how))


def test_salting_distributes_hot_key_evenly(skewed):
    salt_counts_df = (
        HotKeys.of(skewed, "key").salt(skewed, "slice").groupBy("key", "slice").count()
    )
    assert salt_counts_df.agg(F.max("count")).first()[0] < 1_200


def test_aqe_splits_skewed_join_with_aggregate(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = splittable_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == skewed.filter("key IS NOT NULL").count()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("size", [0, 1, 255, 3000])
def test_cumulative_weights_follow_code_point_order(spark, size):
    rng = Random(size)
    letters = "aAé Ｍ\N{POPCORN}"
    values = [None, *sorted({"".join(rng.choices(letters, k=6)) for _ in range(size)})][
        :size
    ]
    expected = []
    for group, members in (("all", values), ("some", values[1::7])):
        weights = [rng.randint(1, 3) for _ in members]
        expected += [
            (group, *row) for row in zip(members, weights, accumulate(weights))
        ]
    rows = rng.sample([row[:3] for row in expected], len(expected))
    weighted_df = make_df(spark, "kind STRING, value STRING, weight INT", rows)
    assert_rows(ranking.add_cumulative_weights(weighted_df, ["kind"]), expected)


def test_rank_ranges_have_no_gaps_or_overlaps(spark):
    df = make_df(
        spark, "kind STRING, x DOUBLE", [("a", x) for x in (2.0, -1.0, 2.0, 2.0, 5.0)]
    )
    expected = [("a", -1.0, 1, 1), ("a", 2.0, 2, 4), ("a", 5.0, 5, 5)]
    assert_rows(ranking.compute_rank_ranges(df, "x", ["kind"]), expected)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = ranking.get_top_n_per_group(skewed, ["key"], ["id"], 2)
    assert set(Counter(row.key for row in top_df.collect()).values()) == {2}
    assert "Partial" in plan_of(top_df)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1500, leaf) for leaf in range(1000, 1500)],
        *[(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)],
    ]
    components = (range(300), range(1000, 1501), range(2000, 2003))
    expected = [
        (node, component[0]) for component in components for node in component[1:]
    ]
    assert_rows(connected_components(make_df(spark, "a INT, b INT", edges)), expected)


def test_keeps_latest_record_and_breaks_ties_by_content(spark):
    rows = [
        ("9", "late", "z", at(1)),
        (None, "late", None, at(2)),
        ("1", "tie", "b", at(1)),
        ("2", "tie", "b", at(1)),
        ("3", "tie", None, at(1)),
        ("1", None, "no id", at(1)),
    ]
    latest_df = get_latest_records(
        make_df(spark, schemas.LANDED_REVIEWS, rows), REVIEW_PRECEDENCE
    )
    assert_rows(latest_df.select(*schemas.LANDED_REVIEWS.names), [rows[1], rows[3]])


@pytest.mark.parametrize("count", [0, 8, 300])
def test_lookup_returns_all_requested_keys(spark, store, count):
    edge_case_keys = [
        None,
        "",
        "it's",
        "a\\",
        "${x}",
        "\x00\n",
        "\uffff",
        "\N{POPCORN}",
    ]
    keys = [(key,) for key in [*edge_case_keys, *map(str, range(2_000))]]
    table = store.batch_table(
        "sorted", schemas.struct(key=schemas.STRING), sorted_by="key"
    )
    table.append(make_df(spark, table.schema, keys))
    actual = near_keys(
        table.read(), make_df(spark, table.schema, keys[:count]), "key"
    ).collect()
    assert set(keys[:count]) <= set(actual) and (count > 8 or len(actual) == count)
