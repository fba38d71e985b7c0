"""Hot review ids (many accounts and log values) give exact results without a Cartesian product."""

from random import Random

import pytest

from reelmart.incremental.history import build_location_history
from reelmart.operators import crowds
from reelmart.plans.cleaning import customer_lines
from reelmart.registry import get_all_queries
from reelmart.reports.customers import profile_customers
from reelmart.reports.sessions import detect_ip_bursts
from reelmart.sources.archive import Archive
from tests.support import assert_matches_sql, assert_rows, at, log_xml, write_archive


@pytest.mark.parametrize(
    "name", ["shared_ip_bursts", "customer_profile", "customer_location_history"]
)
def test_overlapping_hot_and_regular_keys_match_naive_join(
    spark, tmp_path, name, monkeypatch
):
    monkeypatch.setattr(crowds, "CROWD", 8)
    rng = Random(0)

    def make_review_id() -> str:
        return str(rng.randrange(3) if rng.random() < 0.4 else rng.randrange(3, 80))

    def make_log() -> str:
        day, (device, location, ip) = rng.randrange(10, 29), rng.choices("abc", k=3)
        return log_xml(f"01-{day}-2021", device, location, ipAddress=ip)

    reviews = [
        (str(rng.randrange(90)), make_review_id(), rng.choice(["good", ""]), at())
        for _ in range(300)
    ]
    logs = [(make_review_id(), make_log(), at()) for _ in range(150)]
    folder = write_archive(tmp_path, movie_reviews=reviews, log_reviews=logs)
    assert_matches_sql(get_all_queries()[name](spark, folder), name, folder)


def test_hot_key_with_100_000_rows_per_side_avoids_join_explosion(spark, archives):
    skewed_df = spark.range(100_000).selectExpr(
        "id", "explode(array('hot', STRING(id))) AS id_review"
    )
    reviews_df = skewed_df.selectExpr(
        "STRING(id) AS cid", "id_review", "0 AS positive_review"
    )
    logs_df = skewed_df.selectExpr(
        "id_review",
        "date_add(DATE '2021-01-01', INT(id % 700)) AS log_date",
        "STRING(id) AS ip",
        "STRING(id) AS device",
        "IF(id < 700 OR id_review != 'hot', 'Aldmere', concat('Z', id)) AS location",
    )
    bursts_df = detect_ip_bursts(reviews_df, logs_df)
    assert_rows(
        bursts_df.groupBy("accounts", "reviews").count(), [(100_000, 2, 100_000)]
    )
    profiles_df = profile_customers(
        reviews_df, logs_df, customer_lines(Archive(spark, archives["empty"]).purchases)
    )
    assert profiles_df.filter("main_device = customer_id").count() == 100_000
    history_df = (
        build_location_history(reviews_df, logs_df)
        .groupBy("location", "valid_from", "valid_to")
        .count()
    )
    assert_rows(history_df, [("Aldmere", at().date(), None, 100_000)])
