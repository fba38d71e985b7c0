"""Tests for reports on a small synthetic dataset, with expected results calculated by hand.

Customer 1 buys on days 0 and 9, reviews on day 10 (11 January) and returns goods on day 40.
Customer 2 returns an item on day 5 before ever buying it, reviews on day 10 and buys on day 41.
"""

from datetime import date

import pytest

from reelmart.registry import get_all_queries
from tests.support import assert_rows, at, log_xml, make_purchase, write_archive

DAY = date(2021, 1, 11)
JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
PURCHASES = [
    (*make_purchase(1.0, 2, 5.0, at(0), "100", "A"), at(0)),
    (*make_purchase(1.0, 1, 4.0, at(9), "101", "A"), at(9)),
    (*make_purchase(1.0, -4, 5.0, at(40), "R102", "A"), at(42)),
    (*make_purchase(2.0, -1, 3.0, at(5), "R103", "B"), at(5)),
    (*make_purchase(2.0, 4, 3.0, at(41), "104", "B"), at(41)),
]
REVIEWS = [
    ("1", "r1", "good", at(10)),
    ("1", "r1", "good", at(10)),
    ("2", "r2", "dull", at(10)),
    ("002.0", "r3", "good", at(10)),
]
LOGS = [
    ("r1", log_xml("01-11-2021"), at(10)),
    ("r2", log_xml("01-11-2021", location="ALDMERE "), at(10)),
    ("r3", log_xml("01-11-2021"), at(13)),
    ("r4", log_xml("01-11-2021"), at(13)),
]
EXPECTED_RESULTS = {
    # Both r1 duplicates join to three purchase lines (10 + 4 - 20); r2 joins to two (12 - 3).
    "fact_contributions": [
        (DAY, "Mobile", "Aldmere", "Lumen", "r1", "1", 2, 3, -12.0, 6, 6),
        (DAY, "Mobile", "ALDMERE ", "Lumen", "r2", "2", 1, 2, 9.0, 0, 2),
    ],
    "facts_by_preferred_spelling": [(DAY, "Mobile", "Aldmere", "Lumen", -3.0, 6, 8)],
    "facts_without_fanout": [
        (DAY, "Mobile", "Aldmere", "Lumen", -6.0, 2, 2),
        (DAY, "Mobile", "ALDMERE ", "Lumen", 9.0, 0, 1),
    ],
    "landing_delays": [
        ("log_reviews", 0, 2, 0.5),
        ("log_reviews", 3, 2, 1.0),
        ("user_purchase", 0, 4, 0.8),
        ("user_purchase", 2, 1, 1.0),
    ],
    "customer_id_repairs": [("002.0", "2", 1, 1, 2)],
    # Product A's two prices are equally frequent, so the tie resolves to the lower price.
    "product_catalogue": [
        ("A", 2, at(0), at(9), "poster", 4.0),
        ("B", 1, at(41), at(41), "poster", 3.0),
    ],
    "product_returns": [("A", 3, 4, 1, 4 / 3), ("B", 4, 1, 1, 0.25)],
    # With two customers, the lower-ranked one scores 1 and the higher-ranked one 1 + 5 // 2.
    "customer_rfm": [("1", 1, 3, -6.0, 1, 3, 1), ("2", 0, 2, 9.0, 3, 1, 3)],
    # The 30-day window after the review includes day 40 and excludes day 41.
    "spend_around_review": [
        ("r1", "1", DAY, 1, 2, 14.0, 1, -20.0),
        ("r2", "2", DAY, 0, 1, -3.0, 0, 0.0),
        ("r3", "002.0", DAY, 1, 0, 0.0, 0, 0.0),
    ],
    "last_purchase_before_review": [
        ("r1", "1", DAY, "101", at(9), 1),
        ("r2", "2", DAY, None, None, None),
        ("r3", "002.0", DAY, None, None, None),
    ],
    "cohort_retention": [(JANUARY, 0, 1, 1, 1.0), (FEBRUARY, 0, 1, 1, 1.0)],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, tmp_path, name):
    folder = write_archive(
        tmp_path, user_purchase=PURCHASES, movie_reviews=REVIEWS, log_reviews=LOGS
    )
    assert_rows(get_all_queries()[name](spark, folder), EXPECTED_RESULTS[name])
