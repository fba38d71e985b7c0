"""Tests of basket and graph mining against brute force, with and without the large-basket path."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from reelmart import schemas
from reelmart.mining import queries
from reelmart.mining.accounts import link_accounts
from reelmart.mining.baskets import Baskets, count_tiled_pairs
from reelmart.mining.centrality import rank_products
from reelmart.mining.itemsets import mine_frequent_itemsets, mine_pair_rules
from tests.support import assert_rows, make_df, collect_rows, run_sql


def generate_random_baskets() -> list[list[str]]:
    rng = Random(6)
    products = [f"P{i}" for i in range(40)]
    weights = [1 / rank for rank in range(1, 41)]
    sizes = rng.choices([1, 2, 3, 5, 6, 14], k=150)
    return [rng.choices(products, weights, k=size) for size in sizes] + [["alone"] * 9]


BASKETS = generate_random_baskets()


def count_itemsets(baskets, size: int) -> Counter:
    return Counter(
        itemset
        for basket in baskets
        for itemset in combinations(sorted(set(basket)), size)
    )


def compute_page_rank(baskets, iterations: int) -> list[tuple]:
    pair_counts = count_itemsets(baskets, 2)
    node_index = {
        product: i
        for i, product in enumerate({p for pair in pair_counts for p in pair})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (a, b), count in pair_counts.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = count
    scores = np.full(len(node_index), 1 / len(node_index))
    for _ in range(iterations):
        scores = 0.15 / len(node_index) + 0.85 * weights @ (
            scores / weights.sum(axis=0)
        )
    return list(zip(node_index, (weights > 0).sum(axis=0).tolist(), scores.tolist()))


@pytest.fixture(scope="module", params=[100, 6], ids=["all ordinary", "some large"])
def baskets(spark, request) -> Baskets:
    rows = [
        (str(basket_id), code, 1)
        for basket_id, basket in enumerate(BASKETS)
        for code in basket
    ]
    ignored_rows = [
        (None, "P0", 1),
        ("0", None, 1),
        ("0", "P9", 0),
        ("returned", "P1", -1),
    ]
    lines_df = make_df(
        spark,
        "invoice_number STRING, stock_code STRING, quantity INT",
        rows + ignored_rows,
    )
    return Baskets.of(lines_df, max_ordinary_lines=request.param)


def test_pair_rules(baskets):
    item_counts = count_itemsets(BASKETS, 1)
    expected = [
        (
            a,
            b,
            count,
            count / item_counts[a,],
            count / item_counts[a,] / (item_counts[b,] / len(BASKETS)),
        )
        for (a, b), count in count_itemsets(BASKETS, 2).items()
        if count >= 5
    ]
    assert_rows(mine_pair_rules(baskets), expected)


def test_pair_counts_are_unchanged_above_broadcast_and_product_list_limits(
    spark, monkeypatch
):
    monkeypatch.setattr("reelmart.mining.baskets._MAX_BROADCAST_BASKETS", 0)
    monkeypatch.setattr("reelmart.mining.baskets._MAX_LISTED_PRODUCTS", 0)
    rows = [
        (str(basket_id), code, 1)
        for basket_id, basket in enumerate(BASKETS)
        for code in basket
    ]
    lines_df = make_df(
        spark, "invoice_number STRING, stock_code STRING, quantity INT", rows
    )
    pair_counts_df = mine_pair_rules(Baskets.of(lines_df, max_ordinary_lines=6)).drop(
        "confidence", "lift"
    )
    assert_rows(
        pair_counts_df,
        [(*pair, n) for pair, n in count_itemsets(BASKETS, 2).items() if n >= 5],
    )


def test_frequent_itemsets_of_every_size(baskets):
    expected = [
        (list(itemset), count, count / len(BASKETS))
        for size in range(2, 15)
        for itemset, count in count_itemsets(BASKETS, size).items()
        if count >= 5
    ]
    assert max(len(row[0]) for row in expected) >= 4
    assert_rows(mine_frequent_itemsets(baskets, min_baskets=5), expected)


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_product_rank(baskets, max_broadcast):
    ranked_df = rank_products(baskets, iterations=3, max_broadcast=max_broadcast)
    assert_rows(ranked_df, compute_page_rank(BASKETS, 3))


def test_product_rank_on_sample_data(spark, archives):
    by_invoice = defaultdict(list)
    for invoice, product in collect_rows(run_sql("basket_items", archives["sample"])):
        by_invoice[invoice].append(product)
    assert_rows(
        queries.product_rank(spark, archives["sample"]),
        compute_page_rank(by_invoice.values(), 20),
    )


def test_tiling_counts_each_pair_once(spark):
    items = [
        (basket_id, product)
        for basket_id, basket in enumerate(BASKETS)
        for product in set(basket)
    ]
    pair_counts_df = count_tiled_pairs(
        make_df(spark, "basket INT, product STRING", items), side=3
    )
    assert_rows(
        pair_counts_df,
        [(*pair, count) for pair, count in count_itemsets(BASKETS, 2).items()],
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_linked_accounts(spark, archives, data):
    accounts_by_contact = defaultdict(set)
    for pair in run_sql("review_log_pairs", archives[data]).to_pylist():
        for column in ("ip", "phone_number"):
            if pair["cid"] is not None and pair[column] is not None:
                accounts_by_contact[column, pair[column]].add(pair["cid"])
    cids = run_sql("flagged_reviews", archives[data])["cid"].drop_null().to_pylist()
    groups = {cid: {cid} for cid in cids}
    for linked in (
        accounts for accounts in accounts_by_contact.values() if len(accounts) <= 20
    ):
        merged = set().union(*map(groups.get, linked))
        groups |= dict.fromkeys(merged, merged)
    expected = [(cid, min(group), len(group)) for cid, group in groups.items()]
    assert_rows(queries.linked_accounts(spark, archives[data]), expected)


def test_link_accounts_ignores_gateway_ips_and_ip_to_phone_matches(spark):
    # Synthetic IP addresses and phone numbers.
    contacts = {
        "a": ("gateway", "1"),
        "b": ("home", "1"),
        "c": ("home", None),
        "d": ("gateway", None),
        "e": ("gateway", "home"),
    }
    reviews_df = make_df(
        spark, schemas.STAGED_REVIEWS, [(cid, cid, 0) for cid in contacts]
    )
    rows = [(cid, *contact) for cid, contact in contacts.items()]
    logs_df = make_df(spark, "id_review STRING, ip STRING, phone_number STRING", rows)
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert_rows(link_accounts(reviews_df, logs_df, max_sharers=2), expected)


def test_hot_key_in_both_feeds_does_not_cause_join_explosion(spark):
    ids_df = spark.range(100_000)
    reviews_df = ids_df.selectExpr(
        "IF(id < 2, 'pair', 'crowded') AS id_review", "STRING(id) AS cid"
    )
    logs_df = reviews_df.selectExpr(
        "id_review", "cid AS ip", "STRING(NULL) AS phone_number"
    )
    groups_df = link_accounts(reviews_df, logs_df)
    assert groups_df.count() == 100_000
    assert_rows(groups_df.filter("group_size > 1"), [("0", "0", 2), ("1", "0", 2)])
