"""Captures are flagged using the blocklist entries active at fetch time. All lists are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

from reelmart.llm.urls import flag_blocked_captures, build_validity_intervals


def day(number: float | None) -> datetime | None:
    return None if number is None else datetime(1969, 6, 1) + timedelta(days=number)


def entries(spark, rows):
    schema = "list_name string, pattern string, action string"
    timestamp_fields = "effective_at timestamp_ntz, expires_at timestamp_ntz"
    return spark.createDataFrame(
        [(*row[:3], *map(day, row[3:])) for row in rows],
        f"{schema}, {timestamp_fields}",
    )


def make_captures_df(spark, rows):
    timestamped_rows = [(url, day(fetch_day)) for url, fetch_day in rows]
    df = spark.createDataFrame(timestamped_rows, "url string, fetched_at timestamp_ntz")
    return df.selectExpr("*", "'extra' AS probe", "'old' AS blocked")


def brute_force_is_blocked(entry_rows: list[tuple], url: str, fetch_day: int) -> bool:
    latest_entries = {}
    for list_name, pattern, action, start, end in entry_rows:
        if start <= fetch_day:
            entry = (
                start,
                ["remove", "allow", "block"].index(action),
                1e9 if end is None else end,
            )
            latest_entries[list_name, pattern] = max(
                entry, latest_entries.get((list_name, pattern), entry)
            )
    host, *path = url.split("/")
    active_matches = [(0, 0, False)]
    for (_, pattern), (_, action, end) in latest_entries.items():
        domain, *prefix = pattern.split("/")
        is_match = f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix
        if is_match and action and fetch_day < end:
            active_matches.append((len(domain), len(prefix), action == 2))
    return max(active_matches)[2]


def test_builds_validity_intervals_from_entries(spark):
    entry_rows = [
        ("a", "*.Example.com/", "block", 0, None),
        ("a", "example.com", "block", 0, 3),
        ("a", "example.com", "remove", 0, None),
        ("a", "https://example.com", "remove", 100, None),
        ("a", "example.com", "allow", 101, 500),
        ("a", "example.com", "block", 102, 103),
        (None, "example.com/A//b", "block", 7, None),
        ("a", "late.example", "block", 9, 8),
        ("a", None, "block", 1, None),
        ("a", "example.com", None, 1, None),
        ("a", "example.com", "block", None, None),
    ]
    assert sorted(build_validity_intervals(entries(spark, entry_rows)).collect()) == [
        ("", "example.com/a/b", "block", day(7), None),
        ("a", "example.com", "allow", day(101), day(102)),
        ("a", "example.com", "block", day(0), day(100)),
        ("a", "example.com", "block", day(102), day(103)),
    ]


def test_long_random_histories_match_brute_force(spark):
    rng = random.Random(0)
    hosts = ["a.example", "m.a.example", "ma.example", "x.m.a.example"]
    urls = [host + path for host in hosts for path in ("", "/p", "/p/q", "/pq")]
    entry_rows = []
    for _ in range(600):
        start = rng.randrange(400)
        end = rng.choice([None, start + 1e-6, start + 1, start + 90])
        action = rng.choice(["block", "allow", "remove", "remove"])
        entry_rows.append((rng.choice("xy"), rng.choice(urls[:10]), action, start, end))
    captures = [(rng.choice(urls), rng.randrange(-5, 600)) for _ in range(1_500)]
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures), entries(spark, entry_rows)
    )
    expected = [
        (url, day(fetch_day), brute_force_is_blocked(entry_rows, url, fetch_day))
        for url, fetch_day in captures
    ]
    assert Counter(
        flagged_df.select("url", "fetched_at", "blocked").collect()
    ) == Counter(expected)


def test_url_normalization_match_boundaries_and_malformed_captures(spark):
    blocked = [
        ("HTTPS://user@WWW.Bad.Example.:8080/%46orum/x?y#z", 1),
        (" //bad.example\\forum ", 1.5),
        ("bad.example/forum/" + "deep/" * 20_000, 1),
    ]
    allowed = [
        ("bad.example/forum", 2),
        ("bad.example/forum", None),
        ("https://bad.example/forums", 1),
        ("https://notbad.example/forum", 1),
        ("https://bad.example@good.example/forum", 1),
        ("https://good.example/?next=bad.example/forum", 1),
        *[(url, 1) for url in (None, "", "%zz /%zz", "http://[::1]:80/")],
    ]
    entries_df = entries(spark, [("abuse", "bad.example/forum", "block", 1, 2)])
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, (blocked + allowed) * 2), entries_df
    )
    expected = [
        (url, day(fetch_day), "extra", True, "abuse", "bad.example/forum", day(1))
        for url, fetch_day in blocked
    ]
    expected += [
        (url, day(fetch_day), "extra", False, None, None, None)
        for url, fetch_day in allowed
    ]
    assert Counter(map(tuple, flagged_df.collect())) == Counter(expected * 2)


def test_empty_tables(spark):
    entries_df = entries(spark, [("a", "a.example", "block", 0, None)]).drop(
        "expires_at"
    )
    assert (
        flag_blocked_captures(make_captures_df(spark, []), entries_df).collect() == []
    )
    (row,) = flag_blocked_captures(
        make_captures_df(spark, [("a.example", 1)]), entries(spark, [])
    ).collect()
    assert row.blocked is False
