"""Extract the main text of web pages by consensus among the pages of each host.

Scoring a page in isolation is unreliable: its article may be shorter than an unnamed box beside it.
Pages of a host share templates, so each page scores its containers and votes for the DOM path of
the best one. All pages are then re-extracted using the winning paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    xxhash64,
)

from reelmart.llm.markup import Page
from reelmart.llm.texts import map_texts, sanitize_text
from reelmart.llm.urls import extract_host
from reelmart.operators.joins import broadcast_if_small, splittable_join
from reelmart.operators.partitions import spread
from reelmart.operators.ranking import get_top_n_per_group
from reelmart.sources.scratch import materialize

MIN_VOTES = 2
# To win, a path must score highest on at least this fraction of the pages that contain it.
MIN_WIN_SHARE = 0.3
# A box's text is boilerplate only if it appears alongside at least this many distinct articles,
# and the texts at its path also do so on average.
PAGES_PER_FIXED_TEXT = 4
# Maximum paths collected into one row per host. Larger hosts fall back to per-page lookups.
PATHS_PER_ROW = 64
# This many host rows take at most about 100 MB of memory.
MAX_BROADCAST_HOSTS = 150_000

_PATH_VOTES_TYPE = pa.list_(
    pa.struct(
        dict(
            key=pa.int64(),
            won=pa.bool_(),
            box=pa.int64(),
            story=pa.int64(),
            share=pa.float64(),
        )
    )
)


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """Return the `host` and `key` of every winning path and every boilerplate box (`is_fixed`).

    A boilerplate box's key hashes both its text and its path, so different text at the same path is
    kept. Text that usually makes up most of its page's best container is never boilerplate, however
    often it repeats. If a page has several winning paths, the one with the lowest `doubt` is used.
    Pages without a host do not vote.
    """
    vote_fields = "key: long, won: boolean, box: long, story: long, share: double"
    text_stats_df = materialize(
        spread(
            pages.select(extract_host("url").alias("host"), "html").filter("host != ''")
        )
        .select(
            "host",
            inline(
                map_texts(_compute_batch_votes, f"array<struct<{vote_fields}>>", "html")
            ),
        )
        .groupBy("host", "key", "box")
        .agg(
            count_if("won").alias("votes"),
            count("*").alias("seen"),
            count_distinct("story").alias("stories"),
            expr("count_if(share < 0.5) > count_if(share >= 0.5) AS is_minor"),
        )
    ).withColumn("repeats", col("stories") >= PAGES_PER_FIXED_TEXT)
    path_stats_df = text_stats_df.groupBy("host", "key").agg(
        expr("sum(IF(repeats, 0, votes)) AS votes"),
        F.sum("seen").alias("seen"),
        expr(f"count(box) * {PAGES_PER_FIXED_TEXT} <= sum(stories) AS in_template"),
    )
    winners_df = path_stats_df.filter(
        f"votes >= greatest({MIN_VOTES}, {MIN_WIN_SHARE} * seen)"
    ).selectExpr("host", "key", "false AS is_fixed", "1 - votes / (seen + 1) AS doubt")
    template_paths_df = path_stats_df.filter("in_template").select("host", "key")
    boilerplate_df = splittable_join(
        text_stats_df.filter("repeats AND is_minor"), template_paths_df, ["host", "key"]
    )
    return winners_df.union(boilerplate_df.selectExpr("host", "box", "true", "1D"))


def extract_main_text(
    pages: DataFrame,
    paths_df: DataFrame | None = None,
    paths_per_row: int = PATHS_PER_ROW,
) -> DataFrame:
    """Extract the main text from each page's full `html`.

    Returns `page_id`, `url`, `text`, its container's `path`, and `by_consensus`.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are
    removed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined by newlines; `<br>` ends a block. Pass `paths_df` to reuse the output of
    `vote_on_paths`. All of a host's paths are used: `paths_per_row` only affects the query plan.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty HTML produces empty text. A page with no host, or with none of its host's winning paths,
    falls back to its own best container. If that container holds several unnamed containers at the
    winning path, their lowest common ancestor is used. Other columns are ignored.
    """
    paths_df = materialize(vote_on_paths(pages) if paths_df is None else paths_df)
    pages_with_host_df = pages.select(
        col("page_id").cast("long"),
        "url",
        extract_host("url").alias("host"),
        sanitize_text("html").alias("html"),
    )
    return _with_host_paths(
        spread(pages_with_host_df), paths_df, paths_per_row
    ).mapInArrow(
        _extract_batches,
        "page_id long, url string, text string, path string, by_consensus boolean",
    )


def _with_host_paths(
    pages: DataFrame, paths_df: DataFrame, paths_per_row: int
) -> DataFrame:
    """Add `winners` and `fixed` arrays covering at least the host's paths found in each page."""
    capped_paths_df = get_top_n_per_group(
        paths_df, ["host"], ["key"], paths_per_row + 1
    )
    host_paths_df = broadcast_if_small(
        _collect_path_keys(capped_paths_df, "host"), MAX_BROADCAST_HOSTS
    )
    exceeds_limit = (array_size(concat("winners", "fixed")) > paths_per_row).eqNullSafe(
        True
    )
    joined_df = pages.join(host_paths_df, "host", "left")
    if host_paths_df.filter(exceeds_limit).isEmpty():
        return joined_df
    overflow_df = joined_df.filter(exceeds_limit).select(*pages.columns)
    return joined_df.filter(~exceeds_limit).unionByName(
        _with_page_paths(overflow_df, paths_df)
    )


def _with_page_paths(pages: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Look up each page's individual path and box keys, once per distinct host and layout."""
    keys = map_texts(_candidate_keys, "array<long>", "html")
    keyed_df = materialize(pages.withColumn("keys", keys)).withColumn(
        "layout", xxhash64("keys")
    )
    lookup_keys_df = keyed_df.select(
        "host", "layout", explode("keys").alias("key")
    ).distinct()
    layout_paths_df = _collect_path_keys(
        splittable_join(lookup_keys_df, paths_df, ["host", "key"]), "host", "layout"
    )
    return splittable_join(
        keyed_df.drop("keys"), layout_paths_df, ["host", "layout"], "left"
    ).drop("layout")


def _collect_path_keys(paths_df: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each group's keys into `winners` (most confident first) and `fixed` (boilerplate)."""
    return paths_df.groupBy(*group_cols).agg(
        expr(
            "sort_array(collect_list(IF(is_fixed, NULL, struct(doubt, key)))).key AS winners"
        ),
        expr("sort_array(collect_list(IF(is_fixed, key, NULL))) AS fixed"),
    )


def _candidate_keys(pages: list[str]) -> pa.Array:
    keys = [
        sorted([*_candidate_indices_by_key(page), *page.boxes().values()])
        for page in map(Page, pages)
    ]
    return pa.array(keys, pa.list_(pa.int64()))


def _candidate_indices_by_key(page: Page) -> dict[int, int]:
    return {page.containers[idx].key: idx for idx in page.candidates()}


def _compute_batch_votes(pages: list[str]) -> pa.Array:
    return pa.array(
        [_compute_page_votes(Page(html)) for html in pages], _PATH_VOTES_TYPE
    )


def _compute_page_votes(page: Page) -> list[tuple]:
    """Return a (key, won, box, story, share) tuple for each candidate path that has text.

    `won` marks the best container's path, and `share` is the path's fraction of that container's
    text. Only boxes can be boilerplate, so only they carry hashes of their own text (`box`) and of
    the adjacent article (`story`).
    """
    best_idx, boxes = page.best(), page.boxes()
    article_hashes = page.stories_beside(boxes, best_idx)
    text_fractions = page.shares(best_idx)
    candidates = map(page.containers.__getitem__, page.candidates())
    return [
        (
            key,
            key == page.containers[best_idx].key,
            boxes.get(key),
            article_hashes.get(key),
            text_fractions.get(key),
        )
        for key in {container.key for container in candidates if container.chars}
    ]


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(
            batch["html"], batch["winners"].to_pylist(), batch["fixed"].to_pylist()
        )
        results = [
            _extract_main_content(Page(html.as_py()), winners or [], boilerplate or [])
            for html, winners, boilerplate in rows
        ]
        yield pa.record_batch(
            [batch["page_id"], batch["url"], *map(pa.array, zip(*results))],
            ["page_id", "url", "text", "path", "by_consensus"],
        )


def _extract_main_content(
    page: Page, winners: list[int], boilerplate: list[int]
) -> tuple[str, str, bool]:
    """Return the main text, its container's path, and whether host consensus selected it."""
    indices_by_key = _candidate_indices_by_key(page)
    best_idx = page.best()
    if page.containers[best_idx].is_article and page.containers[best_idx].has_title:
        # Don't let consensus override an explicitly marked, titled article with an untitled box.
        titled_keys = {
            container.key for container in page.containers if container.has_title
        }
        winners = [key for key in winners if key in titled_keys]
    consensus_idx = next(
        (indices_by_key[key] for key in winners if key in indices_by_key), None
    )
    boilerplate_hashes = set(boilerplate)
    excluded_keys = {
        key for key, box_hash in page.boxes().items() if box_hash in boilerplate_hashes
    }
    selected_idx = best_idx if consensus_idx is None else consensus_idx
    key = page.containers[selected_idx].key
    if (ancestor_idx := page.around_parts(key, best_idx)) is not None:
        # This page splits its content across several containers; the host's other pages use one.
        return (
            page.text_in({ancestor_idx}, excluded_keys),
            page.path(ancestor_idx),
            False,
        )
    return (
        page.text(key, excluded_keys),
        page.path(selected_idx),
        consensus_idx is not None,
    )
