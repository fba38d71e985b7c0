"""Point-in-time matching of captured URLs against blocklists and allowlists, as of fetch time.

A list entry has a `list_name`, a `pattern`, an `action`, an `effective_at` time and an optional
`expires_at`. A pattern is a domain with an optional path, such as `example.com/forum`. It also
matches subdomains and subpaths, on whole domain labels and path segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    shiftright,
    split,
    struct,
    substring_index,
    trim,
    try_url_decode,
    unix_micros,
)

from reelmart.operators.joins import splittable_join
from reelmart.sources.scratch import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
# Matches an optional scheme and user, the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#\\]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\\\s]*)[^/?#\\]*([^?#]*)"
)
# Timestamps are in microseconds, offset so that all are positive. A period is about 13 days.
_ORIGIN = 2**59
_NEVER = 2**60 - 1
_PERIOD_BITS = 40


def extract_host(url: str | Column) -> Column:
    """Return the lowercase host without user, port or outer dots, or an empty string if missing."""
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    return coalesce(btrim(host, lit("*.")), lit(""))


def extract_path_segments(url: str | Column) -> Column:
    """Return the non-empty path segments, percent-decoded and lowercased."""
    path = replace(trim(regexp_extract(url, _URL_PATTERN, 2)), lit("+"), lit("%2B"))
    decoded = lower(coalesce(try_url_decode(path), path, lit("")))
    return array_remove(split(decoded, r"[/\\]"), "")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return `list_name`, `pattern`, `action`, `valid_from` and `valid_to` (null if open-ended).

    A block or allow entry is valid from `effective_at` until it expires or the list's next entry
    for that pattern supersedes it. A remove entry only closes the previous interval. Entries with
    the same timestamp are deduplicated by action priority (block > allow > remove), then by latest
    expiry. Entries without a host, a timestamp or a known action are ignored, and a null list name
    is treated as an empty string.
    """
    pattern = concat_ws("/", extract_host("pattern"), extract_path_segments("pattern"))
    priority = array_position(lit([REMOVE, ALLOW, BLOCK]), col("action"))
    expires = col("expires_at") if "expires_at" in entries.columns else lit(None)
    expires = expires.cast(entries.schema["effective_at"].dataType).alias("expires_at")
    events = (
        entries.filter((extract_host("pattern") != "") & (priority > 0))
        .filter("effective_at IS NOT NULL")
        .groupBy(
            coalesce("list_name", lit("")).alias("list_name"),
            pattern.alias("pattern"),
            shiftright(_to_micros(entries, "effective_at"), _PERIOD_BITS).alias(
                "period"
            ),
            col("effective_at").alias("valid_from"),
        )
        .agg(
            F.max(struct(priority, expires.isNull(), expires, "action")).alias("entry")
        )
    )
    # Partition by period to avoid sorting a pattern's entire history in one window partition.
    key_cols = ["list_name", "pattern"]
    next_period = lead(F.min("valid_from")).over(
        Window.partitionBy(*key_cols).orderBy("period")
    )
    next_period_starts = events.groupBy(*key_cols, "period").agg(
        next_period.alias("next_period_from")
    )
    next_in_period = lead("valid_from").over(
        Window.partitionBy(*key_cols, "period").orderBy("valid_from")
    )
    valid_to = least(coalesce(next_in_period, "next_period_from"), "entry.expires_at")
    return (
        events.join(next_period_starts, [*key_cols, "period"])
        .select(*key_cols, "entry.action", "valid_from", valid_to.alias("valid_to"))
        .filter(f"action != '{REMOVE}' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag and the matching list entry, based on `url` and `fetched_at`.

    The entry is reported as `list_name`, `pattern` and `listed_at`, null if none was active. These
    four columns overwrite any of the same name. The most specific active pattern takes precedence:
    longest domain, then longest path. Ties prefer block over allow, then the lowest list name.
    Intervals are start-inclusive and end-exclusive. All rows are returned, including duplicates;
    rows without a host or a timestamp are not blocked. Timestamps without a zone are read as UTC.

    The as-of join is implemented as an equi-join. Each interval is assigned to the one or two time
    buckets it overlaps, at a scale based on its length. Each capture probes one bucket per scale
    its pattern uses, so it joins to only a few intervals, however long the pattern's history is.
    """
    bucketed_intervals = materialize(
        _bucket_intervals_by_scale(build_validity_intervals(entries))
    )
    scales = bucketed_intervals.groupBy("pattern").agg(
        collect_set("scale").alias("scales")
    )
    max_labels, max_segments = bucketed_intervals.agg(
        F.max("labels"), F.max("segments")
    ).first()

    # Truncate URLs to the maximum pattern depth and look up each distinct (host, path, time) once.
    host = substring_index(extract_host("url"), ".", -(max_labels or 1))
    path = F.slice(extract_path_segments("url"), 1, max_segments or 0)
    fetched_micros = _to_micros(captures, "fetched_at")
    probe = struct(
        host.alias("host"), path.alias("path"), fetched_micros.alias("moment")
    )
    passthrough = captures.drop("blocked", "list_name", "pattern", "listed_at")
    keyed_captures = passthrough.select(
        struct("*").alias("capture"), probe.alias("probe")
    )

    candidates = (
        keyed_captures.select("probe")
        .distinct()
        .withColumn("pattern", explode(_candidate_patterns()))
    )
    bucketed_probes = (
        splittable_join(candidates, scales, ["pattern"])
        .select("probe", "pattern", explode("scales").alias("scale"))
        .withColumn("bucket", expr("shiftright(probe.moment, scale)"))
    )
    is_allowed = (col("action") == ALLOW).alias("allows")
    precedence = -col("labels"), -col("segments"), is_allowed, "list_name"
    matched_rules = (
        bucketed_probes.join(bucketed_intervals, ["pattern", "scale", "bucket"])
        .filter("probe.moment BETWEEN first AND last")
        .groupBy("probe")
        .agg(F.min(struct(*precedence, "pattern", "valid_from")).alias("rule"))
    )
    return splittable_join(keyed_captures, matched_rules, ["probe"], "left").selectExpr(
        "capture.*",
        "nvl(NOT rule.allows, false) AS blocked",
        "rule.list_name",
        "rule.pattern",
        "rule.valid_from AS listed_at",
    )


def _bucket_intervals_by_scale(intervals: DataFrame) -> DataFrame:
    inclusive_end = coalesce(_to_micros(intervals, "valid_to") - 1, lit(_NEVER))
    return (
        intervals.withColumns(
            {"first": _to_micros(intervals, "valid_from"), "last": inclusive_end}
        )
        .selectExpr(
            "*",
            "size(split(substring_index(pattern, '/', 1), '[.]')) AS labels",
            "size(split(pattern, '/')) - 1 AS segments",
            "4 * length(hex(last - first)) AS scale",
        )
        .withColumn(
            "bucket",
            expr(
                "explode(sequence(shiftright(first, scale), shiftright(last, scale)))"
            ),
        )
    )


def _candidate_patterns() -> Column:
    """Return all patterns that could match `probe`: each domain suffix with each path prefix."""
    return expr(
        """flatten(transform(sequence(1, size(split(probe.host, '[.]'))), labels ->
            transform(sequence(0, size(probe.path)), segments -> concat_ws(
                '/', substring_index(probe.host, '.', -labels), slice(probe.path, 1, segments)
            ))
        ))"""
    )


def _to_micros(df: DataFrame, column: str) -> Column:
    if dict(df.dtypes)[column] == "timestamp":
        return unix_micros(column) + _ORIGIN
    diff_args = f"TIMESTAMP_NTZ '1970-01-01', CAST({column} AS timestamp_ntz)"
    return expr(f"timestampdiff(MICROSECOND, {diff_args})") + _ORIGIN
