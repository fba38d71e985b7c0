"""Session log quality checks: validation, XML element profiling and spelling variants."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    inline,
    trim,
    unix_date,
    when,
)

from reelmart import schemas
from reelmart.functions.session_xml import (
    element_paths,
    mask_leaf_text,
    with_log_fields,
)
from reelmart.operators.pairing import count_logs
from reelmart.operators.ranking import most_frequent
from reelmart.plans.dimensions import TEXT_DIMENSIONS, unpivot_members
from reelmart.sources.store import Store

ACCEPTED_TABLE = "logs_accepted"
QUARANTINE_TABLE = "logs_quarantine"

# Conditions that exclude a log from the fact table. The first match is the rejection reason.
FAILURE_CONDITIONS = {
    "no_id": "id_review IS NULL",
    "no_document": "log IS NULL OR log = ''",
    "malformed_xml": "NOT well_formed",
    "no_date": "date_text IS NULL",
    "bad_date": "log_date IS NULL",
    "no_device": "device IS NULL",
    "no_location": "location IS NULL",
    "no_os": "os IS NULL",
}


def validate_logs(logs: DataFrame) -> DataFrame:
    """Add the parsed fields and a rejection `reason` (null if valid) to the raw logs."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in FAILURE_CONDITIONS.items()
    )
    return with_log_fields(logs).selectExpr("*", f"CASE {cases} END AS reason")


def quarantine_logs(logs: DataFrame, store: Store) -> DataFrame:
    """Write each landed log to the accepted or quarantine table and return the quarantined rows."""
    is_invalid = col("reason").isNotNull()
    store.publish_split(
        validate_logs(logs).withColumn("log", when(is_invalid, col("log"))),
        when(is_invalid, QUARANTINE_TABLE).otherwise(ACCEPTED_TABLE),
        {
            ACCEPTED_TABLE: [*schemas.STAGED_LOGS.names, "landed_at"],
            QUARANTINE_TABLE: [*schemas.LANDED_LOGS.names, "reason"],
        },
    )
    return store.read(QUARANTINE_TABLE)


def count_elements(logs: DataFrame) -> DataFrame:
    """Count occurrences, repeats and empty elements per XML path in the well-formed logs.

    Documents are grouped by XML structure first, so each distinct layout is parsed only once.
    """
    layouts = logs.groupBy(mask_leaf_text(col("log")).alias("layout")).agg(
        count("*").alias("logs"), F.min("landed_at").alias("landed_at")
    )
    paths = layouts.select("logs", "landed_at", inline(element_paths(col("layout"))))
    return paths.groupBy("path").agg(
        expr("sum(logs) AS documents"),
        expr("sum(logs * elements) AS elements"),
        expr("sum(IF(elements > 1, logs, 0)) AS repeated_in"),
        expr("sum(logs * empty_elements) AS empty_elements"),
        expr("min(landed_at) AS first_landed_at"),
    )


def find_spelling_variants(staged_logs: DataFrame) -> DataFrame:
    """Find dimension members that differ from each other only in case, padding or Unicode form.

    `preferred` is the most frequent spelling in each group. Only distinct members are normalized.
    """
    members = count_logs(
        unpivot_members(staged_logs, dimensions=TEXT_DIMENSIONS), "dimension", "member"
    )
    variant_window = Window.partitionBy("dimension", "folded")
    return (
        members.withColumn("folded", _normalize_spelling(col("member")))
        .select(
            *members.columns,
            most_frequent("logs", "member")
            .over(variant_window)["member"]
            .alias("preferred"),
            count("*").over(variant_window).alias("spellings"),
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def count_epoch_days(staged_logs: DataFrame) -> DataFrame:
    """Count logs per date, round-tripping each date through days since 1970-01-01."""
    daily_counts = staged_logs.groupBy(unix_date("log_date").alias("epoch_day")).count()
    return daily_counts.selectExpr(
        "epoch_day", "date_from_unix_date(epoch_day) AS log_date", "count AS logs"
    )


def _normalize_spelling(member: Column) -> Column:
    """Trim, NFC-normalize and lowercase. Uses a UDF because Spark lacks Unicode normalization."""

    def normalize_batch(members: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFC", text).lower() for text in members.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return arrow_udf(normalize_batch, schemas.STRING)(trim(member))
