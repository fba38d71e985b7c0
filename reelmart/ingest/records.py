"""Parsing of delivered CSV files into typed records, each accepted or rejected with a reason.

Each file is read as one row and split independently, so an unbalanced quote cannot affect another
file. Records are shuffled only if there are too few files to use every core.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from reelmart import schemas
from reelmart.operators.partitions import spread
from reelmart.sources.archive import LOG_FEED, PURCHASE_FEED, REVIEW_FEED
from reelmart.sources.csv_feeds import DIALECT, to_string_schema
from reelmart.sources.store import Store

FEED_SCHEMAS = {
    REVIEW_FEED: schemas.RAW_REVIEWS,
    LOG_FEED: schemas.RAW_LOGS,
    PURCHASE_FEED: schemas.RAW_PURCHASES,
}

WRONG_FIELD_COUNT = "wrong_field_count"
UNREADABLE_VALUES = "unreadable_values"
QUARANTINE_SCHEMA = schemas.struct(
    schemas.FILE_ID,
    record_number=schemas.INT,
    record=schemas.STRING,
    reason=schemas.STRING,
)

# Matches everything up to the next unquoted LF or CRLF.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
# Required format for each type. A cast alone would also accept `1d` or a date without a time.
_PATTERNS_BY_TYPE = {
    schemas.INT: r"[+-]?\d++",
    schemas.DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    schemas.TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files matching `<input_dir>/<feed>/*.csv`, one row per file.

    `file_id` is a hash of the feed and file name, so it is stable if the directory is moved.
    """
    relative_path = substring_index("_metadata.file_path", "/", -2)
    reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    return reader.text(input_dir, wholetext=True).select(
        xxhash64(relative_path).alias("file_id"),
        substring_index(relative_path, "/", 1).alias("feed"),
        col("value").alias("csv_text"),
    )


def split_records(files: DataFrame, feed: str) -> DataFrame:
    """Split one feed's files into records numbered from 1, skipping headers and empty lines."""
    text = ltrim("csv_text", lit("\N{BYTE ORDER MARK}"))
    records = posexplode(regexp_extract_all(text, lit(_RECORD_PATTERN), 0))
    return (
        files.filter(col("feed") == feed)
        .select("file_id", records.alias("record_number", "record"))
        .filter("record_number > 0")
    )


def validate_records(records: DataFrame, feed: str) -> DataFrame:
    """Parse and validate records, returning the `QUARANTINE_SCHEMA` columns, then the feed's.

    `reason` is null for a valid record. Fields are positional and untrimmed. Empty fields,
    quoted or not, become null.
    """
    schema = FEED_SCHEMAS[feed]
    csv_schema = schemas.struct(to_string_schema(schema), _misfit=schemas.STRING)
    options = {**DIALECT, "columnNameOfCorruptRecord": "_misfit"}
    fields = from_csv("record", csv_schema.simpleString(), options)
    # The single-row generator blocks predicate pushdown, which would parse each record again.
    parsed = records.select("*", inline(array(fields)))

    typed_columns = {
        field.name: _cast_field(field)
        for field in schema
        if field.dataType != schemas.STRING
    }
    reason = when(col("_misfit").isNotNull(), WRONG_FIELD_COUNT)
    for name, value in typed_columns.items():
        reason = reason.when(col(name).isNotNull() & value.isNull(), UNREADABLE_VALUES)
    validated = parsed.withColumns({"reason": reason, **typed_columns})
    return validated.select(*QUARANTINE_SCHEMA.names, *schema.names)


def get_valid_records(judged: DataFrame) -> DataFrame:
    """Return `file_id` and the feed's columns for the records that passed validation."""
    return judged.filter("reason IS NULL").drop("record_number", "record", "reason")


def rejected(judged: DataFrame) -> DataFrame:
    """Return the quarantine rows for the records that failed validation."""
    return judged.filter("reason IS NOT NULL").select(*QUARANTINE_SCHEMA.names)


def parse_files(files: DataFrame, feed: str, store: Store) -> DataFrame:
    """Write one feed's records to `<feed>_records` and `<feed>_quarantine`; return the former."""
    records_table = f"{feed}_records"
    quarantine_table = f"{feed}_quarantine"
    is_invalid = col("reason").isNotNull()
    validated = validate_records(spread(split_records(files, feed)), feed)
    store.publish_split(
        validated.withColumn("record", when(is_invalid, col("record"))),
        when(is_invalid, quarantine_table).otherwise(records_table),
        {
            records_table: ["file_id", *FEED_SCHEMAS[feed].names],
            quarantine_table: QUARANTINE_SCHEMA.names,
        },
    )
    return store.read(records_table)


def _cast_field(field: StructField) -> Column:
    text = col(field.name)
    return when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[field.dataType]}\z"),
        text.try_cast(field.dataType),
    )
