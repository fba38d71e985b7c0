"""Read and write the three feeds as CSV with a header row, mapping columns by position."""

import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    raise_error,
    struct,
    to_timestamp_ntz,
    when,
)
from pyspark.sql.types import StructField, StructType

from reelmart import schemas
from reelmart.sources.csv_blocks import BYTE_ORDER_MARK, Block, parse_blocks

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
DIALECT = {
    "quote": '"',
    "escape": '"',
    # Left at its default, this makes the parser drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null markers commonly written by spreadsheets, databases and C libraries.
COMMON_NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WELL_FORMED_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'
_WELL_FORMED_BLOCK_PATTERN = (
    rf"\A(?:{_WELL_FORMED_FIELD_PATTERN}[,\r\n])*{_WELL_FORMED_FIELD_PATTERN}\z"
)
# Match a quoted field or an unquoted one (a leading quote must close on its line), then a separator.
_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]++|"")*+)"|((?:"(?:[^"\r\n]++|"")*+"|(?!"))[^,\r\n]*+))(,|[\r\n]++|\Z)'
)
_HEADER_PATTERN = re.compile(rb'[\r\n]*+(?:"[^"\n]*+"|[^"\r\n])*+(?:[\r\n]++|\Z)')


@dataclass(frozen=True)
class CsvSettings:
    """CSV read options for a feed.

    Fields matching `null_markers`, quoted or not, are read as null, as are unquoted empty fields.
    Timestamps are parsed as ISO 8601 unless `timestamp_format` is set. Files larger than
    `whole_file_bytes` are split across tasks. If no field contains a line break, disable
    `multiline` to save a pass over those files.
    """

    null_markers: Sequence[str] = ()
    timestamp_format: str | None = None
    multiline: bool = True
    whole_file_bytes: int = 8 << 20


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all of type string."""
    return schemas.struct(**dict.fromkeys(schema.names, schemas.STRING))


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    settings: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Read a CSV file, folder or glob using the declared schema."""
    return convert_fields(read_fields(spark, path, schema, settings), schema, settings)


def read_fields(
    spark: SparkSession,
    path: str,
    schema: StructType,
    settings: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Read all fields as raw strings, preserving line breaks. The header must be a single line.

    An unclosed quote fails the job. For an all-string schema, short records are padded and long
    ones are truncated. For a typed schema, either would misalign values, so the job fails.
    """
    column_names = schema.names
    allow_ragged_rows = schema == to_string_schema(schema)

    def parse(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for file, text, is_first_block in blocks:
            try:
                records = _strip_header(text) if is_first_block else text
                yield from _parse_block(
                    records, column_names, allow_ragged_rows
                ).to_batches()
            except ValueError as error:
                raise ValueError(f"{error} in {file}") from None

    return parse_blocks(
        spark,
        path,
        parse,
        to_string_schema(schema),
        settings.whole_file_bytes,
        settings.multiline,
    )


def convert_fields(
    raw_df: DataFrame, schema: StructType, settings: CsvSettings
) -> DataFrame:
    """Cast the output of `read_fields` to the declared types. An invalid value fails the job."""
    typed_struct = struct(
        *[_convert_field(field, settings).alias(field.name) for field in schema]
    )
    extra_columns = [name for name in raw_df.columns if name not in schema.names]
    # The single-row generator blocks predicate pushdown, so rows filtered later are still validated.
    return raw_df.select(inline_outer(array(typed_struct)), *extra_columns)


def write_feed(df: DataFrame, path: str, schema: StructType) -> None:
    """Write the columns of `schema` as CSV files that round-trip through `read_feed`."""
    string_df = df.selectExpr(*[f"CAST({name} AS STRING)" for name in schema.names])
    string_df.write.options(**DIALECT).csv(path, header=True)


def _strip_header(text: bytes) -> bytes:
    text = text.removeprefix(BYTE_ORDER_MARK)
    if not (header := _HEADER_PATTERN.match(text)):
        raise ValueError("a quote never closes in the header")
    return text[header.end() :]


def _parse_block(
    records: bytes, column_names: list[str], allow_ragged_rows: bool
) -> pa.Table:
    """Parse a block with Arrow if it is well-formed, falling back to field-by-field parsing."""
    if pc.match_substring_regex(records, _WELL_FORMED_BLOCK_PATTERN).as_py():
        with suppress(pa.ArrowInvalid):
            return csv.read_csv(
                # Prepend a newline so Arrow does not strip a byte order mark from the first field.
                pa.BufferReader(b"\n" + records),
                csv.ReadOptions(
                    use_threads=False,
                    column_names=column_names,
                    block_size=len(records) + 2,
                ),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(
                    column_types=dict.fromkeys(column_names, pa.string()),
                    null_values=[""],
                    strings_can_be_null=True,
                    quoted_strings_can_be_null=False,
                ),
            )
    rows = list(_records(records.decode(errors="replace").lstrip("\r\n")))
    if not allow_ragged_rows and (
        ragged_row := next((row for row in rows if len(row) != len(column_names)), None)
    ):
        raise ValueError(
            f"{len(ragged_row)} fields instead of {len(column_names)} at {ragged_row[0]!r}"
        )
    schema = pa.schema(dict.fromkeys(column_names, pa.string()))
    return pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows], schema)


def _records(text: str) -> Iterator[list[str | None]]:
    offset, fields = 0, []
    while offset < len(text) or fields:
        if not (field_match := _FIELD_PATTERN.match(text, offset)):
            raise ValueError(f"a quote never closes at {text[offset : offset + 40]!r}")
        quoted, unquoted, separator = field_match.groups()
        fields.append(unquoted or None if quoted is None else quoted.replace('""', '"'))
        offset = field_match.end()
        if separator != ",":
            yield fields
            fields = []


def _convert_field(field: StructField, settings: CsvSettings) -> Column:
    raw_value = col(field.name)
    if settings.null_markers:
        raw_value = when(~raw_value.isin(*settings.null_markers), raw_value)
    if field.dataType == schemas.STRING:
        return raw_value
    if settings.timestamp_format and field.dataType == schemas.TIMESTAMP:
        parsed_value = to_timestamp_ntz(raw_value, lit(settings.timestamp_format))
    else:
        parsed_value = raw_value.try_cast(field.dataType)
    parse_error = raise_error(concat(lit(f"unreadable {field.name}: "), raw_value))
    return when(raw_value != "", coalesce(parsed_value, parse_error))
