"""Extract fields and element paths from the XML documents in session logs.

`from_xml` is unsuitable: it ignores namespaces, returns markup for mixed content and stops
reading at the end of the root element. Arrow UDFs are used instead. Most documents follow the
collector's standard flat layout, which a single vectorized regex validates and parses; only the
rest fall back to a full XML parser.

The Arrow UDFs are local closures, so this package does not have to be installed on executors.
"""

import re
from collections import Counter
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    make_valid_utf8,
    regexp_replace,
)
from pyspark.sql.types import ArrayType

from reelmart.functions.dates import parse_log_date
from reelmart.schemas import BIGINT, STRING, struct

# Child tags of <log> in their standard order, mapped to output column names.
FIELD_COLUMNS = {
    "logDate": "date_text",
    "device": "device",
    "location": "location",
    "os": "os",
    "ipAddress": "ip",
    "phoneNumber": "phone_number",
}

# Literal text: no markup, entity references, control characters or invalid XML characters.
_TEXT_PATTERN = r"[^<>&\x00-\x1f\x{fffe}\x{ffff}]*"
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_STANDARD_LAYOUT_PATTERN = _WHITESPACE_PATTERN.join(
    [
        r'\A(?:<\?xml version="1\.0" encoding="UTF-8"\?>)?',
        "<reviewlog>",
        "<log>",
        *[
            f"(?:<{tag}>(?P<{column}>{_TEXT_PATTERN})</{tag}>)?"
            for tag, column in FIELD_COLUMNS.items()
        ],
        "</log>",
        "</reviewlog>",
        r"\z",
    ]
)


def parse_log_fields(document: Column) -> Column:
    """Parse a document into a struct of `FIELD_COLUMNS` strings, or null if it is malformed."""

    def parse_document(xml: str | None) -> dict[str, str | None] | None:
        try:
            entries = ElementTree.fromstring(xml or "").findall("log")
        except ElementTree.ParseError:
            return None
        text_by_tag = {}
        for entry in entries:
            for field in entry:
                text_by_tag.setdefault(field.tag, field.text)
        return {column: text_by_tag.get(tag) for tag, column in FIELD_COLUMNS.items()}

    def parse_logs(documents: pa.Array) -> pa.Array:
        matched = pc.extract_regex(documents, _STANDARD_LAYOUT_PATTERN)
        unmatched_idx = pc.indices_nonzero(matched.is_null())
        parsed = pa.array(
            [parse_document(xml) for xml in documents.take(unmatched_idx).to_pylist()],
            matched.type,
        )
        result_idx = np.arange(len(matched))
        result_idx[unmatched_idx.to_numpy()] = len(matched) + np.arange(len(parsed))
        return pa.concat_arrays([matched, parsed]).take(result_idx)

    return_type = struct(**dict.fromkeys(FIELD_COLUMNS.values(), STRING))
    return arrow_udf(parse_logs, return_type)(make_valid_utf8(document))


def with_log_fields(logs: DataFrame) -> DataFrame:
    """Parse the `log` column and add `well_formed`, `log_date` and the `FIELD_COLUMNS` columns.

    Each field is the untrimmed leading text of the first element at its path below the root,
    regardless of the root tag. It is null if that element is missing or empty, or if the
    document is malformed.
    """
    field_exprs = [
        f"nullif(_fields.{column}, '') AS {column}" for column in FIELD_COLUMNS.values()
    ]
    # Explode a single-element array to block predicate pushdown, which would parse the XML again.
    return (
        logs.withColumn("_fields", explode(array(parse_log_fields(col("log")))))
        .selectExpr(
            "* EXCEPT (_fields)", "_fields IS NOT NULL AS well_formed", *field_exprs
        )
        .withColumn("log_date", parse_log_date(col("date_text")))
    )


def mask_leaf_text(document: Column) -> Column:
    """Replace plain text in leaf elements with `x`.

    Elements, emptiness and well-formedness are preserved, so structure can be profiled from the
    few distinct masked documents instead of from every document.
    """
    # Quotes, dashes and percent signs could end an attribute, a comment or a declaration.
    safe_chars = re.escape(
        "".join(sorted(set(map(chr, range(32, 127))) - set("<>&\"'%-")))
    )
    return regexp_replace(
        document, rf">(?:[{safe_chars}\xa0-\ud7ff]++|-(?!-))++</", ">x</"
    )


def element_paths(document: Column) -> Column:
    """Count `elements` and `empty_elements` per path below the root; return null if malformed."""
    entry_type = pa.struct(
        {"path": pa.string(), "elements": pa.int64(), "empty_elements": pa.int64()}
    )

    def count_elements(xml: str) -> list[tuple[str, int, int]] | None:
        try:
            stack = [("", child) for child in ElementTree.fromstring(xml)]
        except ElementTree.ParseError:
            return None
        element_counts = Counter()
        empty_counts = Counter()
        while stack:
            parent_path, element = stack.pop()
            path = parent_path + element.tag.rpartition("}")[2]
            element_counts[path] += 1
            empty_counts[path] += len(element) == 0 and not element.text
            stack.extend((f"{path}/", child) for child in element)
        return [
            (path, count, empty_counts[path]) for path, count in element_counts.items()
        ]

    def list_paths(documents: pa.Array) -> pa.Array:
        path_counts = [
            count_elements(xml) if xml else None for xml in documents.to_pylist()
        ]
        return pa.array(path_counts, pa.list_(entry_type))

    return_type = ArrayType(struct(path=STRING, elements=BIGINT, empty_elements=BIGINT))
    return arrow_udf(list_paths, return_type)(make_valid_utf8(document))
