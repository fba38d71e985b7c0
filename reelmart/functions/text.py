"""Tokenization and keyword matching for reviews.

Text is lowercased and split on ASCII whitespace. Punctuation stays attached, so `good!` does
not match `good`, and other Unicode spaces do not separate tokens.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    size,
    split,
    unhex,
    when,
)

# The token that marks a review as positive.
KEYWORD = "good"
# Token delimiters, equivalent to `\s` in a Java regex.
WHITESPACE = " \t\n\v\f\r"


def _split_on_whitespace(text: Column) -> Column:
    # Splitting on one literal character is much cheaper than splitting on a character class.
    return split(regexp_replace(lower(text), r"[\t-\r]", " "), " ")


def tokens(text: Column) -> Column:
    """Tokenize text, keeping all but trailing empty tokens. Empty text yields one empty token."""
    trimmed = rtrim(text, lit(WHITESPACE))
    is_whitespace = text.rlike(r"\A\s++\z")
    return when(is_whitespace, array().cast("array<string>")).otherwise(
        _split_on_whitespace(trimmed)
    )


def words(text: Column) -> Column:
    """Return the non-empty tokens in order."""
    return array_remove(_split_on_whitespace(text), "")


def bare_words(text: Column) -> Column:
    """Extract words without markup or punctuation for model input. Null yields an empty array."""
    plain_text = regexp_replace(
        lower(coalesce(text, lit(""))), r"</?[a-z]++\s*+/?>", " "
    )
    return regexp_extract_all(plain_text, lit(r"[\p{L}\p{M}\d]++(?:'\p{L}++)?"), 0)


def ahead(token_list: Column, offset: Column | int) -> Column:
    """Drop the first `offset` tokens. Zip with the original array to look ahead by `offset`."""
    return F.slice(token_list, lit(offset) + 1, size(token_list))


def filter_stop_words(token_list: Column, stop_words: Collection[str]) -> Column:
    """Remove the given lowercase stop words from `token_list`, preserving order and duplicates."""
    sorted_stop_words = sorted(stop_words)
    return F.filter(token_list, lambda token: ~token.isin(sorted_stop_words))


def mentions(text: Column, term: str) -> Column:
    """Check whether `term` occurs as a token, without splitting the text. Never returns null."""
    term = term.lower()
    if not term or set(term) & set(WHITESPACE):
        raise ValueError(f"a term must be a single token, not {term!r}")
    escaped_term = re.escape(term)
    pattern = rf"{escaped_term}(?!\S)(?<!\S{escaped_term})"
    # The Kelvin sign is the only non-ASCII character that lowercases to plain ASCII ("k").
    if term.isascii() and "k" not in term:
        has_match = text.rlike(f"(?i){pattern}")
    else:
        has_match = lower(text).rlike(pattern)
    return coalesce(has_match, lit(False))


def positive_flag(
    text: Column, keyword: str = KEYWORD, stop_words: Collection[str] = ()
) -> Column:
    """Return 1 if the keyword is among the tokens after stop word removal, otherwise 0.

    Removal only matters if the keyword is itself a stop word, so no token list is built.
    """
    if keyword.lower() in {word.lower() for word in stop_words}:
        return lit(0)
    return mentions(text, keyword).cast("int")


def fingerprint(*texts: Column) -> Column:
    """Hash text columns to a 32-byte SHA-256 digest to compare them without shuffling the text.

    Values are length-prefixed to preserve column boundaries, and null is distinct from any string.
    """
    encoded = [coalesce(concat(octet_length(t), lit(":"), t), lit("-")) for t in texts]
    return unhex(sha2(concat(*encoded), 256))
