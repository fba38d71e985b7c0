"""Tests for text, XML, date and money functions, using edge cases and Python references."""

import math
import re
from datetime import date, datetime
from random import Random
from xml.etree import ElementTree

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.functions import array_contains, col, when

from reelmart.functions import dates, money, session_xml, text
from tests.support import make_df, log_xml


def evaluate(spark, function, values, data_type="STRING") -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_outputs(spark, function, cases: dict, data_type="STRING") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def generate_random_strings(count: int) -> list[str]:
    rng = Random(1)
    parts = [
        *text.WHITESPACE,
        "good",
        "GOOD",
        "the",
        "!",
        "É",
        "\xa0",
        "\u2003",
        "\x1f",
        "oK",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(count)]


def test_tokens_keep_inner_empty_tokens_and_drop_trailing_ones(spark):
    cases = {
        None: None,
        "": [""],
        " \t": [],
        " Good  movie,\nÉ \t": ["", "good", "", "movie,", "é"],
        "a\xa0b": ["a\xa0b"],
    }
    assert_function_outputs(spark, text.tokens, cases)


def test_tokens_stop_words_and_flag_match_ml_transformers(spark):
    df = make_df(
        spark, "value STRING", [(value,) for value in generate_random_strings(2000)]
    )
    remover = StopWordsRemover(inputCol="words", outputCol="kept")
    expected_df = remover.transform(
        Tokenizer(inputCol="value", outputCol="words").transform(df)
    )
    tokens = text.tokens(col("value"))
    matches_expected = (
        (tokens == col("words"))
        & (text.filter_stop_words(tokens, remover.getStopWords()) == col("kept"))
        & (
            text.positive_flag(col("value"))
            == array_contains("kept", "good").cast("int")
        )
    )
    assert expected_df.filter(matches_expected).count() == 2000


@pytest.mark.parametrize("term", ["good", "ok", "é", "good!"])
def test_mentions_matches_whole_tokens_only(spark, term):
    cases = {
        value: term in re.split(r"[ \t-\r]", value.lower())
        for value in generate_random_strings(2000)
    }
    assert any(cases.values())
    assert_function_outputs(
        spark, lambda value: text.mentions(value, term), cases | {None: False}
    )


def test_positive_flag_is_zero_when_keyword_is_stop_word(spark):
    assert_function_outputs(
        spark, lambda value: text.positive_flag(value, "not", ["NOT"]), {"not bad": 0}
    )


def test_mentions_rejects_multi_token_term(spark):
    with pytest.raises(ValueError, match="single token"):
        text.mentions(col("value"), "very good")


def test_bare_words_strips_markup_and_punctuation(spark):
    cases = {None: [], "It isn't<br />GOOD, (café)!": ["it", "isn't", "good", "café"]}
    assert_function_outputs(spark, text.bare_words, cases)


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "abc"),
        ("abc", None),
        ("", "abc"),
        ("-", "abc"),
    ]
    df = make_df(spark, "a STRING, b STRING", pairs)
    fingerprints_df = df.select(text.fingerprint(col("a"), col("b")))
    assert fingerprints_df.distinct().count() == len(pairs)


def extract_log_fields(spark, documents) -> list:
    logs_df = make_df(spark, "log STRING", [(document,) for document in documents])
    return session_xml.with_log_fields(logs_df).collect()


def test_log_field_is_leading_text_of_first_matching_element(spark):
    cases = {
        log_xml(device=" A "): " A ",
        log_xml(device=""): None,
        log_xml(device="a &amp; &#98;"): "a & b",
        log_xml(device="<![CDATA[c<d]]>"): "c<d",
        log_xml(device="pre<b>in</b>post"): "pre",
        log_xml(device="a<!-- note -->b"): "ab",
        log_xml(device="a\r\nb"): "a\nb",
        log_xml() + "<more/>": None,
        '<?xml version="1.0" encoding="latin-1"?><r><log><device k="v">é</device></log></r>': "é",
        "<r><log><device/><device>B</device></log></r>": None,
        "<r><log><os>1</os></log><log><device>B</device></log></r>": "B",
        "<r><log><client><device>deep</device></client><Device>C</Device></log></r>": None,
        '<r xmlns="u"><log><device>A</device></log></r>': None,
        "<log><device>root</device></log>": None,
        "": None,
        None: None,
    }
    assert {row.log: row.device for row in extract_log_fields(spark, cases)} == cases


def generate_fuzzed_xml(count: int) -> list[str]:
    """Generate synthetic logs with random insertions and replacements, leaving many malformed."""
    rng, documents = Random(2), []
    snippets = [*"<>&\"'% \n\r\t\x00\x85é\uffff\N{POPCORN}"]
    snippets += ["--", "]]>", "&lt;", "<x/>", "<!--", "-->"]
    for _ in range(count):
        declaration = rng.choice(["", '<?xml version="1.0" encoding="UTF-8"?>\n'])
        document = declaration + log_xml(ipAddress="10.0.0.1", phoneNumber="555")
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(document) + 1)
            end = start + rng.choice([0, 0, 1])
            document = document[:start] + rng.choice(snippets) + document[end:]
        documents.append(document)
    return documents


def test_xml_fast_path_matches_full_parser(spark):
    for row in extract_log_fields(spark, generate_fuzzed_xml(5000)):
        try:
            root = ElementTree.fromstring(row.log)
        except ElementTree.ParseError:
            root = None
        assert row.well_formed == (root is not None), row.log
        for tag, column in session_xml.FIELD_COLUMNS.items():
            expected = None if root is None else root.findtext(f"log/{tag}") or None
            assert row[column] == expected, row.log


def test_mask_leaf_text_preserves_element_paths(spark):
    documents = generate_fuzzed_xml(5000)
    masked_paths = evaluate(
        spark,
        lambda log: session_xml.element_paths(session_xml.mask_leaf_text(log)),
        documents,
    )
    assert masked_paths == evaluate(spark, session_xml.element_paths, documents)


def test_parse_log_date_requires_valid_date_and_exact_format(spark):
    invalid_dates = [
        "4-5-2021",
        "2021-04-25",
        "",
        "02-29-2021",
        "04-25-2021x",
        "04-25-2021\n",
        None,
    ]
    valid_cases = {"02-29-2020": date(2020, 2, 29), "10-10-1582": date(1582, 10, 10)}
    assert_function_outputs(
        spark, dates.parse_log_date, dict.fromkeys(invalid_dates) | valid_cases
    )


def test_months_map_to_seasons(spark):
    names = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autum"] * 3 + ["Winter"]
    )
    cases = {date(2021, month, 1): name for month, name in enumerate(names, start=1)}
    assert_function_outputs(
        spark, lambda _: dates.season_of("value"), cases | {None: "Winter"}, "DATE"
    )


def test_epoch_micros_treats_timestamp_ntz_as_utc(spark):
    cases = {
        datetime(2021, 3, 14, 2, 30): 1_615_689_000_000_000,
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
    }
    assert_function_outputs(spark, dates.epoch_micros, cases, "TIMESTAMP_NTZ")


def test_customer_ids_are_truncated_toward_zero_or_rejected(spark):
    def format_if_valid(customer_id):
        return when(
            money.is_valid_customer_id(customer_id),
            money.format_customer_id(customer_id),
        )

    valid_cases = {
        10234.9: "10234",
        4e10: "40000000000",
        -0.5: "0",
        -(2.0**63): str(-(2**63)),
    }
    invalid_cases = dict.fromkeys([None, math.nan, math.inf, -math.inf, 2.0**63])
    assert_function_outputs(
        spark, format_if_valid, valid_cases | invalid_cases, "DOUBLE"
    )


def test_prices_are_formatted_as_shortest_round_trip_decimal(spark):
    rng = np.random.default_rng(3)
    two_decimal_prices = rng.integers(-10_000, 1_000_000, 5000) / 100
    prices = np.concatenate(
        [two_decimal_prices, 10 ** rng.uniform(-8, 15, 5000)]
    ).astype(np.float32)
    formatted = evaluate(spark, money.price_text, prices.tolist(), "FLOAT")
    assert [np.float32(price_str) for price_str in formatted] == list(prices)
    for price_str, price in zip(formatted, prices):
        shortest = np.format_float_scientific(price)
        assert len(np.format_float_scientific(float(price_str))) <= len(
            shortest
        ), price_str
