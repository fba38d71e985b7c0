"""Tests for the staging, purchase, dimension and fact jobs, each run in isolation."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from reelmart import schemas
from reelmart.plans import dimensions, facts, purchases, staging
from reelmart.plans.names import TableNames
from reelmart.quality.integrity import check_star_schema
from reelmart.sources.database import Database
from reelmart.sources.folders import unique_name
from tests.support import (
    assert_rows,
    at,
    make_df,
    log_xml,
    make_purchase,
    collect_rows,
    write_csv,
)

APRIL = date(2021, 4, 25)
OCTOBER = date(2021, 10, 3)
STAGED_REVIEWS = [
    ("1", "r1", 1),
    ("1", "r1", 0),
    ("2", "r2", 1),
    ("9", "r3", 1),
    ("1", "r4", 1),
]
STAGED_LOGS = [
    ("r1", APRIL, "Mobile", "Lumen", "Aldmere", None, None),
    ("r2", OCTOBER, "Mobile", "Lumen", "aldmere", None, None),
    ("r3", APRIL, "Computer", "Lumen", "Aldmere", None, None),
    ("r4", None, "Mobile", "Lumen", None, None, None),
]
EXPORTED_LINES = [("1", 2, 2.5), ("1", 1, None), ("1", -1, 1.0), ("2", None, 3.0)]


@pytest.fixture
def names(store) -> TableNames:
    return TableNames(facts="renamed_facts", logs="renamed_logs").in_database(
        store.database
    )


@pytest.fixture
def staged(spark, store, names) -> None:
    for table, schema, rows in [
        (names.reviews, schemas.STAGED_REVIEWS, STAGED_REVIEWS),
        (names.logs, schemas.STAGED_LOGS, STAGED_LOGS),
        (names.purchases_export, schemas.EXPORTED_PURCHASES, EXPORTED_LINES),
    ]:
        staging.stage(make_df(spark, schema, rows), store.folder(table), table)
    dimensions.create_dimensions(spark, names)


@pytest.mark.parametrize("file_format", [None, "orc"])
def test_stage_reviews_stores_schema_and_rejects_existing_path(
    spark, tmp_path, names, file_format
):
    rows = [
        ("1", "r1", 'a "very"\nGOOD film'),
        ("1", "r1", "good!"),
        (None, None, None),
    ]
    source = write_csv(tmp_path / "reviews.csv", schemas.RAW_REVIEWS, rows)
    output = str(tmp_path / "staged")
    options = {"table": names.reviews, "file_format": file_format}
    expected = [("1", "r1", 1), ("1", "r1", 0), (None, None, 0)]
    assert_rows(staging.stage_reviews(spark, source, output, **options), expected)
    assert spark.catalog.getTable(names.reviews).tableType == "EXTERNAL"
    stored_df = spark.read.load(
        output, file_format or staging.get_default_format(spark)
    )
    assert stored_df.schema == schemas.STAGED_REVIEWS
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        staging.stage_reviews(spark, source, output, **options)


def test_malformed_log_row_is_kept_unless_strict(spark, tmp_path, names):
    # Synthetic data; the second document is intentionally truncated.
    rows = [("r1", log_xml()), ("r2", "<r><l")]
    source = write_csv(tmp_path / "logs.csv", schemas.RAW_LOGS, rows)
    with pytest.raises(Exception, match="unreadable log document for review r2"):
        staging.stage_logs(
            spark, source, str(tmp_path / "strict"), table=names.logs, strict=True
        )
    assert not spark.catalog.tableExists(names.logs)
    lenient_df = staging.stage_logs(
        spark, source, str(tmp_path / "lenient"), table=names.logs
    )
    assert_rows(lenient_df, [STAGED_LOGS[0], ("r2", *[None] * 6)])


def test_purchase_load_appends_and_is_idempotent_per_load_id(spark, tmp_path, names):
    rows = [make_purchase(10234.9), make_purchase(None), make_purchase(float("nan"))]
    source = write_csv(tmp_path / "lines.csv", schemas.RAW_PURCHASES, rows)
    for load_id, expected_count in [(None, 1), (None, 2), ("monday", 3), ("monday", 3)]:
        typed_df = purchases.load_purchases(
            spark, source, names.purchases_typed, load_id=load_id
        )
        assert_rows(typed_df, [make_purchase("10234")] * expected_count)
    assert typed_df.schema == schemas.TYPED_PURCHASES


@pytest.mark.parametrize(
    "bad",
    [make_purchase(date="yesterday"), make_purchase()[:7], (*make_purchase(), "more")],
)
def test_one_bad_record_fails_the_whole_load(spark, tmp_path, names, bad):
    (tmp_path / "raw").mkdir()
    write_csv(tmp_path / "raw/good.csv", schemas.RAW_PURCHASES, [make_purchase()])
    write_csv(tmp_path / "raw/bad.csv", schemas.RAW_PURCHASES, [make_purchase(), bad])
    with pytest.raises(Exception, match="unreadable invoice_date|fields instead of 8"):
        purchases.load_purchases(spark, str(tmp_path / "raw"), names.purchases_typed)
    assert spark.table(names.purchases_typed).isEmpty()


@pytest.mark.parametrize("outside", [False, True])
def test_exported_prices_use_shortest_decimal_representation(
    spark, tmp_path, names, outside
):
    rows = [
        make_purchase(1, 1, 2.55),
        make_purchase(1, 1, 3.41666666667, at(9)),
        make_purchase(1, None, None),
    ]
    source = write_csv(tmp_path / "lines.csv", schemas.RAW_PURCHASES, rows)
    typed_table = names.purchases_typed
    database = None
    if outside:
        typed_table = "lines"
        database = Database(spark, f"jdbc:derby:memory:{unique_name()};create=true")
        purchases.load_into_database(database, source, typed_table)
    else:
        purchases.load_purchases(spark, source, typed_table)
    exported_df = purchases.export_purchases(
        spark,
        typed_table,
        str(tmp_path / "export"),
        table=names.purchases_export,
        database=database,
    )
    assert set(collect_rows(exported_df)) == {
        ("1", 1, 2.55),
        ("1", 1, 3.4166667),
        ("1", None, None),
    }
    for file in (tmp_path / "export").glob("part-*"):
        assert file.read_text().startswith("customer_id,quantity,unit_price\n")


def test_dimensions_are_views_with_nulls_first(spark, names, staged):
    expected_dates = [
        (1, None, None, None, None, "Winter"),
        (2, APRIL, 25, 4, 2021, "Spring"),
        (3, OCTOBER, 3, 10, 2021, "Autum"),
    ]
    other_session = spark.newSession()
    assert_rows(other_session.table(names.dim_date), expected_dates)
    assert_rows(
        spark.table(names.dim_location), [(1, None), (2, "Aldmere"), (3, "aldmere")]
    )
    assert spark.catalog.getTable(names.dim_os).tableType == "VIEW"
    assert (
        other_session.sql(f"SELECT {names.season_function}(7)").first()[0] == "Summer"
    )


def test_facts_weight_reviews_by_purchase_lines_and_require_explicit_overwrite(
    spark, store, names, staged
):
    expected = [(2, 2, 2, 1, 8.0, 3, 6), (3, 2, 3, 1, None, 1, 1)]
    assert_rows(facts.build_facts(spark, names, store.folder("facts")), expected)
    with pytest.raises(facts.DestinationNotEmpty):
        facts.build_facts(spark, names, store.folder("facts"))
    assert_rows(
        facts.build_facts(spark, names, store.folder("facts"), overwrite=True), expected
    )


def test_facts_aggregate_trillion_row_join_without_materializing_it(spark):
    range_df = spark.range(1_000_000)
    reviews_df = range_df.selectExpr("'1'", "'r1'", "INT(id % 2)").toDF(
        *schemas.STAGED_REVIEWS.names
    )
    purchases_df = range_df.selectExpr(
        "'1' AS customer_id", "2L AS quantity", "0.25D AS unit_price"
    )
    result_df = facts.compute_facts_by_member(
        reviews_df, make_df(spark, schemas.STAGED_LOGS, STAGED_LOGS), purchases_df
    )
    assert_rows(
        result_df, [(APRIL, "Mobile", "Aldmere", "Lumen", 5e11, 5 * 10**11, 10**12)]
    )


def test_integrity_check_detects_surrogate_key_drift(spark, store, names, staged):
    def get_violations() -> dict[str, int]:
        return dict(check_star_schema(spark, names).filter("violations > 0").collect())

    facts_df = facts.build_facts(spark, names, store.folder("facts"))
    assert get_violations() == {}
    staging.stage(
        facts_df.union(facts_df), store.folder("doubled"), names.facts, "parquet"
    )
    assert get_violations() == {"unique_keys": 2, "measures_match": 2}
    logs_df = make_df(spark, schemas.STAGED_LOGS, STAGED_LOGS[:3])
    staging.stage(logs_df, store.folder("restaged"), names.logs)
    # Without the null members, April's keys resolve to October's row and October's are orphaned.
    assert get_violations() == {
        "unique_keys": 2,
        "ids_resolve": 1,
        "no_missing_rows": 1,
        "no_extra_rows": 1,
        "measures_match": 1,
    }
