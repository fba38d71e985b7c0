"""Jobs that stage raw review and log files as external tables."""

from pyspark.errors import AnalysisException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.functions.text import KEYWORD
from reelmart.plans.cleaning import extract_logs, flag_reviews
from reelmart.plans.names import TableNames
from reelmart.sources.catalog import identifier, register_external
from reelmart.sources.csv_feeds import CsvSettings, read_feed


def get_default_format(spark: SparkSession) -> str:
    """Return Avro if its module is on the classpath, otherwise Parquet. Both embed the schema."""
    try:
        spark.read.format("avro").schema(schemas.STAGED_REVIEWS).load([])
    except AnalysisException:
        return "parquet"
    return "avro"


def store_records(
    spark: SparkSession,
    input_file: str,
    output_path: str,
    schema: StructType,
    settings: CsvSettings = CsvSettings(),
) -> DataFrame:
    """Write all records of a CSV file to Parquet unchanged and return the stored rows.

    Fails if `output_path` exists.
    """
    read_feed(spark, input_file, schema, settings).write.parquet(output_path)
    return spark.read.schema(schema).parquet(output_path)


def stage_reviews(
    spark: SparkSession,
    input_file: str,
    output_path: str,
    *,
    table: str = TableNames.reviews,
    file_format: str | None = None,
    settings: CsvSettings = CsvSettings(),
    keyword: str = KEYWORD,
) -> DataFrame:
    """Flag positive reviews in a CSV file, stage the result and return the staged table.

    A keyword in Spark's English stop word list never matches. Fails if `output_path` exists.
    """
    return stage(
        read_reviews(spark, input_file, settings, keyword),
        output_path,
        table,
        file_format,
    )


def stage_logs(
    spark: SparkSession,
    input_file: str,
    output_path: str,
    *,
    table: str = TableNames.logs,
    file_format: str | None = None,
    settings: CsvSettings = CsvSettings(),
    strict: bool = False,
) -> DataFrame:
    """Parse the session logs in a CSV file, stage their fields and return the staged table.

    Fails if `output_path` exists or, in `strict` mode, on the first malformed document.
    """
    return stage(
        read_logs(spark, input_file, settings, strict), output_path, table, file_format
    )


def read_reviews(
    spark: SparkSession, path: str, settings: CsvSettings, keyword: str
) -> DataFrame:
    """Read reviews from a CSV file and convert them to the staging schema."""
    stop_words = (
        [] if keyword == KEYWORD else StopWordsRemover.loadDefaultStopWords("english")
    )
    return flag_reviews(
        read_feed(spark, path, schemas.RAW_REVIEWS, settings), keyword, stop_words
    )


def read_logs(
    spark: SparkSession, path: str, settings: CsvSettings, strict: bool
) -> DataFrame:
    """Read session logs from a CSV file and parse them into the staging schema."""
    return extract_logs(read_feed(spark, path, schemas.RAW_LOGS, settings), strict)


def stage(
    rows: DataFrame, path: str, table: str, file_format: str | None = None
) -> DataFrame:
    """Write `rows` to a new folder and register it as `table` once the write completes."""
    spark = rows.sparkSession
    file_format = file_format or get_default_format(spark)
    rows.write.format(file_format).mode("errorifexists").save(path)
    register_external(spark, table, path, rows.schema, file_format)
    return spark.table(identifier(table))
