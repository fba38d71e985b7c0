"""Queries that run the training-data operators on Parquet tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from reelmart.llm.contamination import find_contamination
from reelmart.llm.duplicates import SimilarityConfig, find_near_duplicates
from reelmart.llm.extraction import extract_main_text
from reelmart.llm.packing import chunk_documents, pack
from reelmart.llm.quality import fit_quality, score_quality
from reelmart.llm.search import quantize, top_k
from reelmart.llm.tokens import Vocabulary, count_tokens
from reelmart.llm.toxicity import fit_toxicity, score_toxicity
from reelmart.llm.training import is_held_out

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2_048
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
END_ID = 2
# Documents have no URL, so `source` serves as the host level and `lang` as the path level.
SITE_LEVELS = "source", "lang"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the word edit count."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, Vocabulary.load(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and the other documents on its site."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(documents, model, *SITE_LEVELS).select(
        "doc_id",
        "text_score",
        "host_rate",
        "path_rate",
        "score",
        expr("score >= 0.5 AS kept"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a 0.85 similarity threshold."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), config)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with its checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents, Vocabulary.load(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for every 50th embedding."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with the path at which it was found."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "path", "by_consensus")
