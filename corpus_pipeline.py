"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark`
tables. Every stage except the last filters the documents and leaves their columns unchanged.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.contamination import drop_contaminated
from reelmart.llm.duplicates import drop_near_duplicates
from reelmart.llm.packing import assemble_sequences, chunk_documents, pack
from reelmart.llm.quality import drop_low_quality, fit_quality
from reelmart.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    SITE_LEVELS,
    read_table,
)
from reelmart.llm.tokens import Vocabulary
from reelmart.llm.toxicity import drop_toxic, fit_toxicity
from reelmart.session import build_session
from reelmart.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text and source site."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, *SITE_LEVELS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and position in a packed sequence."""
    chunks = chunk_documents(
        docs, Vocabulary.load(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run all stages and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output-path", required=True, help="folder to write; must not exist"
    )
    options = parser.parse_args()
    assemble_sequences(run(build_session("corpus"), options.tables)).write.parquet(
        options.output_path
    )


if __name__ == "__main__":
    main()
