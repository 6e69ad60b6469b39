"""Corpus pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the documents, labels and
benchmark tables. All stages except the last only filter rows and preserve the schema. See each
operator's docstring for how it handles nulls, ties and duplicates. Empty input gives empty output.

    spark-submit corpus_pipeline.py --corpus FOLDER --output FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import bpe, decontamination, exact_dedup, near_dedup, vocabulary
from orderloom.llm.frames import stored, text_or_empty
from orderloom.llm.queries import RANK_FILE, quality_model, read_corpus
from orderloom.runtime.session import start_session
from orderloom.sources.parquet import write_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled documents."""
    return quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text."""
    encoded = bpe.encode(
        docs, vocabulary.resolve_vocabulary_path(RANK_FILE), and_decode=True
    )
    is_lossless = encoded["decoded"] == text_or_empty().cast("binary")
    return encoded.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of the three Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the encoded documents"
    )
    args = parser.parse_args(argv)
    write_parquet(run(start_session("corpus pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
