"""Queries that run each operator on a full corpus table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    bpe,
    chat,
    decontamination,
    exact_dedup,
    language,
    near_dedup,
    quality,
    substring_dedup,
    token_counts,
    url_filter,
    vocabulary,
)
from orderloom.llm.frames import join_skewed
from orderloom.llm.url_filter import ALLOW, BLOCK, Rule
from orderloom.runtime import files
from orderloom.sources.tables import table_location

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)
CONTEXT_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"

_URL_DOC_ID_PATTERN = r"://[^/?#]*[^?#]*/([0-9]+)"


def read_corpus(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    location = table_location(corpus, table_name)
    files.require_exists(spark, location)
    return spark.read.parquet(location)


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL.

    Pages are joined to document quality labels using the last number in the path as ``doc_id``.
    """
    doc_id = (
        F.regexp_extract("url", _URL_DOC_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    pages = read_corpus(spark, corpus, "pages").select("page_id", "url", doc_id)
    labels = read_corpus(spark, corpus, "labels").groupBy("doc_id")
    labels = labels.agg((F.min("quality") == 0).alias("is_bad"))
    labelled = join_skewed(pages, labels, ["doc_id"], ["page_id"], "left")
    return url_filter.classify_urls(labelled, URL_RULES)


def document_token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's tokens and report how much of it fits in the context window."""
    docs = read_corpus(spark, corpus, "documents")
    path = vocabulary.resolve_vocabulary_path(TOKENIZER_FILE)
    return token_counts.count_tokens(docs, path, CONTEXT_TOKENS).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars", "fitting_tokens"
    )


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeats(
        read_corpus(spark, corpus, "documents")
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def token_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = read_corpus(spark, corpus, "documents")
    path = vocabulary.resolve_vocabulary_path(RANK_FILE)
    return bpe.encode(docs, path, and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, corpus: str) -> quality.QualityModel:
    """Fit the quality classifier on an 80% training split of the labelled documents."""
    labels = read_corpus(spark, corpus, "labels").filter(~_is_quality_holdout())
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return quality.fit(read_corpus(spark, corpus, "documents"), labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality and flag whether it is in the holdout set."""
    scored = quality_model(spark, corpus).score(read_corpus(spark, corpus, "documents"))
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def near_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_dedup.find_near_duplicates(read_corpus(spark, corpus, "documents"))


def exact_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates."""
    dedup_results = exact_dedup.find_duplicates(read_corpus(spark, corpus, "documents"))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Check whether each document contains a benchmark item."""
    docs = read_corpus(spark, corpus, "documents")
    items = read_corpus(spark, corpus, "benchmark")
    return decontamination.find_contamination(docs, items)


def chat_transcripts(spark: SparkSession, corpus: str) -> DataFrame:
    """Format conversations as training text, excluding any that another conversation continues."""
    return chat.format_conversations(read_corpus(spark, corpus, "conversations"))


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_corpus(spark, corpus, "documents").withColumn(
        "held_out", _in_fold(3, 1)
    )
    model = language.fit(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def _is_quality_holdout() -> Column:
    return _in_fold(5, 0)


def _in_fold(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
