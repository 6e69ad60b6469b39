"""Exact deduplication that compares full texts and handles duplicate groups of any size.

Duplicates are aggregated in three stages: within each input partition, within each salted digest
group, and across salts. The text is part of the grouping key in all three, so the digest is only
used for partitioning and a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import join_skewed, stored, text_or_empty

SALTS = 64

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_duplicates(
    docs: DataFrame, salts: int = SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the text's digest for each row of ``docs``.

    Among identical texts, the largest ``doc_id`` is kept. Null text is treated as empty. A null id
    is kept only if its group has no non-null id. Duplicate rows each count toward ``group_size``
    and get the same result. Columns other than doc_id and text are ignored.
    """
    groups = _group_duplicates(docs, salts, digest)
    rows = docs.select("doc_id", digest(text_or_empty()).alias("digest"), "text")
    join_keys = ["digest"]
    colliding_digests = (
        groups.filter(F.col("rival").isNotNull()).select("digest").distinct()
    )
    if not colliding_digests.isEmpty():
        # Include the text in the join key only for rows with a digest collision.
        collision_flags = colliding_digests.withColumn("is_shared", F.lit(True))
        rows = join_skewed(rows, collision_flags, join_keys, ["doc_id"], "left")
        rows = rows.withColumn(
            "rival", F.when(F.col("is_shared"), text_or_empty()).otherwise("")
        )
        groups = groups.fillna("", "rival")
        join_keys = ["digest", "rival"]
    joined = join_skewed(rows, groups, join_keys, ["doc_id"], counted_in="group_size")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_duplicates(
    docs: DataFrame, salts: int = SALTS, digest: Digest = sha256
) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all columns; null text stays null.

    Among rows with the same id and text, one is kept deterministically, regardless of input order.
    """
    # Carry the other columns through the aggregation to avoid joining back to the documents.
    row = F.struct("*").withField("text", F.isnotnull("text"))
    rows = docs.select(text_or_empty().alias("text"), row.alias("row"))
    rows = rows.withColumn("rank", F.struct("row.doc_id", F.xxhash64(F.to_json("row"))))
    deduped = _aggregate_by_text(
        rows, salts, digest, row=F.max_by("row", "rank"), rank=F.max("rank")
    )
    restored_row = F.col("row").withField(
        "text", F.when(F.col("row.text"), F.col("text"))
    )
    return deduped.select(restored_row.alias("row")).select("row.*")


def _group_duplicates(docs: DataFrame, salts: int, digest: Digest) -> DataFrame:
    """Return one row per distinct text. ``rival`` holds the text only on a digest collision."""
    rows = docs.select(text_or_empty(), "doc_id", F.lit(1)).toDF(
        "text", "keep_id", "group_size"
    )
    aggs = {"keep_id": F.max("keep_id"), "group_size": F.sum("group_size")}
    groups = _aggregate_by_text(rows, salts, digest, **aggs)
    texts_per_digest = F.count("*").over(Window.partitionBy("digest"))
    colliding_text = F.when(texts_per_digest > 1, F.col("text")).alias("rival")
    return stored(groups.select("digest", colliding_text, "keep_id", "group_size"))


def _aggregate_by_text(
    rows: DataFrame, salts: int, digest: Digest, **aggs: Column
) -> DataFrame:
    """Return one row per distinct text, with its digest. ``aggs`` are reapplied at each stage."""
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    # Use one salt per partition so partial aggregation shuffles each text once per partition.
    shuffle_keys = {
        "digest": digest(F.col("text")),
        "salt": F.spark_partition_id() % salts,
    }
    salted_groups = (
        rows.withColumns(shuffle_keys).groupBy("digest", "salt", "text").agg(*agg_exprs)
    )
    return salted_groups.repartition("digest").groupBy("digest", "text").agg(*agg_exprs)
