"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.runtime.session import unless_set
from orderloom.runtime.workspace import checkpoint_to_parquet

ROWS_PER_SALT = 500
MAX_HOT_KEYS = 10_000

_STORAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to Parquet in shared storage so Spark can clean up its shuffle files."""
    with unless_set(df.sparkSession, _STORAGE_CONF):
        return checkpoint_to_parquet(df)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even with duplicate or null ids.

    Its ``content`` field is null for null or empty text. Being nullable, the field keeps its type
    when checkpointed; joining on a checkpointed key would otherwise need a cast and an extra shuffle.
    """
    content_hash = F.when(text_or_empty() != "", F.xxhash64(text_or_empty()))
    return F.struct(F.col("doc_id").alias("doc_id"), content_hash.alias("content"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any columns with the same names."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def select_one_row_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and keep only keys in the single-column ``selected_keys``."""
    key_col = temp_column_name()
    deduped = docs.withColumn(key_col, key).dropDuplicates([key_col])
    return deduped.join(selected_keys.toDF(key_col), key_col, "left_semi").drop(key_col)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Perform a salted inner or left join that tolerates heavily skewed keys in ``df``.

    Rows with a hot key are salted using the ``salt_by`` columns, and the matching ``lookup`` rows
    are replicated for each salt. Only the hashes of the ``MAX_HOT_KEYS`` most frequent keys are
    broadcast; any other key is too rare to cause skew. ``counted_in`` names a column of ``lookup``
    with precomputed row counts per key, which avoids an extra pass over ``df``.
    """
    key_hash = F.xxhash64(*join_keys).alias("_key")
    if counted_in:
        counts = lookup.select(key_hash, F.col(counted_in).alias("count"))
        counts = counts.filter(F.col("count") > ROWS_PER_SALT)
        counts = counts.groupBy("_key").agg(F.sum("count").alias("count"))
    else:
        counts = df.groupBy(key_hash).count().filter(F.col("count") > ROWS_PER_SALT)
    max_salts = F.lit(shuffle_partitions(df.sparkSession))
    hot_keys = counts.orderBy(F.desc("count"), "_key").limit(MAX_HOT_KEYS)
    hot_keys = hot_keys.select(
        "_key",
        F.least(F.ceil(F.col("count") / ROWS_PER_SALT), max_salts).alias("_salts"),
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key", "_salts")

    left = add_salt(df, F.pmod(F.xxhash64(*salt_by), n_salts))
    right = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right, [*join_keys, "_salt"], how).drop("_salt")
