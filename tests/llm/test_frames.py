"""Tests for the skew join, which distributes hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from orderloom.llm.frames import join_skewed
from orderloom.runtime.session import unless_set

NO_AUTO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("counted_in", [None, "count"])
def test_hot_key_is_distributed_across_partitions(spark, counted_in):
    skewed_df = spark.range(12_000).withColumn(
        "k", F.greatest(F.col("id") - 9000, F.lit(0))
    )
    lookup_df = skewed_df.filter(F.col("k") < 2000).groupBy("k").count()
    with unless_set(spark, NO_AUTO_BROADCAST_OR_AQE_CONF):
        joined_df = join_skewed(skewed_df, lookup_df, ["k"], ["id"], "left", counted_in)
        assert sorted(joined_df.collect()) == sorted(
            skewed_df.join(lookup_df, "k", "left").collect()
        )
        partition_stats = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum("count")
        )
        assert max(row_count for _, row_count, _ in partition_stats.collect()) < 6000
