"""As-of joins with a hot key and without broadcasting."""

import pytest
from pyspark.sql import functions as F
from chillgrid.operators.skew import salted_left_join


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_hot_key_is_dealt_out(spark, no_broadcast):
    facts = spark.range(4000).select(F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("k"), "id")
    dimension = spark.range(0, 4000, 2).select(F.col("id").alias("d"), (F.col("id") * 2).alias("v")).union(spark.createDataFrame([(1, 7), (1, 8)], "d long, v long"))
    joined = salted_left_join(facts, dimension, F.col("k") == F.col("d"))
    plain = facts.join(dimension, F.col("k") == F.col("d"), "left")
    assert joined.exceptAll(plain).count() == 0 and plain.exceptAll(joined).count() == 0
    tasks = joined.where("k = 1").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 3 and max(r["count"] for r in tasks) < 0.7 * sum(r["count"] for r in tasks)
