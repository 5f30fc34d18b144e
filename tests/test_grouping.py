"""Compute-bound groups keep their own tasks under adaptive execution."""

from pyspark.sql import functions as F

from lexifact.operators.grouping import partition_per_group


def test_small_groups_are_not_merged_into_one_task(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    try:
        rows = spark.range(800).select((F.col("id") % 8).cast("int").alias("shard"), "id")
        spread = partition_per_group(rows, "shard", 8)
        placed = spread.withColumn("p", F.spark_partition_id()).select("shard", "p").distinct().collect()
        plain = rows.groupBy("shard").count().withColumn("p", F.spark_partition_id()).select("p").distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert len(placed) == 8  # one partition per group
    assert len({r["p"] for r in placed}) >= 5  # and the groups spread over several partitions
    assert plain == 1  # whereas adaptive execution merges the plain aggregation's tiny partitions


def test_capped_partition_count(spark):
    df = partition_per_group(spark.range(10).withColumn("a", F.col("id") % 3), ["id", "a"], 1000, spread=2, max_partitions=6)
    assert df.rdd.getNumPartitions() == 6


def test_cogroup_reuses_the_partitioning(spark):
    left = partition_per_group(spark.range(40).select((F.col("id") % 4).alias("k"), "id"), "k", 4)
    right = partition_per_group(spark.range(8).select((F.col("id") % 4).alias("k"), F.col("id").alias("v")), "k", 4)

    def count_both(a, b):
        import pandas as pd

        return pd.DataFrame({"k": [int((a["k"] if len(a) else b["k"]).iloc[0])], "n": [len(a) + len(b)]})

    out = left.groupBy("k").cogroup(right.groupBy("k")).applyInPandas(count_both, "k long, n long")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    assert sorted((r["k"], r["n"]) for r in out.collect()) == [(0, 12), (1, 12), (2, 12), (3, 12)]
