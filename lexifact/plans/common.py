"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that arrived in fewer partitions than the cluster has cores.

    A small table stored as one Parquet row group is read by one task; spreading it lets the
    per-row text work run on every core. Large inputs already arrive in many splits and are
    returned unchanged, so no shuffle is added at scale.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
