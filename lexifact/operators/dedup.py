"""Removing identical copies of rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for tables whose rows equal in ``key`` are copies in every column.

    The rows are shuffled once, by key, and later steps run in the same partitions: at least one per
    core, since the text work that follows costs far more than the bytes suggest. Only the columns
    that the caller goes on to use are moved.
    """
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    return df.repartition(partitions, key).dropDuplicates([key])
