"""A table published by a streaming query one micro-batch at a time.

Every micro-batch writes the rows it changed into ``<path>/_batch=<id>``. A replayed batch (after a
crash between the write and Spark's commit) overwrites its own folder with the same rows, which
makes the write idempotent. Readers take, per key, the row of the latest batch. Appending per batch
costs time proportional to the batch, not to the table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str):
    """A ``foreachBatch`` function that records each micro-batch under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(path, f"_batch={batch_id}"))

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Current rows: for every key, the row written by the latest micro-batch."""
    from lexifact.sources.workspace import path_exists

    if not path_exists(spark, path):
        if schema is None:
            raise ValueError(f"no batches under {path}")
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "_batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_all(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row of every micro-batch (for append-style outputs), without the batch column."""
    from lexifact.sources.workspace import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("_batch")


def run_available(query_builder, checkpoint: str):
    """Start a query on everything available now and wait for it to finish."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
