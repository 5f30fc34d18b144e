"""Intermediate tables and connected components, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.sources.workspace import new_job_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the cluster's shared folder and read it back.

    The result survives lost executors, is computed once however often it is read, and carries no
    partitioning, so adaptive execution can split a hot key of a later join.
    """
    spark: SparkSession = df.sparkSession
    path = new_job_dir(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ids_repeat(rows: DataFrame, id_col: str = "id") -> bool:
    """Whether several rows share an id or have none."""
    return not rows.groupBy(id_col).count().where("count > 1").isEmpty()


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Number the rows (id, ...) in the order of their ids, those without one first, in a new column ``key``.

    Numbers are unique and the same at every later read. Among rows that share an id, their hash decides.
    """
    ordered = rows.orderBy(F.col("id").asc_nulls_first(), F.xxhash64(*rows.columns))
    return staged(ordered.withColumn("key", F.monotonically_increasing_id()), f"{name}-numbered")


def grouped_by_row(rows: DataFrame, group_col: str, name: str, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``find``, which needs unique ids and returns (id, ``group_col``, ...), to rows whose ids may repeat.

    Rows that share an id are told apart by numbers; the result names the ids again. Rows without an id stay without.
    """
    if not ids_repeat(rows.where("id IS NOT NULL")):
        return find(rows)
    keyed = numbered(rows, name)
    found = find(keyed.withColumn("id", F.when(F.col("id").isNotNull(), F.col("key"))).drop("key"))
    own = keyed.select(F.col("key").alias("id"), F.col("id").alias("_own"))
    group = keyed.select(F.col("key").alias(group_col), F.col("id").alias("_group"))
    named = found.join(own, "id", "left").join(group, group_col, "left")
    given = {"id": F.col("_own").alias("id"), group_col: F.col("_group").alias(group_col)}
    return named.select(*[given.get(c, F.col(c)) for c in found.columns])


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Label every node of the undirected ``links`` (a, b) with the smallest node it reaches.

    Alternating star contraction: the large-star step hangs each node's larger neighbours on its
    smallest neighbour, the small-star step does the same with the smaller ones, until nothing
    changes. All state stays in staged tables; only a count and a checksum reach the driver.
    Returns (node, component), without nodes that have no link.
    """
    edges = staged(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        name,
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), name)
        large = staged(
            both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), name
        )
        low = staged(large.groupBy("a").agg(F.min("b").alias("low")), name)
        moved = large.join(low, "a").select(F.explode(F.array(F.struct("b", "low"), F.struct(F.col("a").alias("b"), "low"))).alias("e"))
        edges = staged(moved.select(F.col("e.b").alias("a"), F.col("e.low").alias("b")).where("a > b").distinct(), name)
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
