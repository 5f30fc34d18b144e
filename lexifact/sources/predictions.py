"""Prediction lines: one text line per document, ``code<TAB>p`` pairs joined by commas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prediction_lines(scores: DataFrame, print_order: list[str], id_col: str = "doc_id") -> DataFrame:
    """``id, line`` from ``id, label, p`` scores, pairs in ``print_order``.

    ``p`` is written with Spark's double-to-string cast, which reads back as the same double.
    """
    pos = F.array_position(F.array(*[F.lit(c) for c in print_order]), F.col("label"))
    pairs = scores.where(pos > 0).select(
        id_col, F.struct(pos.alias("pos"), F.concat(F.col("label"), F.lit("\t"), F.col("p").cast("string")).alias("txt")).alias("pair")
    )
    return pairs.groupBy(id_col).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("pair")), lambda s: s["txt"]), ",").alias("line")
    )


def write_predictions(scores: DataFrame, path: str, print_order: list[str], id_col: str = "doc_id") -> None:
    """Write prediction lines in ``id`` order (range-partitioned, so files are ordered too)."""
    prediction_lines(scores, print_order, id_col).orderBy(id_col).select("line").write.mode("errorifexists").text(path)
