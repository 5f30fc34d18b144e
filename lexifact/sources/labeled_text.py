"""Labelled text lines, ``labels<TAB>body``, as documents.

A line splits at its first tab into a raw label field and a body; later tabs stay in the body.
Lines without a tab cannot be parsed and are routed to a quarantine frame (or, with
``on_malformed='fail'``, stop the job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexifact.functions.text import first_tab_split
from lexifact.operators.dedup import drop_copies


def split_labeled_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(documents, quarantine)``.

    ``documents``: ``doc_id, label_field, text`` plus any other input columns, for lines with a tab.
    ``quarantine``: ``line_id, reason='no_tab'`` for the others.
    """
    has_tab, label_field, body = first_tab_split(line_col)
    tagged = lines.withColumn("_has_tab", has_tab)
    docs = (
        tagged.where(F.col("_has_tab"))
        .withColumn("label_field", label_field)
        .withColumn("text", body)
        .withColumnRenamed(id_col, "doc_id")
        .drop("_has_tab")
    )
    quarantine = tagged.where(~F.col("_has_tab")).select(
        F.col(id_col).alias("line_id"), F.lit("no_tab").alias("reason")
    )
    return docs, quarantine


def newswire_documents(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents of a newswire line table whose repeated ``line_id`` rows are identical copies.

    Lines without a tab become the quarantine from their ids alone; only lines with a tab go
    through copy removal (one line per ``line_id``) and the split at the first tab.
    Returns ``(documents[doc_id, label_field, text, ...], quarantine[line_id, reason])``.
    """
    has_tab = F.instr(F.col("line"), "\t") > 0
    quarantine = lines.where(~has_tab).select("line_id").distinct().select("line_id", F.lit("no_tab").alias("reason"))
    unique = drop_copies(lines.where(has_tab), "line_id")
    docs, _ = split_labeled_lines(unique)
    return docs, quarantine


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, row, line`` of text files; ``block`` and ``row`` order the lines of a file.

    Only a line feed ends a line, so carriage returns stay in the text.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, line`` of text files; ``line_id`` is the position of a line in file order, from 0.

    Files count in path order. Row ids grow by one inside each file split, so a line's position is its
    row id plus a shift per split, taken from a table of one row per split; the text itself does not move.
    """
    raw = file_lines(spark, path)
    splits = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("row").alias("_first"))
    earlier = F.sum("_n").over(Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1))
    shifts = splits.select("file", "block", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"))
    return raw.join(shifts, ["file", "block"]).select((F.col("row") + F.col("_shift")).alias("line_id"), "line")


def read_labeled_text(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """Read ``labels<TAB>body`` text files into ``doc_id, label_field, text``.

    ``doc_id`` increases in file order: files in path order, lines in their order inside each file
    (see :func:`numbered_lines`).
    ``on_malformed``: ``'drop'`` leaves lines without a tab out, ``'fail'`` raises on the first one.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    lines = numbered_lines(spark, path)
    if on_malformed == "fail":
        # A filter stays in the plan whatever columns are read, so even a count meets the bad line.
        has_tab, label_field, body = first_tab_split("line")
        error = F.raise_error(F.concat(F.lit("line without a tab at position "), F.col("line_id").cast("string")))
        checked = lines.where(F.when(has_tab, True).otherwise(error.cast("boolean")))
        return checked.select(F.col("line_id").alias("doc_id"), label_field.alias("label_field"), body.alias("text"))
    docs, _ = split_labeled_lines(lines)
    return docs.select("doc_id", "label_field", "text")
