"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes every result to the
cluster's shared folder and reads it back for the next stage, so a lost executor costs one stage at most.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from lexifact.llm.chunk_encoder import tokenizer_definition
from lexifact.llm.staging import staged
from lexifact.sources.tables import read_table

MIN_LANGUAGE_SHARE = 0.3
REMEMBERED_CHUNKS = 150_000  # Workers still hold memory of the earlier stages when packing starts.


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, and those in which no language reaches a fair share of the letters."""
    found = language_id.language_column(spark, F.col("text"), language_id.fit_on_documents(docs))
    judged = docs.withColumn("_found", found)
    return judged.where((F.col("_found.lang") != language_id.UNKNOWN) & (F.col("_found.score") >= MIN_LANGUAGE_SHARE)).select(docs.columns)


def _with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """The documents with a unique ``_row``, written down so that every later read sees the same keys."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), name)


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The row of smallest doc_id of each of the ``groups`` (_row, group).

    Rows without an id come last; among equal ids the smallest key decides.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    first = rows.select("_row", order.alias("place")).join(groups, "_row").groupBy("group").agg(F.min("place").alias("place"))
    return rows.join(first.select("place._row"), "_row", "left_semi").drop("_row")


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, whether or not ids repeat or are missing."""
    rows = _with_row_keys(docs, "corpus-exact-rows")
    groups = exact_dedup.duplicate_groups(rows, "_row").select("_row", F.col("keep_id").alias("group"))
    return _first_of_each(rows, groups).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, whether or not ids repeat or are missing."""
    rows = _with_row_keys(docs, "corpus-near-rows")
    groups = near_dedup.near_duplicate_groups(rows, "_row").select("_row", F.col("group_id").alias("group"))
    return _first_of_each(rows, groups).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    found = docs.withColumn("_spans", secret_scan.secret_spans(F.col("text")))
    masked = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("_spans")))
    n_chars = F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", n_chars).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training windows, ids included."""
    return packing.pack(docs, tokenizer_definition(), max_chunks=REMEMBERED_CHUNKS)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_first_copies),
    ("near duplicates", keep_one_of_similar),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "corpus-" + name.replace("\x20", "-"))
    return docs
