"""Naive Bayes jobs over the ``newswire_lines`` table (``codes<TAB>body`` lines).

Rows repeating a ``line_id`` are identical copies and count once; lines without a tab are
quarantined. Categories are the ``...CAT`` codes of the label field, repeats kept.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.operators import naive_bayes as nb
from lexifact.sources.count_table import count_lines, parse_count_lines, write_count_table, write_key_counts
from lexifact.sources.labeled_text import newswire_documents
from lexifact.sources.tables import read_table
from lexifact.sources.workspace import ensure_checkpoint_dir, new_job_dir

DECEMBER = "2026-12-01 00:00:00Z"


def newswire_docs(spark: SparkSession, data_dir: str, where=None) -> tuple[DataFrame, DataFrame]:
    """``(documents, quarantine)`` of the newswire table; documents keep ``loaded_at``.

    ``where`` filters the lines before copies are removed (copies agree in every column, so any
    row filter commutes with that step) and reaches the Parquet scan.
    """
    lines = read_table(spark, data_dir, "newswire_lines").select("line_id", "line", "loaded_at")
    if where is not None:
        lines = lines.where(where)
    return newswire_documents(lines)


def newswire_features(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    docs, _ = newswire_docs(spark, data_dir, where)
    return nb.with_tokens_and_labels(docs)


def read_labeled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the newswire lines: ``doc_id`` (the line id), raw ``label_field`` and ``text``."""
    docs, _ = newswire_docs(spark, data_dir)
    return docs.select("doc_id", "label_field", "text")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, tokens``: the word tokens of every newswire body, in body order."""
    return newswire_features(spark, data_dir).select("doc_id", "tokens")


def extract_cat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, labels``: every ``...CAT`` code of each line's label field, repeats kept."""
    return newswire_features(spark, data_dir).select("doc_id", "labels")


def nb_label_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.label_word_counts(newswire_features(spark, data_dir))


def nb_label_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.label_token_totals(newswire_features(spark, data_dir))


def nb_label_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.label_doc_counts(newswire_features(spark, data_dir))


def nb_corpus_doc_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb.corpus_doc_count(newswire_features(spark, data_dir))


def nb_train_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole count model as ``label, word, n`` (four kinds of rows)."""
    return nb.nb_train(newswire_features(spark, data_dir))


def nb_top_words_per_label(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return nb.top_words_per_label(nb.label_word_counts(newswire_features(spark, data_dir)), k)


def vocabulary_size_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct words per category and over all lines (label ``*``), by HyperLogLog++.

    Each task folds its words into one sketch per label before the shuffle, so a category that
    covers a third of the corpus costs one sketch per task, not its token stream.
    """
    docs = newswire_features(spark, data_dir)
    return (
        docs.select(F.explode(F.concat(F.array(F.lit(nb.ALL)), F.array_distinct("labels"))).alias("label"), "tokens")
        .select("label", F.explode("tokens").alias("word"))
        .groupBy("label")
        .agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))
    )


def nb_classify(spark: SparkSession, data_dir: str, cutoff: str = DECEMBER) -> DataFrame:
    """Classify lines loaded from ``cutoff`` on with a model counted on the lines loaded before it."""
    when = F.to_timestamp(F.lit(cutoff))
    model = nb.nb_train(newswire_features(spark, data_dir, F.col("loaded_at") < when))
    return nb.classify(model, newswire_features(spark, data_dir, F.col("loaded_at") >= when))


def nb_classify_eval(spark: SparkSession, data_dir: str, cutoff: str = DECEMBER) -> DataFrame:
    """Accuracy per category of :func:`nb_classify` on the lines loaded from ``cutoff`` on."""
    when = F.to_timestamp(F.lit(cutoff))
    ensure_checkpoint_dir(spark)
    model = nb.nb_train(newswire_features(spark, data_dir, F.col("loaded_at") < when)).checkpoint()
    test = newswire_features(spark, data_dir, F.col("loaded_at") >= when).select("doc_id", "tokens", F.array_distinct("labels").alias("labels"))
    found = nb.classify(model, test).select("doc_id", F.col("label").alias("predicted"))
    judged = test.select("doc_id", "labels").join(found, "doc_id", "left").checkpoint()
    return nb.classification_counts(judged, model.where(F.col("word").isNull() & (F.col("label") != nb.ALL)).select("label"))


def write_count_table_query(spark: SparkSession, data_dir: str, num_files: int = 4, out_dir: str | None = None) -> DataFrame:
    """Write the count model as ``key<TAB>count`` files and return the lines read back."""
    out = out_dir or new_job_dir(spark, "count-table")
    write_count_table(nb_train_counts(spark, data_dir), out, num_files)
    return spark.read.text(out).select(F.col("value").alias("line"))


def save_count_model(docs: DataFrame, quarantine: DataFrame, out: str, num_files: int) -> DataFrame:
    """Train the count model on ``docs`` and write ``counts`` and ``quarantine`` under ``out``.

    Returns ``key, n`` read back from the written files.
    """
    quarantine.write.mode("errorifexists").parquet(posixpath.join(out, "quarantine"))
    write_count_table(nb.nb_train(nb.with_tokens_and_labels(docs)), posixpath.join(out, "counts"), num_files)
    return read_key_counts(docs.sparkSession, posixpath.join(out, "counts"))


def nb_train_job(spark: SparkSession, data_dir: str, num_files: int = 4, out_dir: str | None = None) -> DataFrame:
    """Train the count model from raw lines, write ``key<TAB>count`` files and the quarantine.

    Returns ``key, n`` read back from the written files.
    """
    docs, quarantine = newswire_docs(spark, data_dir)
    return save_count_model(docs, quarantine, out_dir or new_job_dir(spark, "nb-train"), num_files)


def nb_select_words_job(spark: SparkSession, data_dir: str, num_files: int = 4, out_dir: str | None = None) -> DataFrame:
    """Reduce the count model to words whose presence depends on a category, and write the smaller table.

    Writes ``counts`` and ``quarantine`` under ``out_dir`` and returns ``key, n`` read back from the files.
    """
    out = out_dir or new_job_dir(spark, "nb-select")
    docs, quarantine = newswire_docs(spark, data_dir)
    quarantine.write.mode("errorifexists").parquet(posixpath.join(out, "quarantine"))
    ensure_checkpoint_dir(spark)
    features = nb.with_tokens_and_labels(docs).select("tokens", "labels").checkpoint()
    model = nb.nb_train(features).checkpoint()
    write_count_table(nb.with_only_words(model, nb.dependent_words(features)), posixpath.join(out, "counts"), num_files)
    return read_key_counts(spark, posixpath.join(out, "counts"))


def read_key_counts(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    valid, _ = parse_count_lines(lines)
    return valid.select("key", "n")


def count_lines_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_count_lines(read_table(spark, data_dir, "count_lines"))


def read_count_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``line_id, file_name, label, word, n`` for every valid earlier count line.

    Rejected lines are written to ``quarantine`` under ``out_dir`` with their reason.
    """
    valid, bad = count_lines_table(spark, data_dir)
    bad.write.mode("errorifexists").parquet(posixpath.join(out_dir or new_job_dir(spark, "count-lines"), "quarantine"))
    return valid.select("line_id", "file_name", "label", "word", "n")


def nb_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the earlier count lines of all files by ``(label, word)``."""
    valid, _ = count_lines_table(spark, data_dir)
    return nb.merge_counts(valid)


def nb_merge_into_counts_job(spark: SparkSession, data_dir: str, num_files: int = 4, out_dir: str | None = None) -> DataFrame:
    """Add the counts of the newswire lines to the earlier count files and write the merged table.

    Keys compare exactly as text. Malformed earlier lines and tab-less newswire lines go to
    quarantine folders. Returns ``key, n`` read back from the merged files.
    """
    out = out_dir or new_job_dir(spark, "nb-merge")
    earlier, bad_counts = count_lines_table(spark, data_dir)
    docs, bad_lines = newswire_docs(spark, data_dir)
    bad_counts.write.mode("errorifexists").parquet(posixpath.join(out, "quarantine_counts"))
    bad_lines.write.mode("errorifexists").parquet(posixpath.join(out, "quarantine_lines"))
    new = count_lines(nb.nb_train(nb.with_tokens_and_labels(docs))).select("key", "n")
    merged = earlier.select("key", "n").unionByName(new).groupBy("key").agg(F.sum("n").cast("long").alias("n"))
    write_key_counts(merged, posixpath.join(out, "counts"), num_files)
    return read_key_counts(spark, posixpath.join(out, "counts"))
