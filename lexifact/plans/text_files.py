"""Training and scoring from text files to text files.

Every job reads the files under one path and writes its results and the lines it rejects into folders
under ``out``, which must not hold them yet.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.operators import logistic as lr
from lexifact.plans.abstracts import checked_labels, write_scores
from lexifact.plans.newswire import save_count_model
from lexifact.plans.ratings import factorize_and_export
from lexifact.functions.text import first_tab_split
from lexifact.sources.labeled_text import file_lines, numbered_lines, split_labeled_lines
from lexifact.sources.ratings import parse_rating_lines


def train_count_model(spark: SparkSession, lines_path: str, out: str, num_files: int = 4) -> DataFrame:
    """Count ``codes<TAB>body`` lines into ``counts`` (``key<TAB>count`` files); returns ``key, n``."""
    docs, no_tab = split_labeled_lines(numbered_lines(spark, lines_path))
    return save_count_model(docs, no_tab, out, num_files)


def train_and_score_languages(
    spark: SparkSession, train_path: str, test_path: str, out: str, *, classes: list[str] = lr.DEFAULT_CLASSES,
    print_order: list[str] = lr.DEFAULT_PRINT_ORDER, num_buckets: int = 10_000, eta0: float = 0.5, mu: float = 0.1,
    epochs: int = 20, num_shards: int = 8, seed: int = 42,
) -> DataFrame:
    """Train one regression per class on ``labels<TAB>body`` lines and score the lines of ``test_path``.

    Writes ``train/weights`` and ``score/predictions`` (one text line per test line, in file order).
    Returns ``line_id, label, p``.
    """
    docs, no_tab = split_labeled_lines(numbered_lines(spark, train_path))
    good, bad = checked_labels(docs, no_tab, classes)
    bad.write.mode("errorifexists").parquet(posixpath.join(out, "train", "quarantine"))
    weights_path = posixpath.join(out, "train", "weights")
    lr.lr_train(good, classes, num_buckets=num_buckets, eta0=eta0, mu=mu, epochs=epochs, num_shards=num_shards, seed=seed,
                rate="epoch", clock="per_document", penalty="per_corpus").write.mode("errorifexists").parquet(weights_path)
    test, no_tab = split_labeled_lines(numbered_lines(spark, test_path))
    scores = lr.predict(test, spark.read.parquet(weights_path), classes, num_buckets)
    return write_scores(spark, posixpath.join(out, "score"), scores, no_tab, print_order)


def laid_out_examples(spark: SparkSession, train_path: str, classes: list[str]) -> DataFrame:
    """``file, block, row, y, text`` of training files. A line without a tab or with a label that is not
    one of ``classes`` stops the job."""
    has_tab, label_field, body = first_tab_split("line")
    docs = lr.parse_labels(file_lines(spark, train_path).withColumn("label_field", label_field), classes)
    error = F.concat(F.coalesce(F.col("label_error"), F.lit("no_tab")), F.lit(" in "), F.col("file"), F.lit(": "), F.substring("line", 1, 80))
    # A filter stays in the plan whatever columns are read.
    checked = docs.where(F.when(has_tab & F.col("label_error").isNull(), True).otherwise(F.raise_error(error).cast("boolean")))
    return checked.select("file", "block", "row", "y", body.alias("text"))


def train_in_given_order(
    spark: SparkSession, train_path: str, test_path: str, out: str, *, classes: list[str] = lr.DEFAULT_CLASSES,
    print_order: list[str] = lr.DEFAULT_PRINT_ORDER, num_buckets: int = 10_000, eta0: float = 0.5, mu: float = 0.1, passes: int = 3,
    train_size: int | None = None,
) -> DataFrame:
    """Train on files whose lines are already shuffled and repeated, and score the lines of ``test_path``.

    Each file holds ``passes`` passes over its documents, or passes of ``train_size`` lines, and is trained
    from its first line to its last: the rate is divided by the squared pass number at every line, and each class has
    its own decay tick. The model is the mean of the files' models. Writes ``weights`` and ``score/predictions`` (one text
    line per test line, in file order). Returns ``line_no`` (from 1), ``label, p``.
    """
    weights_path = posixpath.join(out, "weights")
    lr.lr_train(
        laid_out_examples(spark, train_path, classes), classes, num_buckets=num_buckets, eta0=eta0, mu=mu, epochs=passes, num_shards=1,
        rate="compounding", clock="per_class", id_col="row", order_col="block", shard_col="file", train_size=train_size,
    ).write.mode("errorifexists").parquet(weights_path)
    test, no_tab = split_labeled_lines(numbered_lines(spark, test_path))
    scores = lr.predict(test, spark.read.parquet(weights_path), classes, num_buckets)
    written = write_scores(spark, posixpath.join(out, "score"), scores, no_tab, print_order)
    return written.select((F.col("line_id") + 1).alias("line_no"), "label", "p")


def factorize_ratings(
    spark: SparkSession, ratings_path: str, out: str, rank: int = 100, num_blocks: int = 10, iterations: int = 50,
    beta: float = 0.8, lam: float = 1.0, seed: int = 42, checkpoint_every: int = 5,
) -> DataFrame:
    """Factorize ``user,item,rating`` lines into the CSV matrices ``W`` and transposed ``H``.

    The result depends on the ratings and the seed, not on how the lines are spread over files.
    """
    ratings, bad = parse_rating_lines(numbered_lines(spark, ratings_path))
    return factorize_and_export(ratings, bad, out, rank=rank, num_blocks=num_blocks, iterations=iterations, beta=beta, lam=lam,
                                seed=seed, checkpoint_every=checkpoint_every)
