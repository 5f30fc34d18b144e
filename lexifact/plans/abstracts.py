"""Logistic-regression jobs over the ``abstract_lines`` table (``langs<TAB>body`` lines).

The classes are the codes of the ``language_codes`` table in ``class_index`` order; scores print
in ``print_pos`` order. Training lines need a tab and labels that are all known codes.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.functions.text import tokenize
from lexifact.operators import logistic as lr
from lexifact.plans.common import spread
from lexifact.sources.labeled_text import split_labeled_lines
from lexifact.sources.predictions import prediction_lines, write_predictions
from lexifact.sources.tables import read_table
from lexifact.sources.workspace import new_job_dir

MAX_CLASSES = 10_000
MAX_MODELS = 64


def language_classes(spark: SparkSession, data_dir: str) -> tuple[list[str], list[str]]:
    """``(classes in class_index order, codes in print order)`` from the small code table."""
    codes = read_table(spark, data_dir, "language_codes")
    if codes.count() > MAX_CLASSES:
        raise ValueError("language_codes is larger than a class list can be")
    rows = codes.select("code", "class_index", "print_pos").collect()
    return [r["code"] for r in sorted(rows, key=lambda r: r["class_index"])], [
        r["code"] for r in sorted(rows, key=lambda r: r["print_pos"])
    ]


def abstract_docs(spark: SparkSession, data_dir: str, split: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(documents[doc_id, label_field, text, split], quarantine[line_id, reason, split])``."""
    lines = read_table(spark, data_dir, "abstract_lines").select("line_id", "line", "split")
    if split is not None:
        lines = lines.where(F.col("split") == split)
    docs, quarantine = split_labeled_lines(spread(lines))
    return docs.drop("line"), quarantine


def checked_labels(docs: DataFrame, no_tab: DataFrame, classes: list[str]) -> tuple[DataFrame, DataFrame]:
    """Documents with ``y``, and every rejected line with its reason."""
    parsed = lr.parse_labels(docs, classes)
    good = parsed.where(F.col("label_error").isNull()).select("doc_id", "y", "text")
    bad = parsed.where(F.col("label_error").isNotNull()).select(
        F.col("doc_id").alias("line_id"), F.col("label_error").alias("reason")
    )
    return good, no_tab.select("line_id", "reason").unionByName(bad)


def training_docs(spark: SparkSession, data_dir: str, classes: list[str]) -> tuple[DataFrame, DataFrame]:
    """Training documents with ``y``, and every rejected training line with its reason."""
    return checked_labels(*abstract_docs(spark, data_dir, "train"), classes)


def published_weights(spark: SparkSession, data_dir: str, model_id: str) -> tuple[DataFrame, int]:
    w = read_table(spark, data_dir, "published_weights").where(F.col("model_id") == model_id)
    n = w.select(F.max("num_buckets").alias("n")).first()["n"]
    if n is None:
        raise ValueError(f"model {model_id} has no weights")
    return w.select("label", "bucket", "weight"), int(n)


def quarantine_labeled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, line_id, reason`` for every newswire or abstract line the jobs reject."""
    from lexifact.plans.newswire import newswire_docs

    classes, _ = language_classes(spark, data_dir)
    _, news_bad = newswire_docs(spark, data_dir)
    _, train_bad = training_docs(spark, data_dir, classes)
    _, test_bad = abstract_docs(spark, data_dir, "test")
    abstract_bad = train_bad.unionByName(test_bad.select("line_id", "reason"))
    return news_bad.select(F.lit("newswire").alias("source"), "line_id", "reason").unionByName(
        abstract_bad.select(F.lit("abstract").alias("source"), "line_id", "reason")
    )


def encode_language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, y``: multi-hot class vector of every accepted training line."""
    classes, _ = language_classes(spark, data_dir)
    good, _ = training_docs(spark, data_dir, classes)
    return good.select(F.col("doc_id").alias("line_id"), "y")


def hash_features(spark: SparkSession, data_dir: str, num_buckets: int = 10_000) -> DataFrame:
    """``line_id, bucket, tf`` over all abstracts with a tab, both splits."""
    docs, _ = abstract_docs(spark, data_dir)
    return lr.hash_features(docs, num_buckets).withColumnRenamed("doc_id", "line_id")


def bucket_collisions(spark: SparkSession, data_dir: str, num_buckets: int = 10_000) -> DataFrame:
    """``bucket, distinct_words, occurrences``: how many distinct words share each bucket."""
    from lexifact.functions.text import bucket_of

    docs, _ = abstract_docs(spark, data_dir)
    words = docs.select(F.explode(tokenize("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("occ"))
    return (
        words.select(bucket_of("word", num_buckets).alias("bucket"), "occ")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("distinct_words"), F.sum("occ").cast("long").alias("occurrences"))
    )


def lr_schedule(spark: SparkSession, data_dir: str, epochs: int = 20, num_shards: int = 8, eta0: float = 0.5, seed: int = 42) -> DataFrame:
    """``line_id, epoch, shard, step, eta`` for the accepted training lines."""
    classes, _ = language_classes(spark, data_dir)
    good, _ = training_docs(spark, data_dir, classes)
    return lr.lr_schedule(good, eta0=eta0, epochs=epochs, num_shards=num_shards, seed=seed).withColumnRenamed(
        "doc_id", "line_id"
    )


def _fit_state(spark, data_dir, *, num_buckets, eta0, mu, epochs, num_shards, seed):
    classes, _ = language_classes(spark, data_dir)
    good, _ = training_docs(spark, data_dir, classes)
    feats = lr.with_buckets(good, num_buckets).select("doc_id", "y", "buckets")
    schedule = lr.lr_schedule(good, eta0=eta0, epochs=epochs, num_shards=num_shards, seed=seed)
    state = lr.lr_fit_shards(schedule, feats, num_classes=len(classes), num_buckets=num_buckets, mu=mu, eta0=eta0,
                             num_shards=num_shards)
    return classes, schedule, state


def lr_fit_shards(spark: SparkSession, data_dir: str, num_buckets: int = 1024, eta0: float = 0.01, mu: float = 0.1,
                  epochs: int = 2, num_shards: int = 8, seed: int = 42) -> DataFrame:
    """Per-shard weights before their final decay, with each weight's last-touched step."""
    classes, _, state = _fit_state(spark, data_dir, num_buckets=num_buckets, eta0=eta0, mu=mu, epochs=epochs,
                                   num_shards=num_shards, seed=seed)
    labels = F.array(*[F.lit(c) for c in classes])
    return state.select("shard", F.element_at(labels, F.col("class_index") + 1).alias("label"), "bucket", "weight",
                        "last_step", "end_clock", "end_eta")


def lr_finalize(spark: SparkSession, data_dir: str, num_buckets: int = 1024, eta0: float = 0.01, mu: float = 0.1,
                epochs: int = 2, num_shards: int = 8, seed: int = 42) -> DataFrame:
    """Shard weights after their outstanding decay, averaged into one model: ``label, bucket, weight``."""
    classes, schedule, state = _fit_state(spark, data_dir, num_buckets=num_buckets, eta0=eta0, mu=mu, epochs=epochs,
                                          num_shards=num_shards, seed=seed)
    model = lr.lr_finalize(state, mu=mu, num_shards_nonempty=schedule.select("shard").distinct().count())
    labels = F.array(*[F.lit(c) for c in classes])
    return model.select(F.element_at(labels, F.col("class_index") + 1).alias("label"), "bucket", "weight")


def lr_train_one_shard(spark: SparkSession, data_dir: str, num_buckets: int = 10_000, eta0: float = 0.5, mu: float = 0.1) -> DataFrame:
    """The single-pass trainer: one shard, lines in id order, compounding rate, per-class clock."""
    classes, _ = language_classes(spark, data_dir)
    good, _ = training_docs(spark, data_dir, classes)
    feats = lr.with_buckets(good, num_buckets).select("doc_id", "y", "buckets")
    schedule = lr.lr_schedule(good, eta0=eta0, epochs=1, num_shards=1, rate="compounding", order="id")
    state = lr.lr_fit_shards(schedule, feats, num_classes=len(classes), num_buckets=num_buckets, mu=mu,
                             rate="compounding", clock="per_class", eta0=eta0)
    model = lr.lr_finalize(state, mu=mu, num_shards_nonempty=1)
    labels = F.array(*[F.lit(c) for c in classes])
    return model.select(F.element_at(labels, F.col("class_index") + 1).alias("label"), "bucket", "weight")


def train_languages(spark: SparkSession, data_dir: str, *, num_buckets: int, eta0: float, mu: float, epochs: int,
                    num_shards: int, seed: int = 42, clock: str = "per_class", rate: str = "epoch",
                    penalty: str = "per_example") -> tuple[DataFrame, list[str], DataFrame]:
    """``(weights[label, bucket, weight], classes, quarantine)`` by sharded SGD on training lines."""
    classes, _ = language_classes(spark, data_dir)
    good, bad = training_docs(spark, data_dir, classes)
    weights = lr.lr_train(good, classes, num_buckets=num_buckets, eta0=eta0, mu=mu, epochs=epochs,
                          num_shards=num_shards, seed=seed, rate=rate, clock=clock, penalty=penalty)
    return weights, classes, bad


def lr_train(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """14 language regressions on 1,024 buckets: rate 0.01/epoch^2, mu 0.1, 2 epochs, 8 shards.

    Each shard runs the update of the single-pass trainer, with one decay tick per document and class.
    """
    weights, _, _ = train_languages(spark, data_dir, num_buckets=1024, eta0=0.01, mu=0.1, epochs=2, num_shards=8, seed=seed)
    return weights


def lr_predict(spark: SparkSession, data_dir: str, model_id: str = "lr-2026-12") -> DataFrame:
    """``line_id, label, p`` for every abstract with a tab, both splits, under a published model."""
    classes, _ = language_classes(spark, data_dir)
    weights, n = published_weights(spark, data_dir, model_id)
    docs, _ = abstract_docs(spark, data_dir)
    return lr.predict(docs, weights, classes, n).withColumnRenamed("doc_id", "line_id")


def lr_heldout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model_id, label, n, accuracy, log_loss`` of every published model on labelled test lines."""
    classes, _ = language_classes(spark, data_dir)
    docs, _ = abstract_docs(spark, data_dir, "test")
    parsed = lr.parse_labels(docs, classes).where(F.col("label_error").isNull())
    truth = parsed.select("doc_id", F.posexplode("y").alias("ci", "y")).select(
        "doc_id", F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("ci") + 1).alias("label"), "y"
    )
    # One plan branch per model: the model list is read to the driver only below a fixed bound.
    models = read_table(spark, data_dir, "published_weights").select("model_id", "num_buckets").distinct()
    models = models.limit(MAX_MODELS + 1).collect()
    if len(models) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} published models; evaluate them in groups")
    scored = None
    for m in sorted(models, key=lambda r: r["model_id"]):
        weights = read_table(spark, data_dir, "published_weights").where(F.col("model_id") == m["model_id"])
        s = lr.predict(parsed.select("doc_id", "text"), weights, classes, int(m["num_buckets"])).withColumn(
            "model_id", F.lit(m["model_id"])
        )
        scored = s if scored is None else scored.unionByName(s)
    joined = scored.join(truth, ["doc_id", "label"])
    correct = ((F.col("p") >= 0.5).cast("int") == F.col("y")).cast("double")
    loss = F.when(F.col("y") == 1, -F.log(F.col("p"))).otherwise(-F.log(F.lit(1.0) - F.col("p")))
    return joined.groupBy("model_id", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg(correct).alias("accuracy"), F.avg(loss).alias("log_loss")
    )


def score_test_lines(spark: SparkSession, data_dir: str, weights: DataFrame, classes: list[str], num_buckets: int) -> tuple[DataFrame, DataFrame]:
    docs, no_tab = abstract_docs(spark, data_dir, "test")
    return lr.predict(docs, weights, classes, num_buckets), no_tab.select("line_id", "reason")


def lr_score_job(spark: SparkSession, data_dir: str, model_id: str = "lr-2026-11", out_dir: str | None = None) -> DataFrame:
    """Score test abstracts with a published model and write one prediction line per document.

    Writes ``predictions`` (text, in line id order), ``scores`` (Parquet) and ``quarantine``.
    Returns ``line_id, label, p`` read back from the written scores.
    """
    out = out_dir or new_job_dir(spark, "lr-score")
    classes, order = language_classes(spark, data_dir)
    weights, n = published_weights(spark, data_dir, model_id)
    scores, quarantine = score_test_lines(spark, data_dir, weights, classes, n)
    return write_scores(spark, out, scores, quarantine, order)


def write_scores(spark: SparkSession, out: str, scores: DataFrame, quarantine: DataFrame, order: list[str]) -> DataFrame:
    """Write ``scores``, their prediction lines and the rejected lines; returns ``line_id, label, p``."""
    quarantine.write.mode("errorifexists").parquet(posixpath.join(out, "quarantine"))
    scores.write.mode("errorifexists").parquet(posixpath.join(out, "scores"))
    saved = spark.read.parquet(posixpath.join(out, "scores"))
    write_predictions(saved, posixpath.join(out, "predictions"), order)
    return saved.withColumnRenamed("doc_id", "line_id")


def write_predictions_query(spark: SparkSession, data_dir: str, model_id: str = "lr-2026-11", out_dir: str | None = None) -> DataFrame:
    """``line_id, line``: the prediction line of every scored test abstract (also written as text)."""
    out = out_dir or new_job_dir(spark, "predictions")
    _, order = language_classes(spark, data_dir)
    saved = lr_score_job(spark, data_dir, model_id, out_dir=out)
    return prediction_lines(saved, order, id_col="line_id")


def lr_train_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, num_shards: int = 8, seed: int = 42) -> DataFrame:
    """Train the language regressions (10,000 buckets, rate 0.5, mu 0.1, 20 passes) and save them.

    Passes use the ``0.5 / epoch^2`` rate and one decay tick per document. The penalty is
    ``mu |w|^2`` on the whole objective (each example pays ``1/n`` of it): paying the full ``mu``
    on every example would wipe out the weight of any word rarer than a few percent of documents
    between two of its occurrences. Writes ``weights`` (Parquet) and ``quarantine``; returns the
    saved weight table.
    """
    out = out_dir or new_job_dir(spark, "lr-train")
    weights, _, bad = train_languages(spark, data_dir, num_buckets=10_000, eta0=0.5, mu=0.1, epochs=20,
                                      num_shards=num_shards, seed=seed, clock="per_document", penalty="per_corpus")
    bad.write.mode("errorifexists").parquet(posixpath.join(out, "quarantine"))
    weights.write.mode("errorifexists").parquet(posixpath.join(out, "weights"))
    return spark.read.parquet(posixpath.join(out, "weights"))


def lr_train_score_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, num_shards: int = 8, seed: int = 42) -> DataFrame:
    """Train as :func:`lr_train_job`, then score every test abstract with the new weights."""
    out = out_dir or new_job_dir(spark, "lr-train-score")
    weights = lr_train_job(spark, data_dir, out_dir=posixpath.join(out, "train"), num_shards=num_shards, seed=seed)
    classes, order = language_classes(spark, data_dir)
    scores, quarantine = score_test_lines(spark, data_dir, weights, classes, 10_000)
    return write_scores(spark, posixpath.join(out, "score"), scores, quarantine, order)


def lr_train_job_accuracy(spark: SparkSession, data_dir: str, published: tuple[str, ...] = ("lr-2026-11", "lr-2026-12"), out_dir: str | None = None) -> DataFrame:
    """Held-out accuracy per class of a newly trained model (saved under ``out_dir``) beside published ones.

    ``majority`` is the accuracy of always answering with the class's more frequent training value. A probability of
    one half or more counts as yes. Accuracies are NULL where no test line has readable labels.
    """
    classes, _ = language_classes(spark, data_dir)
    models = {"trained": (lr_train_job(spark, data_dir, out_dir=out_dir), 10_000)}
    models |= {m.replace("-", "_"): published_weights(spark, data_dir, m) for m in published}
    test, _ = checked_labels(*abstract_docs(spark, data_dir, "test"), classes)
    shares = training_docs(spark, data_dir, classes)[0].agg(*[F.avg(F.col("y")[c]).alias(f"c{c}") for c in range(len(classes))]).first()
    usual = F.array(*[F.lit(int((share or 0) > 0.5)) for share in shares])
    place = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")).cast("int")
    judged = lr.predict_models(test, models, classes).join(test.select("doc_id", "y"), "doc_id").withColumn("true", F.element_at("y", place))
    right = {"majority": F.element_at(usual, place) == F.col("true")} | {m: (F.col(m) >= 0.5).cast("int") == F.col("true") for m in models}
    found = judged.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *[F.avg(r.cast("double")).alias(m) for m, r in right.items()])
    codes = read_table(spark, data_dir, "language_codes").select(F.col("code").alias("label"))
    return codes.join(found, "label", "left").select("label", F.coalesce("n", F.lit(0)).alias("n"), *right)


def lr_label_job(spark: SparkSession, data_dir: str, model_id: str = "lr-2026-11", out_dir: str | None = None) -> DataFrame:
    """Choose each language's threshold on the training abstracts, label the test abstracts with it, and report the result.

    Writes ``report``, ``labels`` (line_id, codes) of every test line with a tab, and ``quarantine`` under ``out_dir``.
    """
    out = out_dir or new_job_dir(spark, "lr-label")
    classes, _ = language_classes(spark, data_dir)
    weights, n = published_weights(spark, data_dir, model_id)
    docs, no_tab = abstract_docs(spark, data_dir)
    no_tab.select("line_id", "reason").write.mode("errorifexists").parquet(posixpath.join(out, "quarantine"))
    truth = lr.parse_labels(docs, classes).select("doc_id", "split", "pieces", F.col("label_error").isNull().alias("labelled"))
    lr.predict(docs, weights, classes, n).join(truth, "doc_id").write.mode("errorifexists").parquet(posixpath.join(out, "scores"))
    scores = spark.read.parquet(posixpath.join(out, "scores"))
    judged = scores.where("labelled").select("label", "p", F.array_contains("pieces", F.col("label")).alias("has"), (F.col("split") == "train").alias("train"))
    codes = spark.createDataFrame([(c,) for c in classes], "label string")
    lr.threshold_report(judged, codes).write.mode("errorifexists").parquet(posixpath.join(out, "report"))
    report = spark.read.parquet(posixpath.join(out, "report"))
    given = scores.where("split = 'test'").join(report.select("label", "threshold"), "label")
    labels = given.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.when(F.col("p") >= F.col("threshold"), F.col("label")))).alias("codes"))
    labels.withColumnRenamed("doc_id", "line_id").write.mode("errorifexists").parquet(posixpath.join(out, "labels"))
    return report
