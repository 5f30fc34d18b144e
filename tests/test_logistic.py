"""Logistic regression: exact small runs of both rate schedules, scoring rules, and learning."""

import math

import pytest
from pyspark.sql import functions as F

from lexifact.functions.text import bucket_of
from lexifact.operators import logistic as lr
from lexifact.plans import abstracts

TRAIN = [(1, "de,fr", "a a b"), (2, "fr", "b c"), (3, "de", "a c")]

# Weights of buckets 7, 8, 9 and the score of "a b" after two passes over TRAIN, 10 buckets.
COMPOUNDING = {
    "ca": (-0.288639168, -0.257607042, -0.212958276, 0.366735755),
    "de": (0.304231969, -0.154503285, -0.117280482, 0.537362396),
    "fr": (0.177430667, 0.259562052, 0.093339634, 0.607542223),
    "tr": (-0.289291403, -0.258189153, -0.213439496, 0.366449136),
}
EPOCH = {
    "ca": (-0.614811979, -0.462550819, -0.421274335, 0.254005407),
    "tr": (-0.614811979, -0.462550819, -0.421274335, 0.254005407),
    "de": (0.689909885, -0.079909238, -0.032585572, 0.647940950),
    "fr": (0.095208635, 0.497145225, -0.129404310, 0.643905048),
}


def _train(spark, rate, clock):
    docs = spark.createDataFrame(TRAIN, "doc_id long, label_field string, text string")
    docs = lr.parse_labels(docs, lr.DEFAULT_CLASSES)
    return lr.lr_train(docs, lr.DEFAULT_CLASSES, num_buckets=10, eta0=0.5, mu=0.1, epochs=2, num_shards=1,
                       rate=rate, clock=clock, order="id")


@pytest.mark.parametrize("rate,clock,expected", [("compounding", "per_class", COMPOUNDING), ("epoch", "per_document", EPOCH)])
def test_two_pass_goldens(spark, rate, clock, expected):
    weights = _train(spark, rate, clock)
    w = {(r["label"], r["bucket"]): r["weight"] for r in weights.collect()}
    test = spark.createDataFrame([(9, "a b"), (10, "")], "doc_id long, text string")
    p = {(r["doc_id"], r["label"]): r["p"] for r in lr.predict(test, weights, lr.DEFAULT_CLASSES, 10).collect()}
    for label, (w7, w8, w9, p_ab) in expected.items():
        assert w[(label, 7)] == pytest.approx(w7, abs=1e-8)
        assert w[(label, 8)] == pytest.approx(w8, abs=1e-8)
        assert w[(label, 9)] == pytest.approx(w9, abs=1e-8)
        assert p[(9, label)] == pytest.approx(p_ab, abs=1e-8)
    assert all(p[(10, c)] == 0.5 for c in lr.DEFAULT_CLASSES)


def test_scores_are_clamped(spark):
    weights = spark.createDataFrame([("de", 7, 100.0), ("fr", 7, -100.0)], "label string, bucket int, weight double")
    docs = spark.createDataFrame([(1, "a a a")], "doc_id long, text string")
    p = {r["label"]: r["p"] for r in lr.predict(docs, weights, ["de", "fr"], 10).collect()}
    assert p["de"] == pytest.approx(1 / (1 + math.exp(-20)))
    assert p["fr"] == pytest.approx(1 / (1 + math.exp(20)))


def test_schedule_is_layout_independent(spark, sf001):
    a = abstracts.lr_schedule(spark, sf001, epochs=3, num_shards=4)
    docs, _ = abstracts.training_docs(spark, sf001, abstracts.language_classes(spark, sf001)[0])
    b = lr.lr_schedule(docs.repartition(3), eta0=0.5, epochs=3, num_shards=4).withColumnRenamed("doc_id", "line_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    steps = a.groupBy("shard").agg(F.count("*").alias("n"), F.max("step").alias("m"), F.min("step").alias("lo")).collect()
    assert all(r["n"] == r["m"] and r["lo"] == 1 for r in steps)
    # all rows of an epoch come before those of the next inside a shard
    bad = a.alias("x").join(a.alias("y"), (F.col("x.shard") == F.col("y.shard")) & (F.col("x.epoch") < F.col("y.epoch"))
                            & (F.col("x.step") > F.col("y.step")))
    assert bad.count() == 0


def test_training_lowers_heldout_loss(spark, sf001):
    classes, _ = abstracts.language_classes(spark, sf001)
    weights = abstracts.lr_train(spark, sf001)
    assert weights.where(F.isnan("weight")).count() == 0
    good, _ = abstracts.training_docs(spark, sf001, classes)
    majority = [1 if v >= 0.5 else 0 for v in good.select(*[F.avg(F.col("y")[i]).alias(f"c{i}") for i in range(len(classes))]).first()]
    docs, _ = abstracts.abstract_docs(spark, sf001, "test")
    parsed = lr.parse_labels(docs, classes).where(F.col("label_error").isNull())
    scores = lr.predict(parsed.select("doc_id", "text"), weights, classes, 1024)
    truth = parsed.select("doc_id", F.posexplode("y").alias("ci", "y"))
    lab = F.array(*[F.lit(c) for c in classes])
    truth = truth.select("doc_id", F.element_at(lab, F.col("ci") + 1).alias("label"), "ci", "y")
    j = scores.join(truth, ["doc_id", "label"]).collect()
    loss = -sum(math.log(r["p"]) if r["y"] == 1 else math.log(1 - r["p"]) for r in j) / len(j)
    # the untrained model scores every pair 0.5, a log-loss of ln 2
    assert loss < math.log(2)
    ours = sum((r["p"] >= 0.5) == (r["y"] == 1) for r in j) / len(j)
    base = sum(majority[r["ci"]] == r["y"] for r in j) / len(j)
    assert ours > base - 0.02


def test_training_job_learns_at_scale(spark, data_root):
    import os

    d = os.path.join(data_root, "sf0.1")
    classes, _ = abstracts.language_classes(spark, d)
    weights = abstracts.lr_train_job(spark, d)
    good, _ = abstracts.training_docs(spark, d, classes)
    majority = [1 if v >= 0.5 else 0 for v in good.select(*[F.avg(F.col("y")[i]).alias(f"c{i}") for i in range(len(classes))]).first()]
    docs, _ = abstracts.abstract_docs(spark, d, "test")
    parsed = lr.parse_labels(docs, classes).where(F.col("label_error").isNull())
    scores = lr.predict(parsed.select("doc_id", "text"), weights, classes, 10_000)
    lab = F.array(*[F.lit(c) for c in classes])
    truth = parsed.select("doc_id", F.posexplode("y").alias("ci", "y")).select(
        "doc_id", F.element_at(lab, F.col("ci") + 1).alias("label"), "ci", "y")
    j = scores.join(truth, ["doc_id", "label"]).collect()
    ours = sum((r["p"] >= 0.5) == (r["y"] == 1) for r in j) / len(j)
    base = sum(majority[r["ci"]] == r["y"] for r in j) / len(j)
    assert ours > base + 0.02


def test_unknown_label_stops_the_job_when_asked(spark):
    docs = spark.createDataFrame([(1, "de"), (2, "xx")], "doc_id long, label_field string")
    assert lr.parse_labels(docs, ["de"]).count() == 2
    with pytest.raises(Exception, match="unknown label: xx"):
        lr.parse_labels(docs, ["de"], on_unknown="fail").count()


def test_long_class_lists_and_empty_texts_are_scored(spark):
    classes = [f"c{i}" for i in range(lr.CLASS_COLUMNS + 3)]
    bucket = spark.range(1).select(bucket_of(F.lit("a"), 10).alias("b")).first()["b"]
    weights = spark.createDataFrame([(classes[-1], bucket, 0.5)], "label string, bucket int, weight double")
    docs = spark.createDataFrame([(1, "a a"), (2, ""), (3, None)], "doc_id long, text string")
    p = {(r["doc_id"], r["label"]): r["p"] for r in lr.predict(docs, weights, classes, 10).collect()}
    assert len(p) == 3 * len(classes)
    assert p.pop((1, classes[-1])) == pytest.approx(1 / (1 + math.exp(-1)))
    assert set(p.values()) == {0.5}
