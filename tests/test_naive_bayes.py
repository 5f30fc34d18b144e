"""Naive Bayes count tables on hand-made lines, and their laws on the corpus."""

import math

import pytest
from pyspark.sql import functions as F

from lexifact.operators import naive_bayes as nb
from lexifact.plans import newswire
from lexifact.sources.labeled_text import split_labeled_lines

LINES = ["C11,CCAT,ECAT\toil up, oil!", "ECAT,ECAT\tup", "C11\tignored words", "GCAT\t", "no tab here"]
EXPECTED = {
    "Y=*\t4", "Y=CCAT\t1", "Y=CCAT,W=*\t3", "Y=CCAT,W=oil\t2", "Y=CCAT,W=up\t1", "Y=ECAT\t3",
    "Y=ECAT,W=*\t5", "Y=ECAT,W=oil\t2", "Y=ECAT,W=up\t3", "Y=GCAT\t1", "Y=GCAT,W=*\t0",
}


def _docs(spark):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(LINES)], "line_id long, line string")
    docs, bad = split_labeled_lines(df)
    return nb.with_tokens_and_labels(docs), bad


def test_operators_agree_with_model(spark):
    docs, _ = _docs(spark)
    model = {(r["label"], r["word"]): r["n"] for r in nb.nb_train(docs).collect()}
    for r in nb.label_word_counts(docs).collect():
        assert model[(r["label"], r["word"])] == r["n"]
    for r in nb.label_token_totals(docs).collect():
        assert model[(r["label"], "*")] == r["n"]
    for r in nb.label_doc_counts(docs).collect():
        assert model[(r["label"], None)] == r["n"]
    assert model[("*", None)] == nb.corpus_doc_count(docs).first()["n"]


def test_merging_split_corpus_equals_whole(spark, sf001):
    docs = newswire.newswire_features(spark, sf001)
    a = nb.nb_train(docs.where(F.col("doc_id") % 2 == 0))
    b = nb.nb_train(docs.where(F.col("doc_id") % 2 == 1))
    merged = nb.merge_counts(a, b).where(F.col("label") != "*")
    whole = nb.nb_train(docs).where(F.col("label") != "*")
    diff = merged.exceptAll(whole).count() + whole.exceptAll(merged).count()
    assert diff == 0
    # the corpus row of the merge is the sum of the two halves
    total = nb.merge_counts(a, b).where(F.col("label") == "*").first()["n"]
    assert total == nb.corpus_doc_count(docs).first()["n"]


def test_word_counts_sum_to_token_totals(spark, odd):
    docs = newswire.newswire_features(spark, odd)
    sums = nb.label_word_counts(docs).groupBy("label").agg(F.sum("n").alias("s"))
    totals = nb.label_token_totals(docs).where(F.col("n") > 0)
    j = sums.join(totals, "label", "full_outer")
    assert j.where(F.col("s").isNull() | F.col("n").isNull() | (F.col("s") != F.col("n"))).count() == 0


def test_classify_picks_the_best_label(spark):
    train = spark.createDataFrame(
        [(1, "ACAT", "apple apple pie"), (2, "BCAT", "bolt nut bolt"), (3, "ACAT", "apple tart")],
        "doc_id long, label_field string, text string",
    )
    test = spark.createDataFrame([(10, "", "apple"), (11, "", "bolt nut"), (12, "", "")], "doc_id long, label_field string, text string")
    model = nb.nb_train(nb.with_tokens_and_labels(train))
    got = {r["doc_id"]: r["label"] for r in nb.classify(model, nb.with_tokens_and_labels(test)).collect()}
    assert got == {10: "ACAT", 11: "BCAT", 12: "ACAT"}


def test_classify_scores_match_the_smoothed_formula(spark):
    train = spark.createDataFrame(
        [(1, "ACAT", "a a b"), (2, "BCAT", "b c"), (3, "ACAT,BCAT", "c"), (4, "", "d")], "doc_id long, label_field string, text string")
    docs = spark.createDataFrame([(7, ["a", "c", "c", "x"]), (8, ["b"]), (9, [])], "doc_id long, tokens array<string>")
    got = {r["doc_id"]: (r["label"], r["score"]) for r in nb.classify(nb.nb_train(nb.with_tokens_and_labels(train)), docs).collect()}
    words = {"ACAT": ["a", "a", "b", "c"], "BCAT": ["b", "c", "c"]}
    vocabulary = len({w for ws in words.values() for w in ws})
    for row in docs.collect():
        scores = {
            label: math.log((2 + 1) / (4 + 2)) + sum(math.log((ws.count(w) + 1) / (len(ws) + vocabulary)) for w in row["tokens"])
            for label, ws in words.items()
        }
        best = min(scores, key=lambda k: (-round(scores[k], 9), k))
        assert got[row["doc_id"]] == (best, pytest.approx(scores[best]))
