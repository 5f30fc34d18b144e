"""Round trips through the text formats, with malformed lines made up for the test."""

import math
import os

import pytest
from pyspark.sql import functions as F
from lexifact.sources.labeled_text import read_labeled_text
from lexifact.sources.predictions import prediction_lines, write_predictions
from lexifact.sources.ratings import parse_rating_lines, read_ratings


def test_labeled_text_files_keep_file_order(spark, tmp_path):
    d = tmp_path / "in"
    d.mkdir()
    (d / "a.txt").write_text("X,ACAT\tfirst\tline\nno tab\nBCAT\t\n")
    (d / "b.txt").write_text("CCAT\tthird\n")
    docs = read_labeled_text(spark, str(d)).orderBy("doc_id").collect()
    assert [(r["label_field"], r["text"]) for r in docs] == [("X,ACAT", "first\tline"), ("BCAT", ""), ("CCAT", "third")]
    assert [r["doc_id"] for r in docs] == sorted(r["doc_id"] for r in docs)
    with pytest.raises(Exception):
        read_labeled_text(spark, str(d), on_malformed="fail").collect()


def test_rating_lines(spark):
    lines = ["user_id,item_id,rating", "1,2,5", " 3, 4 ,2\r", "5,6,3.5,999", "7,,1", "0,2,3", "8;9;1", "", "9,10,-2",
             "99999999999999999999,1,1", "4,5,x"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")
    good, bad = parse_rating_lines(df)
    assert {(r["line_id"], r["user_id"], r["item_id"], r["rating"]) for r in good.collect()} == {
        (1, 1, 2, 5.0), (2, 3, 4, 2.0), (3, 5, 6, 3.5), (8, 9, 10, -2.0)}
    assert {r["line_id"] for r in bad.collect()} == {0, 4, 5, 6, 7, 9, 10}


def test_read_ratings_files(spark, tmp_path):
    p = tmp_path / "r.csv"
    p.write_text("1,2,5\n2,3,4\n")
    assert read_ratings(spark, str(p)).count() == 2
    p.write_text("1,2,5\nbad\n")
    with pytest.raises(Exception):
        read_ratings(spark, str(p), on_malformed="fail").collect()


def test_prediction_lines_read_back(spark, tmp_path):
    scores = spark.createDataFrame(
        [(2, "de", 0.1), (2, "nl", 1 / 3), (1, "nl", 0.5), (1, "de", 2.0611536181902037e-09)], "doc_id long, label string, p double"
    )
    out = str(tmp_path / "pred")
    write_predictions(scores, out, ["nl", "de"])
    lines = [r["value"] for r in spark.read.text(out).collect()]
    assert lines[0].startswith("nl\t0.5,de\t") and lines[1].startswith("nl\t0.333")
    back = [float(pair.split("\t")[1]) for pair in lines[0].split(",")]
    assert back == [0.5, 2.0611536181902037e-09]
    assert prediction_lines(scores, ["nl", "de"]).count() == 2


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    d = tmp_path / "many"
    d.mkdir()
    (d / "a.txt").write_text("".join(f"ACAT\tline {i:04d} of a\n" for i in range(300)))
    (d / "b.txt").write_text("".join(f"BCAT\tline {i:04d} of b\n" for i in range(50)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        docs = read_labeled_text(spark, str(d))
        assert spark.read.text(str(d)).rdd.getNumPartitions() > 4
        got = [(r["doc_id"], r["text"]) for r in docs.orderBy("doc_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [f"line {i:04d} of a" for i in range(300)] + [f"line {i:04d} of b" for i in range(50)]
    assert [t for _, t in got] == want
    assert [i for i, _ in got] == list(range(350))


def test_top_words_two_step_equals_one_window(spark):
    from pyspark.sql import Window

    from lexifact.operators.naive_bayes import top_words_per_label

    rows = [("A", f"w{i % 37}", (i * 7) % 11 + 1) for i in range(400)] + [("B", "x", 3), ("B", "y", 3)]
    wc = spark.createDataFrame(rows, "label string, word string, n long").groupBy("label", "word").agg(F.sum("n").alias("n"))
    got = top_words_per_label(wc, 5, salt=4).collect()
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("word").asc())
    want = wc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5).collect()
    def key(r):
        return (r["label"], r["rank"], r["word"], r["n"])

    assert sorted(map(key, got)) == sorted(map(key, want))
