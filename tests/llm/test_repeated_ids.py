"""Rows that share an id, or have none, are judged by their own content."""

import math

from pyspark.sql import functions as F

from lexifact.llm import near_dedup, repeated_passages, vector_dedup


def own_words(prefix, n):
    return "\x20".join(f"{prefix}{i}" for i in range(n))


def test_passages_are_cut_from_the_row_that_repeats_them(spark):
    shared = own_words("shared", 25)
    rows = [(None, own_words("a", 45)), (None, shared), (5, own_words("b", 45)), (5, f"{shared} end"), (5, own_words("c", 30)), (6, own_words("c", 30))]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [
        (None, 45, 0, rows[0][1]), (None, 25, 0, shared), (5, 45, 0, rows[2][1]), (5, 26, 25, "end"), (5, 30, 0, rows[4][1]), (6, 30, 30, ""),
    ]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got), key=str) == sorted(expected, key=str)


def test_near_duplicates_go_by_text_and_not_by_id(spark):
    one, near, other = own_words("a", 100), own_words("a", 98), own_words("b", 100)
    rows = [(1, one), (2, other), (2, near), (3, other), (None, one), (None, other)]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, 1, True), (2, 2, True), (2, 1, False), (3, 2, False), (None, None, True), (None, None, True)]
    assert sorted(((r.doc_id, r.group_id, r.kept) for r in got), key=str) == sorted(expected, key=str)


def test_vectors_with_one_id_link_only_when_close(spark):
    turned = [math.cos(0.1), math.sin(0.1)]
    rows = [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (2, turned, 0), (3, [0.0, 2.0], 0), (4, [-1.0, 0.0], 0), (4, [0.0, -1.0], 0), (None, [1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("kept", F.lit("x"))
    got = vector_dedup.vector_groups(table).collect()
    expected = [(1, 1, 1, True), (2, 1, 2, True), (2, 1, 1, False), (3, 1, 2, False), (4, 0, 4, True), (4, 0, 4, True), (None, 0, None, True)]
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in got), key=str) == sorted(expected, key=str)
