"""Tokenizer, category labels, language labels and the hashing trick on small hand-made rows."""

from pyspark.sql import functions as F

from lexifact.functions.text import bucket_of, cat_labels, java_string_hash, tokenize
from lexifact.operators.logistic import DEFAULT_CLASSES, parse_labels


def test_tokens(spark):
    rows = [
        (" Don't re-use U.S. $3.50 a_b --", ["Dont", "reuse", "US", "350", "a_b"]),
        ("café Straße 日本", ["caf", "Strae"]),
        ("Oil oil", ["Oil", "oil"]),
        ("a b\u000bc\td", ["ab", "c", "d"]),
        ("x　y\r\nz\fw", ["xy", "z", "w"]),
        ("", []),
        (None, []),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r["k"] for r in df.select(tokenize("t").alias("k")).collect()]
    assert got == [k for _, k in rows]


def test_retokenizing_is_stable(spark):
    df = spark.createDataFrame([("a-b c d  e!f",)], "t string")
    once = df.select(F.array_join(tokenize("t"), " ").alias("t"))
    assert once.select(tokenize("t").alias("k")).first()["k"] == df.select(tokenize("t").alias("k")).first()["k"]


def test_cat_labels(spark):
    rows = [
        ("G15,GCAT", ["GCAT"]),
        ("CCAT,CCAT", ["CCAT", "CCAT"]),
        ("CAT,CATS,ccat,X-ECAT", ["CAT", "ECAT"]),
        ("C11", []),
        (" BCAT, FCAT,", ["BCAT", "FCAT"]),
        ("", []),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "f string")
    assert [r["l"] for r in df.select(cat_labels("f").alias("l")).collect()] == [k for _, k in rows]


def test_java_hash_and_buckets(spark):
    rows = [("a", 97, 97), ("oil", 110034, 34), ("Aa", 2112, 2112), ("BB", 2112, 2112),
            ("treatment", -63342472, 2472), ("polygenelubricants", -2147483648, 3648)]
    df = spark.createDataFrame([(w,) for w, _, _ in rows], "w string")
    got = df.select(java_string_hash("w").alias("h"), bucket_of("w", 10_000).alias("b")).collect()
    assert [(r["h"], r["b"]) for r in got] == [(h, b) for _, h, b in rows]


def test_language_labels(spark):
    rows = [("fr,de", None, {"de", "fr"}), ("de,de", None, {"de"}), ("pt,", None, {"pt"}),
            ("en", "unknown_label", None), ("", "no_label", None), ("DE", "unknown_label", None),
            (" fr", "unknown_label", None), (",", "no_label", None)]
    df = spark.createDataFrame([(f,) for f, _, _ in rows], "label_field string")
    got = parse_labels(df, DEFAULT_CLASSES).collect()
    for r, (_, err, pos) in zip(got, rows):
        assert r["label_error"] == err
        if pos is not None:
            assert {DEFAULT_CLASSES[i] for i, v in enumerate(r["y"]) if v} == pos
