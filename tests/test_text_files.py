"""Jobs from text files to text files. All lines are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from lexifact.functions.text import bucket_of
from lexifact.plans import text_files
from lexifact.sources.labeled_text import numbered_lines


def write_lines(path, *files):
    path.mkdir()
    for i, lines in enumerate(files):
        (path / f"part-{i}.txt").write_text("".join(f"{line}\n" for line in lines), newline="")
    return str(path)


def test_lines_are_numbered_in_file_order(spark, tmp_path):
    files = [[f"{f}:{i}" for i in range(n)] for f, n in enumerate((700, 1, 0, 900))]
    path = write_lines(tmp_path / "in", *files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        got = numbered_lines(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line"] for r in sorted(got, key=lambda r: r["line_id"])] == sum(files, [])
    assert {r["line_id"] for r in got} == set(range(1601))


def test_count_model_from_files_to_files(spark, tmp_path):
    path = write_lines(tmp_path / "in", ["ACAT,BCAT\tone two two", "no tab here"], ["ACAT\ttwo"])
    got = {r["key"]: r["n"] for r in text_files.train_count_model(spark, path, str(tmp_path / "out"), num_files=2).collect()}
    assert got == {
        "Y=*": 2, "Y=ACAT": 2, "Y=BCAT": 1, "Y=ACAT,W=*": 4, "Y=BCAT,W=*": 3,
        "Y=ACAT,W=one": 1, "Y=ACAT,W=two": 3, "Y=BCAT,W=one": 1, "Y=BCAT,W=two": 2,
    }
    written = sum((f.read_text().splitlines() for f in (tmp_path / "out/counts").glob("*.txt")), [])
    assert sorted(written) == sorted(f"{k}\t{n}" for k, n in got.items())
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [(1, "no_tab")]


def test_languages_are_trained_and_scored_from_files(spark, tmp_path):
    train = write_lines(tmp_path / "train", ["de\tund der", "fr\tle et"] * 30 + ["xx\tund", "no tab"])
    test = write_lines(tmp_path / "test", ["de\tder und", "fr\tet le"])
    scores = text_files.train_and_score_languages(
        spark, train, test, str(tmp_path / "out"), classes=["de", "fr"], print_order=["fr", "de"], num_buckets=1000, num_shards=2)
    p = {(r["line_id"], r["label"]): r["p"] for r in scores.collect()}
    assert p[0, "de"] > 0.5 > p[0, "fr"] and p[1, "fr"] > 0.5 > p[1, "de"]
    printed = [r["line"] for r in numbered_lines(spark, str(tmp_path / "out/score/predictions")).orderBy("line_id").collect()]
    assert printed == [f"fr\t{p[i, 'fr']},de\t{p[i, 'de']}" for i in (0, 1)]
    rejected = spark.read.parquet(str(tmp_path / "out/train/quarantine")).select("line_id")
    assert {r["line_id"] for r in rejected.collect()} == {60, 61}


def test_only_a_line_feed_ends_a_line(spark, tmp_path):
    path = tmp_path / "in"
    path.mkdir()
    (path / "a.txt").write_bytes(b"ACAT\tone\rtwo\r\nBCAT\tlast")
    lines = {r["line_id"]: r["line"] for r in numbered_lines(spark, str(path)).collect()}
    assert lines == {0: "ACAT\tone\rtwo\r", 1: "BCAT\tlast"}


def test_spread_of_ratings_over_files_does_not_matter(spark, tmp_path):
    lines = [f"{u},{i},{(u * i) % 5 + 1}" for u in range(1, 9) for i in range(1, 7)] + ["1,1,5", "1,1,3", "1,1,5"]
    together = write_lines(tmp_path / "one", lines)
    apart = write_lines(tmp_path / "three", lines[::-3], lines[-2::-3], [], lines[-3::-3])
    got = [
        {(r["side"], r["id"]): r["factors"] for r in text_files.factorize_ratings(spark, p, p + "-out", rank=2, num_blocks=2, iterations=3).collect()}
        for p in (together, apart)
    ]
    assert got[0] == got[1]


def one_file_model(rows, passes, classes, bucket, eta=0.5, mu=0.1):
    """Weights after one file, by the rule applied line by line."""
    n, weights, last, ticks = len(rows) / passes, {}, {}, len(classes)
    for i, (label, words) in enumerate(rows, 1):
        eta /= (1 + i // n) ** 2
        for c, name in enumerate(classes):
            clock = ticks * (i - 1) + c + 1
            for b in {bucket[w] for w in words}:
                weights[c, b] = weights.get((c, b), 0.0) * (1 - 2 * eta * mu) ** (clock - last.get((c, b), 0))
                last[c, b] = clock
            p = 1 / (1 + math.exp(-sum(weights[c, bucket[w]] for w in words)))
            for w in words:
                weights[c, bucket[w]] += eta * ((name in label.split(",")) - p)
    return {k: w * (1 - 2 * eta * mu) ** (ticks * len(rows) - last[k]) for k, w in weights.items()}


def test_files_are_trained_in_the_order_they_give(spark, tmp_path):
    classes = ["de", "fr"]
    bucket = {w: spark.range(1).select(bucket_of(F.lit(w), 1000).alias("b")).first()["b"] for w in ("und", "der", "le", "et")}
    first = [("de", ["und", "der", "und"]), ("fr", ["le"]), ("de,fr", ["et", "der"]), ("fr", [])]
    second = [("fr", ["le", "et"]), ("de", ["der"])]
    laid_out = [rows + rows[::-1] + rows for rows in (first, second)]
    train = write_lines(tmp_path / "train", *[["\t".join((label, " ".join(words))) for label, words in rows] for rows in laid_out])
    test = write_lines(tmp_path / "test", ["\tund le", "\t"])
    scores = text_files.train_in_given_order(spark, train, test, str(tmp_path / "out"), classes=classes, print_order=["fr", "de"], num_buckets=1000)
    models = [one_file_model(rows, 3, classes, bucket) for rows in laid_out]
    p = {(r["line_no"], r["label"]): r["p"] for r in scores.collect()}
    for c, name in enumerate(classes):
        z = sum(m.get((c, bucket[w]), 0.0) for m in models for w in ("und", "le")) / 2
        assert p[1, name] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9) and p[2, name] == 0.5


@pytest.mark.parametrize("line", ["no tab", "xx\tund", "\tund"])
def test_a_bad_training_line_stops_the_job(spark, tmp_path, line):
    train, test = write_lines(tmp_path / "train", ["de\tund", line]), write_lines(tmp_path / "test", ["\tund"])
    with pytest.raises(Exception, match="no_tab|unknown_label|no_label"):
        text_files.train_in_given_order(spark, train, test, str(tmp_path / "out"), classes=["de"], print_order=["de"], passes=1)
