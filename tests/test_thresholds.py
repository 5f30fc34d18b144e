"""Thresholds per language against a plain search over all of them."""

import os

import pytest

from lexifact.plans import abstracts


def plain_f1(rows, code, threshold):
    tp = sum(p >= threshold and code in has for p, has in rows)
    fp = sum(p >= threshold and code not in has for p, has in rows)
    fn = sum(p < threshold and code in has for p, has in rows)
    return (2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0), tp, fp, fn


def test_thresholds_have_the_greatest_f1_of_the_training_lines(spark, data_root, tmp_path):
    folder, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "labels")
    got = {r.label: r for r in abstracts.lr_label_job(spark, folder, out_dir=out).collect()}
    classes, _ = abstracts.language_classes(spark, folder)
    scores = spark.read.parquet(os.path.join(out, "scores")).collect()
    assert sorted(got) == sorted(classes)
    for code in classes:
        sides = {s: [(r.p, r.pieces) for r in scores if r.label == code and r.labelled and r.split == s] for s in ("train", "test")}
        best, at = max((plain_f1(sides["train"], code, k / 100)[0], k / 100) for k in range(1, 100))
        f1, tp, fp, fn = plain_f1(sides["test"], code, at)
        r = got[code]
        assert (r.threshold, r.tp, r.fp, r.fn) == (at, tp, fp, fn)
        assert (r.train_f1, r.test_f1) == (pytest.approx(best), pytest.approx(f1))
    given = {r.line_id: r.codes for r in spark.read.parquet(os.path.join(out, "labels")).collect()}
    expected = {r.doc_id: [] for r in scores if r.split == "test"}
    for r in scores:
        if r.split == "test" and r.p >= got[r.label].threshold:
            expected[r.doc_id].append(r.label)
    assert given == {i: sorted(codes) for i, codes in expected.items()}
