"""Choosing, extending and judging trained models. Ratings, events and lines are made up unless read from the tables."""

import os
import posixpath

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexifact.operators import factorization as mf
from lexifact.operators import logistic as lr
from lexifact.operators import naive_bayes as nb
from lexifact.plans import abstracts, newswire, ratings


def vectors(rows):
    return {(r["side"], r["id"]): np.array(r["factors"]) for r in rows}


def test_settings_trained_side_by_side_equal_single_runs(spark):
    rnd = np.random.default_rng(4)
    rows = [(int(u), int(i), float(v)) for u, i, v in zip(rnd.integers(1, 30, 400), rnd.integers(1, 20, 400), rnd.integers(1, 6, 400))]
    rated = mf.with_counts(spark.createDataFrame(rows, "user_id long, item_id long, rating double")).checkpoint()
    settings = [mf.Setting(2, 0.1), mf.Setting(5, 1.0)]
    together = mf.dsgd_train_settings(rated, settings, num_blocks=2, iterations=3, beta=0.6, seed=7).collect()
    for i, s in enumerate(settings):
        alone, _ = mf.dsgd_train(rated, rank=s.rank, num_blocks=2, iterations=3, beta=0.6, lam=s.lam, seed=7)
        want, got = vectors(alone.collect()), vectors(r for r in together if r["setting"] == i)
        assert got.keys() == want.keys()
        for key, vector in want.items():
            assert got[key][: s.rank] == pytest.approx(vector, rel=1e-9)
            assert not got[key][s.rank :].any()
    with pytest.raises(ValueError):
        mf.dsgd_train_settings(rated, [mf.Setting(2, 0.0)], num_blocks=2, iterations=1, beta=0.6)


def test_selection_ignores_held_out_ratings_until_the_end(spark, tmp_path):
    """Changing the held-out ratings must not change the training error of any setting."""
    rnd = np.random.default_rng(5)
    lines = [(k, "f", int(u), int(i), int(v)) for k, (u, i, v) in enumerate(zip(rnd.integers(1, 40, 600), rnd.integers(1, 30, 600), rnd.integers(1, 6, 600)))]
    reports = []
    for change in (0, 3):
        folder = str(tmp_path / f"tables-{change}")
        text = [(k, f, f"{u},{i},{v + change if (u % 10 + i % 10) in (0, 10) else v}") for k, f, u, i, v in lines]
        spark.createDataFrame(text, "line_id long, file_name string, line string").write.parquet(posixpath.join(folder, "rating_lines.parquet"))
        out = str(tmp_path / f"out-{change}")
        rows = ratings.dsgd_select_settings_job(spark, folder, [mf.Setting(2, 0.1), mf.Setting(3, 0.1)], iterations=2, out_dir=out).collect()
        reports.append({r["num_factors"]: r for r in rows})
        best = min(rows, key=lambda r: (r["heldout_rmse"], r["num_factors"]))
        assert [r["num_factors"] for r in rows if r["chosen"]] == [best["num_factors"]]
        saved = spark.read.parquet(posixpath.join(out, "factors"))
        assert {len(r["factors"]) for r in saved.collect()} == {best["num_factors"]}
        assert saved.count() == len({u for _, _, u, _, _ in lines}) + len({i for _, _, _, i, _ in lines})
    for rank, row in reports[0].items():
        assert row["train_rmse"] == pytest.approx(reports[1][rank]["train_rmse"], rel=1e-12)
        assert row["heldout_rmse"] != reports[1][rank]["heldout_rmse"]
        assert row["n_heldout"] == sum((u % 10 + i % 10) in (0, 10) for _, _, u, i, _ in lines)


def test_fold_in_equals_a_plain_solution(spark):
    rnd = np.random.default_rng(6)
    items = {i: rnd.normal(size=3) for i in range(1, 8)}
    rows = [(int(u), int(i), float(v)) for u, i, v in zip(rnd.integers(1, 6, 60), rnd.integers(1, 11, 60), rnd.integers(1, 6, 60))]
    rows += [(7, 1, float("nan")), (7, 2, None), (8, 99, 4.0), (9, 1, 2.0)]
    rated = spark.createDataFrame(rows, "user_id long, item_id long, rating double").repartition(3)
    h = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id long, factors array<double>")
    got = {r["user_id"]: r for r in mf.fold_in_users(rated, h, rank=3, lam=0.5).collect()}
    assert got.keys() == {1, 2, 3, 4, 5, 9}
    for user, row in got.items():
        mine = [(items[i], v) for u, i, v in rows if u == user and i in items]
        a = np.array([x for x, _ in mine])
        want = np.linalg.solve(a.T @ a + 0.5 * np.eye(3), a.T @ np.array([v for _, v in mine]))
        assert row["n_ratings"] == len(mine) and row["factors"] == pytest.approx(want, rel=1e-9)


def test_folded_in_users_were_unknown(spark, odd):
    users = {r["user_id"] for r in ratings.mf_fold_in_users(spark, odd).collect()}
    saved = {r["id"] for r in ratings.saved_factors(spark, odd)[0].where("side = 'w'").collect()}
    assert users and not users & saved


def test_heldout_error_of_saved_factors(spark, sf001):
    (row,) = ratings.dsgd_heldout_rmse(spark, sf001).collect()
    saved = vectors(ratings.saved_factors(spark, sf001)[0].collect())
    last = spark.read.parquet(os.path.join(sf001, "factor_checkpoint.parquet")).where(F.col("iteration") == row["iteration"]).agg(F.max("saved_at")).first()[0]
    events = spark.read.parquet(os.path.join(sf001, "rating_events.parquet")).collect()
    known = {e["event_id"] for e in events if e["ingest_time"] <= last}
    later = {(e["event_id"], e["user_id"], e["item_id"], e["rating"]) for e in events
             if e["ingest_time"] > last and e["op"] == "upsert" and e["rating"] is not None and e["event_id"] not in known}
    squares = [(v - saved["w", u] @ saved["h", i]) ** 2 for _, u, i, v in later if ("w", u) in saved and ("h", i) in saved]
    assert (row["n_ratings"], row["n_scored"]) == (len(later), len(squares))
    assert row["rmse"] == pytest.approx(np.sqrt(np.mean(squares)))


def test_classification_counts_keep_their_laws(spark):
    judged = spark.createDataFrame(
        [(["ACAT", "BCAT"], "ACAT"), (["BCAT"], "ACAT"), ([], "BCAT"), (["NEWCAT"], None)], "labels array<string>, predicted string")
    known = spark.createDataFrame([("ACAT",), ("OLDCAT",)], "label string")
    got = {r["label"]: tuple(r)[1:] for r in nb.classification_counts(judged, known).collect()}
    assert got == {"ACAT": (4, 1, 2, 1, 0.75), "BCAT": (4, 2, 1, 0, 0.25), "NEWCAT": (4, 1, 0, 0, 0.75), "OLDCAT": (4, 0, 0, 0, 1.0)}
    empty = nb.classification_counts(judged.where("false"), known).collect()
    assert {tuple(r) for r in empty} == {("ACAT", 0, 0, 0, 0, None), ("OLDCAT", 0, 0, 0, 0, None)}


def test_classifier_evaluation_agrees_with_its_predictions(spark, sf001):
    rows = newswire.nb_classify_eval(spark, sf001).collect()
    predicted = [r["label"] for r in newswire.nb_classify(spark, sf001).collect()]
    assert {r["label"]: r["n_predicted"] for r in rows if r["n_predicted"]} == {c: predicted.count(c) for c in set(predicted)}
    for r in rows:
        assert r["n"] == len(predicted)
        assert r["accuracy"] == pytest.approx((r["n"] - r["n_true"] - r["n_predicted"] + 2 * r["n_correct"]) / r["n"])


def test_accuracy_follows_from_the_saved_weights(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.1")
    out = str(tmp_path / "model")
    rows = {r["label"]: r for r in abstracts.lr_train_job_accuracy(spark, d, out_dir=out).collect()}
    classes, _ = abstracts.language_classes(spark, d)
    test, _ = abstracts.checked_labels(*abstracts.abstract_docs(spark, d, "test"), classes)
    truth = {r["doc_id"]: dict(zip(classes, r["y"])) for r in test.collect()}
    scores = lr.predict(test, spark.read.parquet(posixpath.join(out, "weights")), classes, 10_000).collect()
    published = {(r["model_id"], r["label"]): r["accuracy"] for r in abstracts.lr_heldout_eval(spark, d).collect()}
    assert rows.keys() == set(classes)
    for label, row in rows.items():
        right = [(r["p"] >= 0.5) == (truth[r["doc_id"]][label] == 1) for r in scores if r["label"] == label]
        assert row["n"] == len(right) == len(truth) and row["trained"] == pytest.approx(np.mean(right))
        assert [row["lr_2026_11"], row["lr_2026_12"]] == pytest.approx([published["lr-2026-11", label], published["lr-2026-12", label]])
    assert np.mean([r["trained"] for r in rows.values()]) > np.mean([r["majority"] for r in rows.values()])
