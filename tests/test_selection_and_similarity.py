"""Word selection, similar items and recommendation hits against plain loops. Rows are made up unless read from the tables."""

import collections
import os

import numpy as np
import pytest

from lexifact.operators import factorization as mf
from lexifact.operators import naive_bayes as nb
from lexifact.plans import newswire, ratings


def plain_dependent_words(docs):
    docs = [(set(t), set(l)) for t, l in docs]
    total = len(docs)
    of_word = collections.Counter(w for t, _ in docs for w in t)
    of_label = collections.Counter(c for _, l in docs for c in l)
    both = collections.Counter((w, c) for t, l in docs for w in t for c in l)
    kept = set()
    for w, n in of_word.items():
        for c, m in of_label.items():
            divisor = n * m * (total - n) * (total - m)
            if n >= 5 and divisor and total * (total * both[w, c] - n * m) ** 2 / divisor >= 10.83:
                kept.add(w)
    return kept


def test_words_are_kept_for_labels_they_meet_or_avoid(spark):
    rows = [(["rain", "the", "the"], ["ACAT"])] * 30 + [(["sun", "the"], ["BCAT", "BCAT"])] * 40 + [(["sun", "rare"], [])] * 4 + [([], ["CCAT"])] * 9
    rows += [(["alone"], [])] * 25 + [(["even"], [c]) for c in ("ACAT", "BCAT", "CCAT")] * 2
    docs = spark.createDataFrame(rows, "tokens array<string>, labels array<string>").repartition(3)
    expected = plain_dependent_words(rows)
    assert {r.word for r in nb.dependent_words(docs).collect()} == expected
    assert "alone" in expected and "rare" not in expected and "even" not in expected  # "alone" meets no label at all
    assert nb.dependent_words(docs.where("false")).count() == 0


def test_selected_counts_are_those_of_the_whole_model(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    features = newswire.newswire_features(spark, folder).select("tokens", "labels").collect()
    kept = plain_dependent_words([(r.tokens, r.labels) for r in features])
    whole = {r.key: r.n for r in newswire.nb_train_job(spark, folder).collect()}
    expected = {k: n for k, n in whole.items() if ",W=" not in k or k.split(",W=")[1] in kept}
    totals = collections.Counter({k: 0 for k in whole if k.endswith(",W=*")})
    for k, n in expected.items():
        if ",W=" in k:
            totals[k.split(",W=")[0] + ",W=*"] += n
    got = newswire.nb_select_words_job(spark, folder).collect()
    assert len(got) == len({r.key for r in got}) and len(kept) > 10
    assert {r.key: r.n for r in got} == expected | totals


def test_similar_items_match_all_pairs(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(60, 3))
    vectors[7], vectors[9], vectors[11] = 3 * vectors[3], 1e-200 * vectors[3], 0
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, factors array<double>").repartition(3)
    got = mf.similar_items(table, 4).collect()
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    units = np.divide(vectors, largest, where=largest > 0, out=np.zeros_like(vectors))
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-9)
    cosine = (units @ units.T).round(9)
    for i in range(60):
        others = sorted((j for j in range(60) if j not in (i, 11)), key=lambda j: (-cosine[i, j], j))[:4]
        mine = sorted((r.rank, r.similar_item_id, r.similarity) for r in got if r.item_id == i)
        assert [j for _, j, _ in mine] == ([] if i == 11 else others)
        assert all(s == pytest.approx(cosine[i, j], abs=2e-9) for _, j, s in mine)


def test_recommendation_hits_count_each_rank(spark):
    top = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (2, 10, 1), (2, 12, 3)], "user_id long, item_id long, rank int")
    liked = spark.createDataFrame([(1, 11), (1, 99), (2, 12), (3, 10)], "user_id long, item_id long")
    got = [tuple(r) for r in mf.recommendation_hits(top, liked, 3).orderBy("k").collect()]
    assert got == [(1, 3, 4, 0, 0.0, 0.0), (2, 3, 4, 1, pytest.approx(1 / 6), 0.25), (3, 3, 4, 2, pytest.approx(2 / 9), 0.5)]
    assert [tuple(r) for r in mf.recommendation_hits(top, liked.where("false"), 1).collect()] == [(1, 0, 0, 0, None, None)]


def test_recommendations_are_judged_on_later_events_only(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = ratings.mf_recommendation_eval(spark, folder).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(1, 11)) and [r.hits for r in rows] == sorted(r.hits for r in rows)
    saved = ratings.read_table(spark, folder, "factor_checkpoint").where(f"run_id = '{ratings.RUN_ID}'").collect()
    last = max(r.iteration for r in saved)
    moment = max(r.saved_at for r in saved if r.iteration == last)
    usable = {(r.side, r.id) for r in ratings.read_factor_checkpoint(spark, folder).collect() if r.run_id == ratings.RUN_ID}
    events = ratings.events(spark, folder)
    known = {(r.user_id, r.item_id) for r in ratings.ev.current_ratings(events.where(events.ingest_time <= moment)).collect()}
    every = events.collect()
    arrived = {e.event_id for e in every if e.ingest_time <= moment}
    liked = {
        (e.user_id, e.item_id) for e in every
        if e.op == "upsert" and e.rating is not None and 4 <= e.rating < float("inf") and e.ingest_time > moment and e.event_id not in arrived
    }
    liked = {p for p in liked if p not in known and ("w", p[0]) in usable}
    assert {(r.n_users, r.n_liked) for r in rows} == {(len({u for u, _ in liked}), len(liked))}
