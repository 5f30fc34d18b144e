"""DSGD: the exact per-rating rule, block laws, bookkeeping operators and convergence."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexifact.operators import factorization as mf
from lexifact.plans import ratings

RATINGS = [(1, 1, 5.0), (1, 4, 3.0), (3, 1, 4.0), (3, 4, 1.0)]


def test_block_rule_golden(spark):
    r = spark.createDataFrame([(u, i, v, m) for m, (u, i, v) in enumerate(RATINGS)], "user_id long, item_id long, rating double, m long")
    r = mf.with_counts(r).select(F.lit(0).alias("block"), "user_id", "item_id", "rating", "n_user", "n_item",
                                 F.col("m").alias("_o1"), F.lit(0).cast("long").alias("_o2"))
    f = spark.createDataFrame(
        [(0, "w", 1, [0.1, 0.2]), (0, "w", 3, [0.3, 0.4]), (0, "h", 1, [0.5, 0.6]), (0, "h", 4, [0.7, 0.8])],
        "block int, side string, id long, factors array<double>",
    )
    out = {(x["side"], x["id"]): x["factors"] for x in mf.dsgd_step(r, f, n_seen=0, beta=0.8, lam=1.0).collect()}
    assert out[("w", 1)] == pytest.approx([0.303173375, 0.434722819], abs=1e-8)
    assert out[("w", 3)] == pytest.approx([0.385017927, 0.502994004], abs=1e-8)
    assert out[("h", 1)] == pytest.approx([0.552355650, 0.688865591], abs=1e-8)
    assert out[("h", 4)] == pytest.approx([0.699094900, 0.811281517], abs=1e-8)


def test_strata_blocks_are_disjoint(spark, sf001):
    s = mf.assign_strata(ratings.read_ratings(spark, sf001), 10, 0)
    for side in ("user_id", "item_id"):
        clash = s.groupBy("stratum", side).agg(F.countDistinct("block_row").alias("k")).where(F.col("k") > 1)
        assert clash.count() == 0
    assert s.where(F.col("stratum") != F.pmod(F.col("block_col") - F.col("block_row"), F.lit(10))).count() == 0


def test_dense_ids_are_order_preserving_bijections(spark, sf001):
    r = ratings.read_ratings(spark, sf001)
    d = mf.dense_ids(r, "user_id", ids_per_range=37).collect()
    ids = sorted(x["id"] for x in d)
    assert sorted(x["idx"] for x in d) == list(range(len(ids)))
    assert all(x["idx"] == ids.index(x["id"]) for x in d)


def test_merge_keeps_untouched_rows(spark):
    old = spark.createDataFrame([("w", 1, [1.0]), ("w", 2, [2.0]), ("h", 1, [3.0])], "side string, id long, factors array<double>")
    upd = spark.createDataFrame([("w", 2, [9.0]), ("h", 5, [7.0])], "side string, id long, factors array<double>")
    m = mf.merge_factors(old, upd)
    assert {(x["side"], x["id"]): x["factors"] for x in m.collect()} == {
        ("w", 1): [1.0], ("w", 2): [9.0], ("h", 1): [3.0], ("h", 5): [7.0]}
    assert mf.merge_factors(m, upd).exceptAll(m).count() == 0


def test_training_lowers_error_and_is_repeatable(spark, sf001):
    hist = ratings.mf_training_rmse(spark, sf001).orderBy("iteration").collect()
    assert hist[-1]["rmse"] < hist[0]["rmse"]
    a = ratings.dsgd_train(spark, sf001)
    b = ratings.dsgd_train(spark, sf001)
    assert a.exceptAll(b).count() == 0
    last = mf.rmse(mf.with_counts(ratings.read_ratings(spark, sf001)), a).first()["rmse"]
    assert last == pytest.approx(hist[-1]["rmse"], abs=1e-9)


def test_top_items_match_brute_force(spark):
    w = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "id long, factors array<double>")
    h = spark.createDataFrame([(i, [float(i % 3), float(i % 5)]) for i in range(1, 30)], "id long, factors array<double>")
    rated = spark.createDataFrame([(1, 2), (1, 5), (3, 29)], "user_id long, item_id long")
    got = mf.top_items_per_user(w, h, rated, 4, users_per_block=2, items_per_block=7).collect()
    hv = {i: (i % 3, i % 5) for i in range(1, 30)}
    wv = {1: (1, 0), 2: (0, 1), 3: (1, 1)}
    excl = {(1, 2), (1, 5), (3, 29)}
    for u in wv:
        cands = sorted(((-(wv[u][0] * hv[i][0] + wv[u][1] * hv[i][1]), i) for i in hv if (u, i) not in excl))
        want = [i for _, i in cands[:4]]
        mine = [x["item_id"] for x in sorted((x for x in got if x["user_id"] == u), key=lambda x: x["rank"])]
        assert mine == want


def test_clustered_ids_fall_into_even_ranges(spark):
    ids = spark.range(1000).union(spark.createDataFrame([(10**15,)], "id long"))
    sizes = [r["count"] for r in mf.id_ranges(ids, 10).groupBy("_r").count().collect()]
    assert sum(sizes) == 1001 and max(sizes) <= 110
    numbered = mf.dense_ids(ids, "id", ids_per_range=100).orderBy("id").collect()
    assert [r["idx"] for r in numbered] == list(range(1001))


def test_iterations_read_exactly_their_stratum(spark, sf001):
    r = mf.with_counts(ratings.read_ratings(spark, sf001))
    planned = mf.lay_out_iterations(r, 4, range(1, 3), 42)
    for t in (1, 2):
        want = mf.select_stratum(mf.assign_strata(r, 4, t, 42)).select("user_id", "item_id", "rating", "block")
        got = planned.where(F.col("_t") == t).select(want.columns)
        assert got.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_errors_of_all_iterations_match_one_by_one(spark):
    r = spark.createDataFrame([(1, 1, 2.0), (1, 2, 1.0), (2, 1, 4.0)], "user_id long, item_id long, rating double")
    schema = "side string, id long, factors array<double>"
    history = [
        spark.createDataFrame([("w", 1, [1.0 + t]), ("w", 2, [0.5]), ("h", 1, [2.0]), ("h", 2, [1.0 - t])][: 4 - t], schema) for t in range(2)
    ]
    got = {x["iteration"]: x["rmse"] for x in mf.rmse_by_iteration(r, history).collect()}
    assert got == {t: pytest.approx(mf.rmse(r, f).first()["rmse"]) for t, f in enumerate(history)}


def test_refresh_uses_every_changed_rating(spark, tmp_path):
    """Rated pairs share no id, so an unused rating would leave its two vectors as they were saved."""
    saved_at, n = "timestamp'2026-12-10 00:00:00Z'", 40
    spark.range(1, n + 1).selectExpr(
        "id AS event_id", "id AS user_id", "id AS item_id", "4.0D AS rating", "'upsert' AS op",
        f"{saved_at} - interval 5 days AS event_time",
        # Odd events reached the table only after the save, though users acted before it.
        f"IF(id % 2 = 1, {saved_at} + interval 1 day, {saved_at} - interval 4 days) AS ingest_time", "'web' AS device",
    ).write.parquet(str(tmp_path / "rating_events.parquet"))
    spark.range(1, n + 1).selectExpr(
        f"'{ratings.RUN_ID}' AS run_id", "3 AS iteration", "explode(array('w', 'h')) AS side", "id",
        "array_repeat(0.1D, 8) AS factors", f"{saved_at} AS saved_at",
    ).write.parquet(str(tmp_path / "factor_checkpoint.parquet"))
    got = ratings.incremental_dsgd_refresh(spark, str(tmp_path)).collect()
    moved = {(x["side"], x["id"]) for x in got if x["factors"] != [0.1] * ratings.SAVED_RANK}
    assert len(got) == 2 * n
    assert moved == {(side, i) for side in "wh" for i in range(1, n + 1, 2)}


def test_rejected_factor_rows_are_kept(spark, odd, tmp_path):
    usable = ratings.read_factor_checkpoint(spark, odd, out_dir=str(tmp_path)).count()
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    saved = spark.read.parquet(f"{odd}/factor_checkpoint.parquet")
    last = saved.groupBy("run_id").agg(F.max("iteration").alias("iteration"))
    assert usable + bad.count() == saved.join(last, ["run_id", "iteration"]).count()


def test_batches_of_ratings_match_one_after_another(spark):
    rng = np.random.default_rng(7)
    n = 3000
    rows = [(0, int(u), int(i), float(v), 5, 7, m, 0) for m, (u, i, v) in enumerate(zip(rng.zipf(1.5, n) % 50, rng.integers(0, 80, n), rng.uniform(1, 5, n)))]
    active = spark.createDataFrame(rows, "block int, user_id long, item_id long, rating double, n_user long, n_item long, _o1 long, _o2 long")
    vectors = {(s, i): rng.uniform(0, 1, 3) for s, size in (("w", 50), ("h", 80)) for i in range(size)}
    factors = spark.createDataFrame([(0, s, i, v.tolist()) for (s, i), v in vectors.items()], "block int, side string, id long, factors array<double>")
    got = {(r["side"], r["id"]): r["factors"] for r in mf.dsgd_step(active, factors, n_seen=0, beta=0.6, lam=0.1, emit="all").collect()}
    for m, (_, u, i, v, nu, ni, _, _) in enumerate(rows):
        w, h = vectors["w", u], vectors["h", i]
        e, step = v - w.dot(h), 2 * (100 + m) ** -0.6
        vectors["w", u], vectors["h", i] = w + step * (e * h - 0.1 * w / nu), h + step * (e * w - 0.1 * h / ni)
    assert got.keys() == vectors.keys()
    for key, v in vectors.items():
        assert got[key] == pytest.approx(v.tolist(), rel=1e-12)


def test_memory_of_a_block_does_not_grow_with_its_ratings():
    n, size, ids = 60, 5000, np.arange(1000)
    sides = [
        pa.RecordBatch.from_pydict({
            "block": pa.array([0] * 1000, pa.int32()), "side": [side] * 1000, "id": ids, "factors": pa.array([[0.5, 0.5]] * 1000),
            **{c: pa.nulls(1000, pa.int64()) for c in ("user_id", "item_id", "rating", "n_user", "n_item")},
        })
        for side in "hw"
    ]

    def stream():
        yield from sides
        for m in range(n):
            numbers = np.ones(size)
            places = np.arange(m * size, (m + 1) * size)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.zeros(size, np.int32)), "side": pa.nulls(size, pa.string()), "id": pa.nulls(size, pa.int64()),
                "factors": pa.nulls(size, pa.list_(pa.float64())), "user_id": places % 1000, "item_id": places * 7 % 1000,
                "rating": numbers, "n_user": numbers, "n_item": numbers,
            })

    tracemalloc.start()
    try:
        rows = sum(len(b) for b in mf._block_kernel(0.6, 0.1, 100.0, 0, "all")(stream()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 2000
    assert peak < n * size * 8  # less than one column of the ratings


def test_a_task_holds_one_block_at_a_time():
    """Several blocks can come to one task, whose reader keeps the last batch while it waits for the next."""
    size, rank, blocks = 100_000, 20, 3
    start = np.full(5000 * rank, 0.5)

    def stream():
        for block in range(blocks):
            for side in "hw":
                for first in range(0, size, 5000):
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(5001, dtype=np.int32) * rank), pa.array(start))
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array(np.full(5000, block, np.int32)), "side": [side] * 5000, "id": np.arange(first, first + 5000), "factors": lists,
                    })

    rows = 0
    tracemalloc.start()
    try:
        for batch in mf._block_kernel(0.6, 0.1, 100.0, 0, "all")(stream()):
            rows += len(batch)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == blocks * 2 * size
    assert peak < 1.4 * 2 * size * rank * 8  # the vectors of one block and a batch


def test_short_item_vectors_are_not_scored(spark, monkeypatch):
    """Items are of very different length, so most cannot reach a user's best scores."""
    rng = np.random.default_rng(5)
    users = {u: rng.uniform(0.1, 1, 4).tolist() for u in range(1, 41)}
    items = {i: (rng.uniform(0.1, 1, 4) / i).tolist() for i in range(1, 401)}
    rated = [(u, i) for u in users for i in range(1, 401) if (u + i) % 3 == 0]
    asked = []
    plain = mf._best_in_blocks
    monkeypatch.setattr(mf, "_best_in_blocks", lambda users, *rest: asked.append(users) or plain(users, *rest))
    tables = [spark.createDataFrame(list(x.items()), "id long, factors array<double>") for x in (users, items)]
    got = mf.top_items_per_user(*tables, spark.createDataFrame(rated, "user_id long, item_id long"), 5, users_per_block=16, items_per_block=20).collect()
    skipped = set(rated)
    for u, w in users.items():
        best = sorted((-float(np.dot(w, h)), i) for i, h in items.items() if (u, i) not in skipped)[:5]
        assert [r["item_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["user_id"] == u] == [i for _, i in best]
    assert asked[-1].agg(F.sum("blocks")).first()[0] < 40 * 20 / 3  # of 20 item blocks for each user
