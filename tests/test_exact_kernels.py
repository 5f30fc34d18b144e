"""The two sequential kernels against plain-Python loops written straight from their rules."""

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from lexifact.plans import abstracts, ratings

WS = re.compile(r"[ \t\n\r\x0b\x0c]+")
NON_WORD = re.compile(r"[^A-Za-z0-9_]")


def tokens(text):
    return [t for t in (NON_WORD.sub("", p) for p in WS.split(text)) if t]


def java_hash(word):
    h = 0
    for ch in word:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(word, n):
    h = java_hash(word)
    r = abs(h) % n
    return r


def test_single_pass_trainer_matches_loop(spark, sf001):
    codes = pq.read_table(os.path.join(sf001, "language_codes.parquet")).to_pylist()
    classes = [c["code"] for c in sorted(codes, key=lambda c: c["class_index"])]
    rows = sorted(pq.read_table(os.path.join(sf001, "abstract_lines.parquet")).to_pylist(), key=lambda r: r["line_id"])
    train = []
    for r in rows:
        if r["split"] != "train" or "\t" not in r["line"]:
            continue
        field, body = r["line"].split("\t", 1)
        pieces = {p for p in field.split(",") if p != ""}
        if not pieces or any(p not in classes for p in pieces):
            continue
        train.append(([1 if c in pieces else 0 for c in classes], [bucket(t, 10_000) for t in tokens(body)]))
    n, C, eta, mu = len(train), len(classes), 0.5, 0.1
    w, last = {}, {}
    for i, (y, buckets) in enumerate(train, start=1):
        eta = eta / (1 + i // n) ** 2
        tf = {}
        for b in buckets:
            tf[b] = tf.get(b, 0) + 1
        for c in range(C):
            k = C * (i - 1) + c + 1
            for j in tf:
                w[(c, j)] = w.get((c, j), 0.0) * (1 - 2 * eta * mu) ** (k - last.get((c, j), 0))
                last[(c, j)] = k
            z = max(-20.0, min(20.0, sum(tf[j] * w[(c, j)] for j in tf)))
            p = 1 / (1 + math.exp(-z))
            for j in tf:
                w[(c, j)] += eta * (y[c] - p) * tf[j]
    want = {(classes[c], j): v * (1 - 2 * eta * mu) ** (C * n - last[(c, j)]) for (c, j), v in w.items()}
    got = {(r["label"], r["bucket"]): r["weight"] for r in abstracts.lr_train_one_shard(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, v in want.items():
        assert got[key] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_block_update_matches_loop(spark, sf001):
    valid = sorted(((r["line_id"], r["user_id"], r["item_id"], r["rating"]) for r in ratings.read_ratings(spark, sf001).collect()))
    n_u, n_i = {}, {}
    for _, u, i, _ in valid:
        n_u[u] = n_u.get(u, 0) + 1
        n_i[i] = n_i.get(i, 0) + 1
    saved = {(r["side"], r["id"]): list(r["factors"]) for r in ratings.saved_factors(spark, sf001)[0].collect()}
    mine = sorted((i, line, v) for line, u, i, v in valid if u == 17)
    wu = saved.get(("w", 17), [0.1] * 8)
    h = {}
    for m, (i, _, v) in enumerate(mine):
        hi = h.get(i) or saved.get(("h", i), [0.1] * 8)
        eps = (100 + m) ** -0.8
        e = v - sum(a * b for a, b in zip(wu, hi))
        new_w = [a + 2 * eps * (e * b - 1.0 * a / n_u[17]) for a, b in zip(wu, hi)]
        h[i] = [b + 2 * eps * (e * a - 1.0 * b / n_i[i]) for a, b in zip(wu, hi)]
        wu = new_w
    got = {(r["side"], r["id"]): r["factors"] for r in ratings.dsgd_block_update(spark, sf001).collect()}
    assert set(got) == {("w", 17)} | {("h", i) for i in h}
    assert got[("w", 17)] == pytest.approx(wu, rel=1e-9)
    for i, vec in h.items():
        assert got[("h", i)] == pytest.approx(vec, rel=1e-9)
