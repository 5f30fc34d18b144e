"""Low-rank matrix factorization by stratified distributed SGD (DSGD).

Gemulla, Nijkamp, Haas and Sismanis, "Large-Scale Matrix Factorization with Distributed Stochastic
Gradient Descent" (KDD 2011). Every iteration draws fresh blocks: each user goes to block row
``hash(seed, 'u', t, user) % B`` and each item to block column ``hash(seed, 'i', t, item) % B``;
``stratum = (block_col - block_row) mod B``. The blocks of one stratum share no user and no item,
so they are updated in parallel, one Spark task per block, with no conflicting writes.

The per-rating rule, for the ``m``-th rating ``(u, i, v)`` of a block, ``n`` updates having been
made in earlier iterations::

    eps = (tau0 + n + m) ** -beta
    e   = v - w_u . h_i
    w_u += 2 eps (e h_i - lam w_u / N_u)        # both from the vectors before this rating
    h_i += 2 eps (e w_u - lam h_i / N_i)

``N_u`` and ``N_i`` count the observations of the user and item over the whole input. This
descends ``sum (v - w_u . h_i)^2 + lam (|W|^2 + |H|^2)``. Factors live in one distributed table
``side ('w' or 'h'), id, factors``; the driver only carries scalars between iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lexifact.functions.seeded import seeded_hash, seeded_uniform
from lexifact.functions.vectors import dot, is_finite
from lexifact.operators.grouping import partition_per_group
from lexifact.sources.workspace import ensure_checkpoint_dir, new_job_dir

FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
    ]
)


# ---------------------------------------------------------------- matrix bookkeeping


def rating_counts(ratings: DataFrame, col: str) -> DataFrame:
    """``id, n``: observations per id of ``col``, repeats included (combined map-side)."""
    return ratings.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("n"))


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """One row: ``n_users, n_items, max_user_id, max_item_id, n_ratings``."""
    return ratings.agg(
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
        F.max("user_id").alias("max_user_id"),
        F.max("item_id").alias("max_item_id"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def id_ranges(ids: DataFrame, num_ranges: int, col: str = "id") -> DataFrame:
    """Add ``_r``: ascending ranges of ``col`` that hold about equally many rows."""
    if num_ranges < 2:
        return ids.withColumn("_r", F.lit(0.0))
    shares = [i / num_ranges for i in range(1, num_ranges)]
    cuts = ids.agg(F.percentile_approx(col, shares, max(10_000, 20 * num_ranges)).alias("cuts")).first()["cuts"]
    splits = [-math.inf, *sorted({float(c) for c in cuts}), math.inf]
    ranges = Bucketizer(splits=splits, inputCol="_x", outputCol="_r")
    return ranges.transform(ids.withColumn("_x", F.col(col).cast("double"))).drop("_x")


def dense_ids(ratings: DataFrame, col: str, ids_per_range: int = 1_000_000) -> DataFrame:
    """``id, idx``: distinct ids numbered ``0..n-1`` in ascending order.

    Ids are cut at quantiles into ranges of about ``ids_per_range`` ids, however unevenly their
    values lie, numbered inside each range by a window partitioned by range, and shifted by the
    number of ids in lower ranges, taken from a small per-range count table (one row per range).
    No step sees all ids in one task. NULL ids get no number.
    """
    ids = ratings.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
    ranged = id_ranges(ids, math.ceil(ids.count() / ids_per_range))
    sizes = ranged.groupBy("_r").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_r", F.coalesce(F.sum("_n").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    local = F.row_number().over(Window.partitionBy("_r").orderBy("id")) - 1
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_r")
        .select("id", (F.col("_off") + F.col("_local")).cast("long").alias("idx"))
    )


def id_table(ratings: DataFrame, col: str) -> DataFrame:
    """``id, idx, n`` for one side: dense index and observation count together."""
    return dense_ids(ratings, col).join(rating_counts(ratings, col), "id")


def _written(table: DataFrame) -> DataFrame:
    """The table saved and read back. Joined with it, a heavy id's ratings can be split over tasks,
    which adaptive execution does not do beside a side that is still being aggregated."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def with_counts(ratings: DataFrame) -> DataFrame:
    """Attach ``n_user`` and ``n_item`` (observations over the whole input) to every rating."""
    users = _written(rating_counts(ratings, "user_id")).select(F.col("id").alias("user_id"), F.col("n").alias("n_user"))
    items = _written(rating_counts(ratings, "item_id")).select(F.col("id").alias("item_id"), F.col("n").alias("n_item"))
    return ratings.join(users, "user_id").join(items, "item_id")


def recode_ratings(ratings: DataFrame) -> DataFrame:
    """Attach ``user_idx, item_idx`` (dense, ascending) and ``n_user, n_item`` to every rating."""
    users = _written(id_table(ratings, "user_id")).select(
        F.col("id").alias("user_id"), F.col("idx").alias("user_idx"), F.col("n").alias("n_user")
    )
    items = _written(id_table(ratings, "item_id")).select(
        F.col("id").alias("item_id"), F.col("idx").alias("item_idx"), F.col("n").alias("n_item")
    )
    return ratings.join(users, "user_id").join(items, "item_id")


# ---------------------------------------------------------------- strata and factors


def user_block(user: F.Column, num_blocks: int, iteration: int | F.Column, seed: int) -> F.Column:
    return (seeded_hash(seed, "u", iteration, user) % num_blocks).cast("int")


def item_block(item: F.Column, num_blocks: int, iteration: int | F.Column, seed: int) -> F.Column:
    return (seeded_hash(seed, "i", iteration, item) % num_blocks).cast("int")


def assign_strata(ratings: DataFrame, num_blocks: int, iteration: int | F.Column, seed: int = 42) -> DataFrame:
    """Add ``block_row, block_col, stratum`` for one iteration's fresh blocks."""
    return (
        ratings.withColumn("block_row", user_block(F.col("user_id"), num_blocks, iteration, seed))
        .withColumn("block_col", item_block(F.col("item_id"), num_blocks, iteration, seed))
        .withColumn("stratum", F.pmod(F.col("block_col") - F.col("block_row"), F.lit(num_blocks)).cast("int"))
    )


def select_stratum(stratified: DataFrame, stratum: int = 0) -> DataFrame:
    """Keep one stratum; ``block`` is the block row. Its blocks share no user and no item."""
    return stratified.where(F.col("stratum") == stratum).withColumn("block", F.col("block_row"))


def stratum_sizes(ratings: DataFrame, num_blocks: int, iterations: range, seed: int, stratum: int = 0) -> list[int]:
    """Number of ratings in the chosen stratum of every iteration, in one pass over the ratings.

    Each rating expands to one row per iteration; a partial aggregation per iteration keeps the
    shuffle at one row per iteration and task.
    """
    its = list(iterations)
    if not its:
        return []
    t = F.col("t")
    per = (
        ratings.select("user_id", "item_id", F.explode(F.array(*[F.lit(i) for i in its])).alias("t"))
        .where(
            F.pmod(
                (seeded_hash(seed, "i", t, F.col("item_id")) % num_blocks) - (seeded_hash(seed, "u", t, F.col("user_id")) % num_blocks),
                F.lit(num_blocks),
            )
            == stratum
        )
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    got = {r["t"]: int(r["n"]) for r in per}
    return [got.get(i, 0) for i in its]


def init_factors(ids: DataFrame, side: str, rank: int, seed: int = 42) -> DataFrame:
    """``side, id, factors``: reproducible uniform [0, 1) start vectors, one per id."""
    if rank < 1:
        raise ValueError("rank must be at least 1")
    vec = F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda f: seeded_uniform(seed, side, F.col("id"), f))
    return ids.select(F.lit(side).alias("side"), F.col("id").cast("long").alias("id"), vec.alias("factors"))


def init_for_ratings(ratings: DataFrame, rank: int, seed: int = 42) -> DataFrame:
    """Start vectors for every rated user (side ``w``) and item (side ``h``)."""
    users = ratings.select(F.col("user_id").alias("id")).distinct()
    items = ratings.select(F.col("item_id").alias("id")).distinct()
    return init_factors(users, "w", rank, seed).unionByName(init_factors(items, "h", rank, seed))


def factor_blocks(factors: DataFrame, num_blocks: int, iteration: int, seed: int, stratum: int = 0) -> DataFrame:
    """Tag every factor row with the block of ``stratum`` it belongs to in ``iteration``.

    User ``u`` is in block ``block_row(u)``; item ``i`` is in the block whose column is
    ``block_col(i)``, that is block ``(block_col(i) - stratum) mod B``. Every row gets one block.
    """
    ub = user_block(F.col("id"), num_blocks, iteration, seed)
    ib = F.pmod(item_block(F.col("id"), num_blocks, iteration, seed) - F.lit(stratum), F.lit(num_blocks)).cast("int")
    return factors.withColumn("block", F.when(F.col("side") == "w", ub).otherwise(ib))


def merge_factors(factors: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: rows in ``updates`` replace their ``(side, id)``; other rows are kept as they are."""
    upd = updates.select("side", "id", F.col("factors").alias("_new"))
    return factors.join(upd, ["side", "id"], "full_outer").select(
        "side", "id", F.coalesce(F.col("_new"), F.col("factors")).alias("factors")
    )


# ---------------------------------------------------------------- the SGD kernel


_ROWS_PER_BATCH = 10_000


class _Vectors:
    """The factor vectors of one side of a block, added in ascending order of their ids."""

    def __init__(self) -> None:
        self._ids, self._values, self._size = np.empty(0, np.int64), np.empty((0, 0)), 0
        self._touched = np.empty(0, bool)

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        end = self._size + len(ids)
        if end > len(self._ids):
            # Grown in place and by little, so that neither a second copy of the vectors nor much spare room is ever held.
            room = end + end // 16
            self._ids.resize(room, refcheck=False)
            self._touched.resize(room, refcheck=False)
            self._values.resize((room, values.shape[1]), refcheck=False)
        self._ids[self._size : end] = ids
        self._values[self._size : end] = values
        self._size = end

    @property
    def values(self) -> np.ndarray:
        return self._values

    def touch(self, ids: np.ndarray) -> np.ndarray:
        """Places of the vectors of ``ids``, which are marked as updated."""
        known = self._ids[: self._size]
        at = np.searchsorted(known, ids)
        if not self._size or (known[np.minimum(at, self._size - 1)] != ids).any():
            raise ValueError("a rated id has no factor row")
        if (known[np.minimum(at + 1, self._size - 1)] == ids)[at + 1 < self._size].any():
            raise ValueError("a rated id has several factor rows")
        self._touched[at] = True
        return at

    def batches(self, side: str, only_touched: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for start in range(0, self._size, _ROWS_PER_BATCH):
            part = slice(start, min(start + _ROWS_PER_BATCH, self._size))
            ids, values, touched = self._ids[part], self._values[part], self._touched[part]
            if not np.isfinite(values[touched]).all():
                raise ValueError("a factor became non-finite; lower beta's step sizes or scale the ratings")
            # Copies, as the receiver keeps its last batch while the next block is read: a view would keep all vectors of this one.
            kept = touched if only_touched else slice(None)
            ids, values = ids[kept].copy(), values[kept].copy()
            ends = np.arange(len(ids) + 1, dtype=np.int32) * values.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            columns = [pa.array([side] * len(ids), pa.string()), pa.array(ids), lists]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def _waves(users: np.ndarray, items: np.ndarray) -> list[np.ndarray]:
    """Cut consecutive ratings into waves in which no user and no item repeats.

    A rating comes in a later wave than every earlier rating of its user or item. Updating wave by wave,
    each as a whole, is therefore the same as updating rating by rating.
    """
    of_user: dict[int, int] = {}
    of_item: dict[int, int] = {}
    waves = []
    for u, i in zip(users.tolist(), items.tolist()):
        wave = max(of_user.get(u, 0), of_item.get(i, 0))
        of_user[u] = of_item[i] = wave + 1
        waves.append(wave)
    order = np.argsort(waves, kind="stable")
    return np.split(order, np.cumsum(np.bincount(waves))[:-1])


def _block_kernel(beta: float, lam: float, tau0: float, n_seen: int, emit: str):
    """Update blocks whose rows arrive in order: the vectors of a block by side and id, then its ratings.

    Memory holds the vectors of one block and one batch of ratings.
    """

    def learn(w: _Vectors, h: _Vectors, ratings: pa.RecordBatch, done: int) -> None:
        def column(name: str) -> np.ndarray:
            return ratings.column(name).to_numpy(zero_copy_only=False)

        users, items = w.touch(column("user_id")), h.touch(column("item_id"))
        v, nu, ni = (column(name)[:, None] for name in ("rating", "n_user", "n_item"))
        step = 2.0 * ((tau0 + n_seen + np.arange(done, done + len(v), dtype=np.float64)) ** (-beta))[:, None]
        for m in _waves(users, items):
            a, b = users[m], items[m]
            wu, hi = w.values[a], h.values[b]
            e = v[m] - np.vecdot(wu, hi)[:, None]
            w.values[a] = wu + step[m] * (e * hi - lam * wu / nu[m])
            h.values[b] = hi + step[m] * (e * wu - lam * hi / ni[m])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(FACTOR_SCHEMA)

        def finished() -> Iterator[pa.RecordBatch]:
            for side, vectors in sides.items():
                yield from vectors.batches(side, emit == "touched", schema)

        current, sides, done = None, {}, 0
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            # Rows of one block and kind (vectors of h, vectors of w, ratings) are neighbours.
            kinds = batch.column("side").fill_null("").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(blocks)]):
                if start == end:
                    continue
                if blocks[start] != current:
                    yield from finished()
                    current, sides, done = blocks[start], {"w": _Vectors(), "h": _Vectors()}, 0
                rows = batch.slice(start, end - start)
                if kinds[start]:
                    values = rows.column("factors").flatten().to_numpy(zero_copy_only=False)
                    sides[kinds[start]].add(rows.column("id").to_numpy(), values.reshape(end - start, -1))
                else:
                    learn(sides["w"], sides["h"], rows, done)
                    done += end - start
        yield from finished()

    return run


def with_order(ratings: DataFrame, iteration: int | F.Column, seed: int, tiebreak: str | None) -> DataFrame:
    """Add the within-block order: a seeded hash of ``(iteration, user, item)``, then ``tiebreak``."""
    o2 = F.col(tiebreak).cast("long") if tiebreak else F.lit(0).cast("long")
    return ratings.withColumn("_o1", seeded_hash(seed, "ord", iteration, F.col("user_id"), F.col("item_id"))).withColumn("_o2", o2)


def lay_out_iterations(ratings: DataFrame, num_blocks: int, iterations: range, seed: int, stratum: int = 0,
                       tiebreak: str | None = None) -> DataFrame:
    """The ratings every iteration trains on, with ``_t`` (the iteration), block and order keys.

    One pass over the ratings finds them for all iterations and saves them in a folder per
    iteration, so that an iteration reads its own ``1 / num_blocks`` of the ratings and no others.
    """
    spark = ratings.sparkSession
    t = F.col("_t")
    repeated = ratings.withColumn("_t", F.explode(F.array(*[F.lit(i) for i in iterations]).cast("array<int>")))
    active = select_stratum(assign_strata(with_order(repeated, t, seed, tiebreak), num_blocks, t, seed), stratum)
    path = new_job_dir(spark, "dsgd-iterations")
    active.repartition("_t", "block").write.partitionBy("_t").parquet(path)
    return spark.read.schema(active.schema).parquet(path)


def dsgd_step(
    active: DataFrame,
    factors: DataFrame,
    *,
    n_seen: int,
    beta: float,
    lam: float,
    tau0: float = 100.0,
    emit: str = "touched",
    missing: list[float] | None = None,
    num_blocks: int | None = None,
) -> DataFrame:
    """Run SGD through every block of a stratum in parallel: ``side, id, factors``.

    ``active`` holds the stratum's ratings with ``block, user_id, item_id, rating, n_user, n_item,
    _o1, _o2`` (order keys, see :func:`with_order`); ``factors`` holds factor rows tagged with
    ``block`` (see :func:`factor_blocks`). Ratings and factors are brought together by block, so each
    block's rows meet in one task and only that block's factors travel there. Spark sorts them, spilling
    to disk where needed, and the task reads the ratings batch by batch: it holds the block's vectors,
    once, and no ratings. ``emit='touched'``
    returns the rows the block updated; ``emit='all'`` returns every factor row, updated or not,
    which lets a training loop skip the merge join. ``missing`` is the start vector of a rated id
    without a factor row (by default such an id is an error). With ``num_blocks`` the rows are
    partitioned so that blocks run in separate tasks (see :mod:`lexifact.operators.grouping`).
    """
    if emit not in ("touched", "all"):
        raise ValueError("emit must be 'touched' or 'all'")
    vectors = factors.select("block", "side", "id", "factors")
    if missing is not None:
        ids = F.array(*[F.struct(F.lit(side).alias("side"), F.col(c).alias("id")) for side, c in (("w", "user_id"), ("h", "item_id"))])
        rated = active.select("block", F.inline(ids)).distinct()
        start = F.array(*[F.lit(float(x)) for x in missing]).alias("factors")
        vectors = vectors.unionByName(rated.join(vectors, ["block", "side", "id"], "left_anti").select("block", "side", "id", start))
    numbers = [F.col(c).cast("double").alias(c) for c in ("rating", "n_user", "n_item")]
    ratings = active.select("block", "user_id", "item_id", *numbers, "_o1", "_o2")
    rows = vectors.unionByName(ratings, allowMissingColumns=True)
    placed = rows.repartition("block") if num_blocks is None else partition_per_group(rows, "block", num_blocks)
    last = [F.col(c).asc_nulls_last() for c in ("_o2", "rating")]
    ordered = placed.sortWithinPartitions("block", F.col("side").asc_nulls_last(), "id", "_o1", "user_id", "item_id", *last)
    kernel = _block_kernel(float(beta), float(lam), float(tau0), int(n_seen), emit)
    return ordered.drop("_o1", "_o2").mapInArrow(kernel, FACTOR_SCHEMA)


def dsgd_train(
    ratings: DataFrame,
    *,
    rank: int,
    num_blocks: int,
    iterations: int,
    beta: float,
    lam: float,
    seed: int = 42,
    tau0: float = 100.0,
    start: DataFrame | None = None,
    first_iteration: int = 0,
    n_seen: int | None = None,
    tiebreak: str | None = None,
    stratum: int = 0,
    save=None,
    missing: list[float] | None = None,
    checkpoint_every: int = 1,
) -> tuple[DataFrame, list[DataFrame]]:
    """Run iterations ``first_iteration .. iterations-1``; returns ``(factors, per-iteration factors)``.

    ``ratings`` must carry ``user_id, item_id, rating, n_user, n_item`` (see :func:`with_counts`).
    Each iteration updates one stratum of freshly drawn blocks; step sizes continue from the
    number of updates in earlier iterations (``n_seen``, computed from the stratum sizes when not
    given). After every iteration the factor table is cut from its lineage: ``save(t, df)`` may
    write it to a shared folder and return it read back; otherwise ``DataFrame.checkpoint()``
    writes it to the session's checkpoint folder. With ``checkpoint_every=k`` the cut happens every
    ``k`` iterations (and after the last): the iterations in between run as one job of chained
    shuffle stages, and a lost executor costs at most ``k`` iterations of recomputation.
    Only scalars reach the driver.
    """
    if checkpoint_every < 1:
        raise ValueError("checkpoint_every must be at least 1")
    spark = ratings.sparkSession
    factors = start if start is not None else init_for_ratings(ratings, rank, seed)
    planned = lay_out_iterations(ratings, num_blocks, range(first_iteration, iterations), seed, stratum, tiebreak)
    sizes = {r["_t"]: r["count"] for r in planned.groupBy("_t").count().collect()}
    seen = sum(stratum_sizes(ratings, num_blocks, range(first_iteration), seed, stratum)) if n_seen is None else int(n_seen)
    if save is None:
        ensure_checkpoint_dir(spark)
    history = []
    for t in range(first_iteration, iterations):
        blocks = factor_blocks(factors, num_blocks, t, seed, stratum)
        updated = dsgd_step(planned.where(F.col("_t") == t), blocks, n_seen=seen, beta=beta, lam=lam, tau0=tau0, emit="all", missing=missing,
                            num_blocks=num_blocks)
        if (t - first_iteration + 1) % checkpoint_every == 0 or t == iterations - 1:
            factors = save(t, updated) if save is not None else updated.checkpoint(eager=True)
        else:
            factors = updated
        history.append(factors)
        seen += sizes.get(t, 0)
    return factors, history


class Setting(NamedTuple):
    """Number of factors and penalty of one training run."""

    rank: int
    lam: float


def dsgd_train_settings(
    ratings: DataFrame, settings: list[Setting], *, num_blocks: int, iterations: int, beta: float, seed: int = 42, tau0: float = 100.0
) -> DataFrame:
    """Train several settings side by side on the same strata: ``setting, side, id, factors``.

    ``ratings`` is as for :func:`dsgd_train`; ``setting`` is a place in ``settings``. Each iteration updates the
    blocks of all settings in one step, every block by itself. Vectors have the largest rank; those of smaller
    settings end in zeros, which an update leaves at zero. A penalty stands in the counts it is divided by.
    """
    if not settings or min(s.lam for s in settings) <= 0:
        raise ValueError("at least one setting is needed, and every penalty must be above 0")
    spark, count, width = ratings.sparkSession, len(settings), max(s.rank for s in settings)
    ensure_checkpoint_dir(spark)
    penalties = F.array(*[F.lit(float(s.lam)) for s in settings])
    every = F.explode(F.array(*[F.lit(i) for i in range(count)])).alias("setting")

    def marked(column: str) -> F.Column:
        # Ids of one setting keep their order, and no two settings share one.
        return (F.col(column) * count + F.col("setting")).alias(column)

    starts = F.array(*[F.concat(F.slice("factors", 1, s.rank), F.array_repeat(F.lit(0.0), width - s.rank)) for s in settings])
    first = init_for_ratings(ratings, width, seed)
    factors = first.select("side", "id", F.posexplode(starts).alias("setting", "factors")).checkpoint()
    planned = lay_out_iterations(ratings, num_blocks, range(iterations), seed)
    sizes = {r["_t"]: r["count"] for r in planned.groupBy("_t").count().collect()}
    seen = 0
    for t in range(iterations):
        block = (F.col("setting") * num_blocks + F.col("block")).alias("block")
        active = planned.where(F.col("_t") == t).select("*", every).select(
            block, marked("user_id"), marked("item_id"), "rating", "_o1", "_o2",
            *[(F.col(n) / penalties[F.col("setting")]).alias(n) for n in ("n_user", "n_item")],
        )
        blocks = factor_blocks(factors, num_blocks, t, seed).select(block, "side", marked("id"), "factors")
        updated = dsgd_step(active, blocks, n_seen=seen, beta=beta, lam=1.0, tau0=tau0, emit="all", num_blocks=num_blocks * count)
        factors = updated.select(
            F.pmod("id", F.lit(count)).cast("int").alias("setting"), "side", F.floor(F.col("id") / F.lit(count)).alias("id"), "factors"
        ).checkpoint()
        seen += sizes.get(t, 0)
    return factors


def fold_in_users(ratings: DataFrame, items: DataFrame, *, rank: int, lam: float) -> DataFrame:
    """Vectors for users from their ratings and fixed item vectors: ``user_id, n_ratings, factors``.

    ``factors`` minimises ``sum (v - w.h)^2 + lam |w|^2`` over a user's ratings of ``items`` (id, factors).
    Ratings that are not finite and other items are ignored; users without any rating left have no row. The
    products of item vectors are summed before the shuffle, so a heavy user costs one row per task. There are
    ``rank (rank + 1) / 2`` such sums, which suits ranks of a few dozen.
    """
    if lam <= 0:
        raise ValueError("lam must be above 0, or the vector of a user with few ratings is not unique")
    vectors = items.select(F.col("id").alias("item_id"), F.col("factors").alias("_h"))
    usable = ratings.where(is_finite(F.col("rating"))).select("user_id", "item_id", "rating").join(vectors, "item_id")
    low = np.tril_indices(rank)
    h = [F.col("_h")[i] for i in range(rank)]
    sums = usable.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.array(*[F.sum(h[a] * h[b]) for a, b in zip(*(x.tolist() for x in low))]).alias("_products"),
        F.array(*[F.sum(F.col("rating") * x) for x in h]).alias("_targets"),
    )

    @F.pandas_udf("array<double>")
    def solved(products: pd.Series, targets: pd.Series) -> pd.Series:
        left = np.zeros((len(products), rank, rank))
        left[:, low[0], low[1]] = np.stack(products.to_numpy())
        left[:, low[1], low[0]] = left[:, low[0], low[1]]
        left[:, range(rank), range(rank)] += lam
        return pd.Series(list(np.linalg.solve(left, np.stack(targets.to_numpy())[:, :, None])[:, :, 0]))

    return sums.select("user_id", "n_ratings", solved("_products", "_targets").alias("factors"))


# ---------------------------------------------------------------- loss


def _with_vectors(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    w = factors.where(F.col("side") == "w").select(F.col("id").alias("user_id"), F.col("factors").alias("_w"))
    h = factors.where(F.col("side") == "h").select(F.col("id").alias("item_id"), F.col("factors").alias("_h"))
    return ratings.join(w, "user_id", "left").join(h, "item_id", "left")


def squared_errors(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """Ratings with ``predicted`` and ``sq`` (squared error; NULL when a vector is missing)."""
    j = _with_vectors(ratings, factors).withColumn("predicted", dot("_w", "_h"))
    return j.withColumn("sq", F.pow(F.col("rating") - F.col("predicted"), 2))


def rmse(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """One row ``rmse``: root mean squared training error over all ratings."""
    return squared_errors(ratings, factors).agg(F.sqrt(F.avg("sq")).alias("rmse"))


def rmse_by_iteration(ratings: DataFrame, history: list[DataFrame]) -> DataFrame:
    """``iteration, rmse`` for each factor table of ``history``, numbered from 0.

    An id's vectors of all iterations travel in one row, so the ratings are joined once per side.
    """
    steps = reduce(DataFrame.unionByName, [f.select("side", "id", F.lit(t).alias("t"), "factors") for t, f in enumerate(history)])
    return errors_of_models(ratings, steps, len(history)).select(F.col("model").alias("iteration"), "rmse")


def errors_of_models(ratings: DataFrame, factors: DataFrame, models: int) -> DataFrame:
    """``model, n_scored, rmse`` for each of the ``models`` in ``factors`` (t, side, id, factors), numbered from 0.

    Ratings whose user or item has no vector are not scored.
    """
    vectors = _written(factors.groupBy("side", "id").agg(F.map_from_entries(F.collect_list(F.struct("t", "factors"))).alias("factors")))
    errors = F.array(*[F.pow(F.col("rating") - dot(F.col("_w")[t], F.col("_h")[t]), 2) for t in range(models)])
    each = _with_vectors(ratings, vectors).select(F.posexplode(errors).alias("model", "sq"))
    return each.groupBy("model").agg(F.count("sq").alias("n_scored"), F.sqrt(F.avg("sq")).alias("rmse"))


def objective(ratings: DataFrame, factors: DataFrame, lam: float) -> DataFrame:
    """One row ``loss``: ``sum (v - w.h)^2 + lam (|W|^2 + |H|^2)``, as one union and one sum."""
    err = squared_errors(ratings, factors).select(F.col("sq").alias("x"))
    reg = factors.select((F.lit(float(lam)) * dot("factors", "factors")).alias("x"))
    return err.unionByName(reg).agg(F.sum("x").alias("loss"))


# ---------------------------------------------------------------- recommendations

_TOPK_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def _topk_kernel(k: int, decimals: int | None):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        users = left[left["kind"] == "u"]
        rated = left[left["kind"] == "r"]
        if users.empty or right.empty:
            return pd.DataFrame({"user_id": pd.Series(dtype="int64"), "item_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        u_ids = users["id"].to_numpy(dtype=np.int64)
        i_ids = right["id"].to_numpy(dtype=np.int64)
        U = np.stack([np.asarray(v, dtype=np.float64) for v in users["factors"].to_numpy()])
        V = np.stack([np.asarray(v, dtype=np.float64) for v in right["factors"].to_numpy()])
        S = U @ V.T
        if decimals is not None:
            S = S.round(decimals)
        if not rated.empty:
            ru = pd.Index(u_ids).get_indexer(rated["id"].to_numpy(dtype=np.int64))
            ri = pd.Index(i_ids).get_indexer(rated["other"].to_numpy(dtype=np.int64))
            ok = (ru >= 0) & (ri >= 0)
            S[ru[ok], ri[ok]] = -np.inf
        # Only scores that can be among the k best are sorted.
        high = S >= users["floor"].to_numpy(dtype=np.float64)[:, None]
        many = np.flatnonzero(high.sum(axis=1) > k)
        if many.size:
            high[many] = S[many] >= np.partition(S[many], -k, axis=1)[:, -k, None]
        user, item = np.nonzero(high & np.isfinite(S))
        order = np.lexsort((i_ids[item], -S[user, item], user))
        user, item = user[order], item[order]
        best = np.arange(len(user)) - np.searchsorted(user, user) < k
        user, item = user[best], item[best]
        return pd.DataFrame({"user_id": u_ids[user], "item_id": i_ids[item], "score": S[user, item]})

    return run


def _best_in_blocks(users: DataFrame, items: DataFrame, rated: DataFrame, groups: list[int], k: int, decimals: int | None) -> DataFrame:
    """``user_id, item_id, score``: the ``k`` best unrated items of every item block that a user needs.

    ``users``: id, factors, the least score of interest (``floor``) and the number of item blocks needed, counted from
    block 0 (``blocks``). ``items`` and ``rated`` have their block in ``ib``. The users who need item block ``i`` are cut into ``groups[i]`` groups.
    """
    count = F.greatest(F.get(F.array(*[F.lit(n) for n in groups]), F.col("ib")), F.lit(0))

    def group(user: str) -> F.Column:
        return (seeded_hash(0, "ub", F.col(user)) % F.greatest(count, F.lit(1))).cast("int").alias("ub")

    nothing = {"other": "long", "factors": "array<double>", "floor": "double"}
    null = {name: F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()}
    needed = users.select("id", "factors", "floor", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("ib"))
    asking = needed.select(F.lit("u").alias("kind"), "id", null["other"], "factors", "floor", "ib", group("id"))
    excluded = rated.select(F.lit("r").alias("kind"), F.col("user_id").alias("id"), F.col("item_id").alias("other"), null["factors"], null["floor"],
                            "ib", group("user_id"))
    offered = items.where(count > 0).select("id", "factors", "ib", F.explode(F.sequence(F.lit(0), count - 1)).alias("ub"))
    # Each (user group, item block) pair is a dense matrix product: spread the pairs over tasks,
    # at most four partitions per core, whatever the byte size of the factors.
    cap = 4 * users.sparkSession.sparkContext.defaultParallelism
    left = partition_per_group(asking.unionByName(excluded), ["ub", "ib"], sum(groups), spread=2, max_partitions=cap)
    right = partition_per_group(offered, ["ub", "ib"], sum(groups), spread=2, max_partitions=cap)
    return left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInPandas(_topk_kernel(k, decimals), _TOPK_SCHEMA)


def _longest_first(items: DataFrame, items_per_block: int, n_items: int) -> tuple[DataFrame, list[float]]:
    """Items with their block ``ib``, and the greatest vector length in each block, in descending order."""
    measured = items.withColumn("_short", -F.sqrt(dot("factors", "factors")))
    ranged = _written(id_ranges(measured, math.ceil(n_items / items_per_block), "_short"))
    ranges = ranged.groupBy("_r").agg(F.count(F.lit(1)).alias("n"), F.min("_short").alias("short")).orderBy("_r").collect()
    # Vectors of equal length share a range, however many they are; such a range is dealt over several blocks.
    lengths, first, parts = [], {}, {}
    for r in ranges:
        first[r["_r"]], parts[r["_r"]] = len(lengths), math.ceil(r["n"] / items_per_block)
        lengths += [-r["short"]] * parts[r["_r"]]

    def of_range(numbers: dict[float, int]) -> F.Column:
        return F.get(F.array(*[F.lit(numbers.get(float(i), 1)) for i in range(int(max(numbers)) + 1)]), F.col("_r").cast("int"))

    block = (of_range(first) + seeded_hash(0, "ib", F.col("id")) % of_range(parts)).cast("int")
    return ranged.select("id", "factors", block.alias("ib")), lengths


def top_items_per_user(
    w: DataFrame,
    h: DataFrame,
    rated: DataFrame,
    k: int = 10,
    *,
    users_per_block: int = 2048,
    items_per_block: int = 2048,
    decimals: int | None = None,
) -> DataFrame:
    """``user_id, rank, item_id, score``: each user's ``k`` best unrated items by ``w . h``.

    Users and items are cut into blocks and every (user block, item block) pair is scored in one task as a
    matrix product. Group sizes are bounded by the block sizes, not by the catalogue. A score is at most the
    product of both vectors' lengths. So the items with the longest vectors are scored first, and a user then
    meets only the blocks whose items are long enough to reach its ``k``-th best score so far; the result is
    exact. Where all items are about equally long, every pair is scored.
    ``w``: ``id, factors`` of users; ``h``: ``id, factors`` of items; ``rated``: ``user_id, item_id``
    pairs to exclude. Ties go to the smaller item id; scores are rounded to ``decimals`` places first, if given.
    """
    w = w.select(F.col("id").alias("_uid"), F.col("factors").alias("_uf")).select(
        F.col("_uid").alias("id"), F.col("_uf").alias("factors"))
    h = h.select(F.col("id").alias("_iid"), F.col("factors").alias("_if")).select(
        F.col("_iid").alias("id"), F.col("_if").alias("factors"))
    rated = rated.select(F.col("user_id").alias("_ru"), F.col("item_id").alias("_ri")).select(
        F.col("_ru").alias("user_id"), F.col("_ri").alias("item_id"))
    n_users = w.count()
    n_items = h.count()
    first = w.select("id", "factors", F.lit(-math.inf).alias("floor"), F.lit(1).alias("blocks"))
    all_users = [max(1, math.ceil(n_users / users_per_block))]
    if n_items <= items_per_block:
        cands = _best_in_blocks(first, h.withColumn("ib", F.lit(0)), rated.withColumn("ib", F.lit(0)), all_users, k, decimals)
    else:
        items, lengths = _longest_first(h, items_per_block, n_items)
        excluded = _written(rated.join(items.select(F.col("id").alias("item_id"), "ib"), "item_id"))
        start = _best_in_blocks(first, items.where("ib = 0"), excluded.where("ib = 0"), all_users, k, decimals)
        reached = start.groupBy(F.col("user_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("_reached"))
        length = F.sqrt(dot("factors", "factors"))
        # Room for rounding, so that no score is missed that equals the k-th best.
        room = length * (1e-9 * lengths[0]) + (0.0 if decimals is None else 10.0**-decimals)
        floor = F.coalesce(F.col("_reached") - room, F.lit(-math.inf))
        blocks = F.size(F.filter(F.array(*[F.lit(x) for x in lengths]), lambda x: length * x >= F.col("floor")))
        users = _written(w.join(reached, "id", "left").select("id", "factors", floor.alias("floor")).withColumn("blocks", F.greatest(blocks, F.lit(1))))
        needing = {r["blocks"]: r["count"] for r in users.groupBy("blocks").count().collect()}
        groups = [math.ceil(sum(n for b, n in needing.items() if b > i) / users_per_block) for i in range(len(lengths))]
        cands = _best_in_blocks(users, items, excluded, groups, k, decimals)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc()))
    return cands.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")


def similar_items(h: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, similar_item_id, similarity``: each item's ``k`` nearest others by cosine of ``factors``.

    Similarities are rounded to 9 decimals, ties go to the smaller id. Items with only zeros are left out.
    """
    largest = F.array_max(F.transform("factors", F.abs))
    scaled = h.where(largest > 0).select("id", F.transform("factors", lambda x: x / largest).alias("factors"))  # so that squares neither overflow nor vanish
    length = F.sqrt(dot("factors", "factors"))
    units = scaled.select("id", F.transform("factors", lambda x: x / length).alias("factors"))
    itself = units.select(F.col("id").alias("user_id"), F.col("id").alias("item_id"))
    top = top_items_per_user(units, units, itself, k, decimals=9)
    return top.select(F.col("user_id").alias("item_id"), "rank", F.col("item_id").alias("similar_item_id"), F.col("score").alias("similarity"))


def recommendation_hits(top: DataFrame, liked: DataFrame, k: int = 10) -> DataFrame:
    """How many ``liked`` pairs (user_id, item_id; distinct) are among the first 1 to ``k`` items of ``top``.

    Returns ``k, n_users, n_liked, hits, precision, recall``; the shares are NULL without liked pairs.
    """
    ranked = liked.join(top.select("user_id", "item_id", "rank"), ["user_id", "item_id"], "left")
    sums = ranked.agg(
        F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_liked"),
        F.array(*[F.count_if(F.col("rank") <= i) for i in range(1, k + 1)]).alias("_hits"),
    )
    each = sums.select("n_users", "n_liked", F.posexplode("_hits").alias("_at", "hits")).withColumn("k", F.col("_at") + 1)
    return each.select(
        "k", "n_users", "n_liked", "hits", F.try_divide(F.col("hits").cast("double"), F.col("k") * F.col("n_users")).alias("precision"),
        F.try_divide(F.col("hits").cast("double"), F.col("n_liked")).alias("recall"),
    )
