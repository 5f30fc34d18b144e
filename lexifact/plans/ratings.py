"""Matrix-factorization jobs over the ``rating_lines`` CSV export, saved factors and rating events."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexifact.functions.vectors import dot
from lexifact.operators import factorization as mf
from lexifact.operators import rating_events as ev
from lexifact.sources.factors import densify_factors, latest_factor_rows, read_matrix_cells, write_factor_matrices
from lexifact.sources.ratings import parse_rating_lines
from lexifact.sources.tables import read_table
from lexifact.sources.workspace import ensure_checkpoint_dir, new_job_dir

RUN_ID = "dsgd-run-0417"
SAVED_RANK = 8
MAX_RUNS = 64
SETTINGS = [mf.Setting(rank, lam) for rank in (4, 8) for lam in (0.1, 1.0)]


def rating_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(ratings[line_id, file_name, user_id, item_id, rating], quarantine[line_id, file_name, line])``."""
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines").select("line_id", "file_name", "line"))


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lines(spark, data_dir)[0]


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(spark, data_dir).select("line_id", "user_id", "item_id", "rating")


def quarantine_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_lines(spark, data_dir)[1].select("line_id", "file_name", "line")


def mf_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    r = valid_ratings(spark, data_dir)
    return mf.dense_ids(r, "user_id").select(F.lit("user").alias("side"), "id", "idx").unionByName(
        mf.dense_ids(r, "item_id").select(F.lit("item").alias("side"), "id", "idx")
    )


def mf_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.matrix_shape(valid_ratings(spark, data_dir))


def mf_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = valid_ratings(spark, data_dir)
    return mf.rating_counts(r, "user_id").select(F.lit("user").alias("side"), "id", "n").unionByName(
        mf.rating_counts(r, "item_id").select(F.lit("item").alias("side"), "id", "n")
    )


def mf_recode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.recode_ratings(read_ratings(spark, data_dir)).select(
        "line_id", "user_id", "item_id", "rating", "user_idx", "item_idx", "n_user", "n_item"
    )


def mf_assign_strata(spark: SparkSession, data_dir: str, num_blocks: int = 10, iteration: int = 0, seed: int = 42) -> DataFrame:
    return mf.assign_strata(read_ratings(spark, data_dir), num_blocks, iteration, seed).select(
        "line_id", "block_row", "block_col", "stratum"
    )


def mf_select_stratum(spark: SparkSession, data_dir: str, num_blocks: int = 10, iteration: int = 0, seed: int = 42) -> DataFrame:
    strat = mf.assign_strata(read_ratings(spark, data_dir), num_blocks, iteration, seed)
    return mf.select_stratum(strat, 0).select("line_id", F.col("block").cast("int"), "user_id", "item_id", "rating")


def mf_init_factors(spark: SparkSession, data_dir: str, rank: int = 100, seed: int = 42) -> DataFrame:
    return mf.init_for_ratings(valid_ratings(spark, data_dir), rank, seed)


def mf_heaviest_users(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most valid lines: ``rank, user_id, n, share`` (a top-k report)."""
    r = valid_ratings(spark, data_dir)
    total = r.count()
    top = mf.rating_counts(r, "user_id").orderBy(F.col("n").desc(), F.col("id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("id").asc())).cast("int"))
    return ranked.select("rank", F.col("id").alias("user_id"), "n", (F.col("n") / F.lit(float(max(total, 1)))).alias("share"))


def mf_stratum_coverage(spark: SparkSession, data_dir: str, num_blocks: int = 10, iterations: int = 10, seed: int = 42) -> DataFrame:
    """Share of ratings visited by stratum 0 of at least one iteration ``0..t``, for every ``t``."""
    r = valid_ratings(spark, data_dir).select("user_id", "item_id")
    hits = F.array(*[
        F.when(
            F.pmod(mf.item_block(F.col("item_id"), num_blocks, t, seed) - mf.user_block(F.col("user_id"), num_blocks, t, seed), F.lit(num_blocks)) == 0,
            F.lit(t),
        )
        for t in range(iterations)
    ])
    first = r.select(F.array_min(hits).alias("first"))
    shares = first.agg(*[
        F.avg(F.coalesce(F.col("first") <= t, F.lit(False)).cast("double")).alias(f"v{t}") for t in range(iterations)
    ])
    rows = F.array(*[F.struct(F.lit(t).alias("iteration"), F.col(f"v{t}").alias("visited")) for t in range(iterations)])
    return shares.select(F.explode(rows).alias("r")).select("r.iteration", "r.visited")


# ---------------------------------------------------------------- saved factors


def saved_factors(spark: SparkSession, data_dir: str, run_id: str | None = RUN_ID) -> tuple[DataFrame, DataFrame]:
    cp = read_table(spark, data_dir, "factor_checkpoint")
    usable, bad = latest_factor_rows(cp, SAVED_RANK)
    if run_id is not None:
        usable = usable.where(F.col("run_id") == run_id)
        bad = bad.where(F.col("run_id") == run_id)
    return usable, bad


def read_factor_checkpoint(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The usable factor rows of every run's last iteration.

    Rows without a full finite vector are written to ``quarantine`` under ``out_dir``.
    """
    usable, bad = saved_factors(spark, data_dir, None)
    bad.write.mode("errorifexists").parquet(posixpath.join(out_dir or new_job_dir(spark, "factor-rows"), "quarantine"))
    return usable.select("run_id", "side", "id", "iteration", "factors")


def mf_densify_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    usable, _ = saved_factors(spark, data_dir)
    out = None
    for side in ("w", "h"):
        d = densify_factors(usable.where(F.col("side") == side), SAVED_RANK).select(F.lit(side).alias("side"), "id", "factors")
        out = d if out is None else out.unionByName(d)
    return out


def export_matrices(spark: SparkSession, factors: DataFrame, rank: int, out: str) -> DataFrame:
    """Write dense W and transposed H as CSV under ``out`` and return the cells read back."""
    w = densify_factors(factors.where(F.col("side") == "w"), rank)
    h = densify_factors(factors.where(F.col("side") == "h"), rank)
    write_factor_matrices(w, h, posixpath.join(out, "W"), posixpath.join(out, "H"), rank)
    return read_matrix_cells(spark, posixpath.join(out, "W"), "W").unionByName(
        read_matrix_cells(spark, posixpath.join(out, "H"), "H")
    )


def write_factor_matrices_query(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``matrix, row_no, col_no, value`` of the dense CSV export of the saved factors."""
    usable, _ = saved_factors(spark, data_dir, None)
    out = out_dir or new_job_dir(spark, "factor-export")
    return export_matrices(spark, usable.select("side", "id", "factors"), SAVED_RANK, out)


# ---------------------------------------------------------------- training


def training_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with per-id observation counts, cut from their lineage once for the whole loop."""
    return mf.with_counts(ratings).checkpoint(eager=True)


def _saver(spark: SparkSession, folder: str):
    def save(t: int, df: DataFrame) -> DataFrame:
        path = posixpath.join(folder, f"iteration={t:05d}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return save


def dsgd_train(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """F = 4, B = 4, 4 iterations, beta 0.6, lambda 0.1 on the valid rating lines."""
    ensure_checkpoint_dir(spark)
    r = training_ratings(read_ratings(spark, data_dir))
    factors, _ = mf.dsgd_train(r, rank=4, num_blocks=4, iterations=4, beta=0.6, lam=0.1, seed=seed, tiebreak="line_id")
    return factors


def mf_training_rmse(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """``iteration, rmse`` for the starting factors (0) and after each of dsgd_train's iterations."""
    ensure_checkpoint_dir(spark)
    r = training_ratings(read_ratings(spark, data_dir))
    start = mf.init_for_ratings(r, 4, seed).checkpoint(eager=True)
    _, hist = mf.dsgd_train(r, rank=4, num_blocks=4, iterations=4, beta=0.6, lam=0.1, seed=seed, start=start, tiebreak="line_id")
    return mf.rmse_by_iteration(r, [start, *hist])


def dsgd_step(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One DSGD step (iteration 0, stratum 0, F = 4, B = 4): the factor rows its blocks touched."""
    r = mf.with_counts(read_ratings(spark, data_dir))
    start = mf.init_for_ratings(r, 4, seed)
    active = mf.select_stratum(mf.assign_strata(mf.with_order(r, 0, seed, "line_id"), 4, 0, seed), 0)
    return mf.dsgd_step(active, mf.factor_blocks(start, 4, 0, seed), n_seen=0, beta=0.6, lam=0.1, num_blocks=4)


def dsgd_block_update(spark: SparkSession, data_dir: str, user_id: int = 17) -> DataFrame:
    """The exact rule through one block: all valid ratings of one user, from the saved factors.

    Ratings run in ascending ``(item_id, line_id)`` order; a rated id without a usable saved
    vector starts at eight 0.1 values. The block is one user's ratings, a single sequential chain.
    """
    r = mf.with_counts(read_ratings(spark, data_dir))
    mine = r.where(F.col("user_id") == user_id).select(
        F.lit(0).alias("block"), "user_id", "item_id", "rating", "n_user", "n_item",
        F.col("item_id").alias("_o1"), F.col("line_id").alias("_o2"),
    )
    usable, _ = saved_factors(spark, data_dir)
    items = mine.select(F.col("item_id").alias("id")).distinct().withColumn("side", F.lit("h"))
    wanted = items.unionByName(spark.range(1).select(F.lit(user_id).cast("long").alias("id"), F.lit("w").alias("side")))
    start = usable.join(wanted, ["side", "id"], "left_semi").select(F.lit(0).alias("block"), "side", "id", "factors")
    return mf.dsgd_step(mine, start, n_seen=0, beta=0.8, lam=1.0, tau0=100.0, emit="touched", missing=[0.1] * SAVED_RANK)


def mf_merge_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    usable, _ = saved_factors(spark, data_dir)
    return mf.merge_factors(usable.select("side", "id", "factors"), dsgd_block_update(spark, data_dir))


def factorize_and_export(ratings: DataFrame, quarantine: DataFrame, out: str, *, rank: int, num_blocks: int, iterations: int,
                         beta: float, lam: float, seed: int, checkpoint_every: int) -> DataFrame:
    """Factorize ``ratings[user_id, item_id, rating]`` and write W and transposed H as dense CSV.

    Writes ``quarantine``, a saved factor table every ``checkpoint_every`` iterations, and
    ``W`` / ``H`` under ``out``. Returns
    ``side, id, factors`` for every id from 1 to the largest id of each side (zeros if unrated).
    """
    spark = ratings.sparkSession
    quarantine.write.mode("errorifexists").parquet(posixpath.join(out, "quarantine"))
    ensure_checkpoint_dir(spark)
    r = training_ratings(ratings.select("user_id", "item_id", "rating"))
    factors, _ = mf.dsgd_train(r, rank=rank, num_blocks=num_blocks, iterations=iterations, beta=beta, lam=lam,
                               seed=seed, save=_saver(spark, posixpath.join(out, "factors")),
                               checkpoint_every=checkpoint_every)
    w = densify_factors(factors.where(F.col("side") == "w"), rank)
    h = densify_factors(factors.where(F.col("side") == "h"), rank)
    write_factor_matrices(w, h, posixpath.join(out, "W"), posixpath.join(out, "H"), rank)
    return w.select(F.lit("w").alias("side"), "id", "factors").unionByName(h.select(F.lit("h").alias("side"), "id", "factors"))


def dsgd_train_job(spark: SparkSession, data_dir: str, rank: int = 100, num_blocks: int = 10, iterations: int = 50,
                   beta: float = 0.8, lam: float = 1.0, seed: int = 42, out_dir: str | None = None,
                   checkpoint_every: int = 5) -> DataFrame:
    """Factorize the valid rating lines and export the matrices (see :func:`factorize_and_export`)."""
    ratings, bad = rating_lines(spark, data_dir)
    return factorize_and_export(ratings, bad.select("line_id", "file_name", "line"), out_dir or new_job_dir(spark, "dsgd-train"),
                                rank=rank, num_blocks=num_blocks, iterations=iterations, beta=beta, lam=lam, seed=seed,
                                checkpoint_every=checkpoint_every)


def dsgd_resume_job(spark: SparkSession, data_dir: str, run_id: str = RUN_ID, last_iteration: int = 19,
                    num_blocks: int = 10, beta: float = 0.8, lam: float = 1.0, seed: int = 42,
                    out_dir: str | None = None) -> DataFrame:
    """Continue an interrupted run from its saved factors at its last finished iteration ``I``.

    Valid saved rows are kept; rated ids with no valid row start fresh. Iterations ``I+1`` to
    ``last_iteration`` run with step sizes continuing from the updates of iterations ``0..I``.
    Each iteration's factors are saved; returns the final ``side, id, factors``.
    """
    out = out_dir or new_job_dir(spark, "dsgd-resume")
    cp = read_table(spark, data_dir, "factor_checkpoint").where(F.col("run_id") == run_id)
    usable, bad = latest_factor_rows(cp, SAVED_RANK)
    bad.write.mode("errorifexists").parquet(posixpath.join(out, "quarantine_factors"))
    last = usable.agg(F.max("iteration").alias("i")).first()["i"]
    start_it = 0 if last is None else int(last) + 1
    ensure_checkpoint_dir(spark)
    r = training_ratings(read_ratings(spark, data_dir))
    saved = usable.select("side", "id", "factors")
    fresh = mf.init_for_ratings(r, SAVED_RANK, seed).join(saved, ["side", "id"], "left_anti")
    start = saved.unionByName(fresh)
    factors, _ = mf.dsgd_train(r, rank=SAVED_RANK, num_blocks=num_blocks, iterations=last_iteration + 1, beta=beta, lam=lam,
                               seed=seed, start=start, first_iteration=start_it, tiebreak="line_id",
                               save=_saver(spark, posixpath.join(out, "factors")))
    return factors


def dsgd_select_settings_job(
    spark: SparkSession, data_dir: str, settings: list[mf.Setting] = SETTINGS, num_blocks: int = 4, iterations: int = 10, beta: float = 0.6,
    seed: int = 42, out_dir: str | None = None,
) -> DataFrame:
    """Choose the number of factors and the penalty by the error on ratings held out of training.

    Ratings whose user and item end in digits that add up to 0 or 10 are held out. All settings are trained side
    by side on the others. The one of least held-out error, among equals that of fewest factors and smallest penalty, is then
    trained on all ratings and written to ``factors``. Returns one row per setting with its errors; the same rows are in ``report``.
    """
    out = out_dir or new_job_dir(spark, "dsgd-settings")
    ensure_checkpoint_dir(spark)
    ratings = read_ratings(spark, data_dir).select("user_id", "item_id", "rating").checkpoint()
    held_out = ((F.col("user_id") % 10) + (F.col("item_id") % 10)).isin(0, 10)
    train, held = training_ratings(ratings.where(~held_out)), ratings.where(held_out)
    factors = mf.dsgd_train_settings(train, settings, num_blocks=num_blocks, iterations=iterations, beta=beta, seed=seed)
    models = factors.withColumnRenamed("setting", "t")
    errors = [{r["model"]: r for r in mf.errors_of_models(part, models, len(settings)).collect()} for part in (train, held)]
    n_held = held.count()
    rows = [
        (s.rank, float(s.lam), n_held, errors[1][i]["n_scored"] if i in errors[1] else 0, errors[0][i]["rmse"] if i in errors[0] else None,
         errors[1][i]["rmse"] if i in errors[1] else None)
        for i, s in enumerate(settings)
    ]
    best = min(rows, key=lambda r: (math.inf if r[5] is None else r[5], r[0], r[1]))
    chosen, _ = mf.dsgd_train(training_ratings(ratings), rank=best[0], num_blocks=num_blocks, iterations=iterations, beta=beta, lam=best[1], seed=seed)
    chosen.write.mode("errorifexists").parquet(posixpath.join(out, "factors"))
    report = spark.createDataFrame(
        [(*r, r is best) for r in rows],
        "num_factors int, penalty double, n_heldout bigint, n_scored bigint, train_rmse double, heldout_rmse double, chosen boolean",
    )
    report.write.mode("errorifexists").parquet(posixpath.join(out, "report"))
    return spark.read.parquet(posixpath.join(out, "report"))


def mf_fold_in_users(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """``user_id, n_ratings, factors`` for users who rate saved items but have no usable saved vector."""
    usable, _ = saved_factors(spark, data_dir)
    known = usable.where(F.col("side") == "w").select(F.col("id").alias("user_id"))
    new = current_ratings(spark, data_dir).join(known, "user_id", "left_anti")
    return mf.fold_in_users(new, usable.where(F.col("side") == "h").select("id", "factors"), rank=SAVED_RANK, lam=lam)


def dsgd_heldout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run_id, iteration, n_ratings, n_scored, rmse``: each run's error on ratings that arrived after its last save."""
    checkpoint = read_table(spark, data_dir, "factor_checkpoint")
    saves = checkpoint.groupBy("run_id", "iteration").agg(F.max("saved_at").alias("saved_at"))
    last = saves.groupBy("run_id").agg(F.max(F.struct("iteration", F.unix_micros("saved_at").alias("micros"))).alias("s"))
    # One plan branch per run: the run list is read to the driver only below a fixed bound.
    runs = last.select("run_id", "s.iteration", "s.micros").orderBy("run_id").limit(MAX_RUNS + 1).collect()
    if len(runs) > MAX_RUNS:
        raise ValueError(f"more than {MAX_RUNS} saved runs; evaluate them in groups")
    report = spark.createDataFrame([], "run_id string, iteration int, n_ratings bigint, n_scored bigint, rmse double")
    for run in runs:
        usable, _ = saved_factors(spark, data_dir, run["run_id"])
        later = ev.ratings_arrived_after(events(spark, data_dir), F.timestamp_micros(F.lit(run["micros"])))
        scored = mf.squared_errors(later, usable.select("side", "id", "factors"))
        report = report.unionByName(scored.agg(
            F.lit(run["run_id"]).alias("run_id"), F.lit(run["iteration"]).alias("iteration"), F.count(F.lit(1)).alias("n_ratings"),
            F.count("sq").alias("n_scored"), F.sqrt(F.avg("sq")).alias("rmse"),
        ))
    return report


# ---------------------------------------------------------------- rating events


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_events")


def rating_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.first_arrivals(events(spark, data_dir))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.current_ratings(events(spark, data_dir))


def ratings_as_of(spark: SparkSession, data_dir: str, before: str = "2026-12-01 00:00:00Z") -> DataFrame:
    return ev.current_ratings(events(spark, data_dir), before=before)


def mf_shape_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct users and items per UTC month of event time (HyperLogLog++)."""
    e = events(spark, data_dir).withColumn("month", F.date_format(F.to_utc_timestamp("event_time", F.current_timezone()), "yyyy-MM"))
    return e.groupBy("month").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("items"),
    )


def mf_predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_ratings(spark, data_dir)
    usable, _ = saved_factors(spark, data_dir)
    j = mf.squared_errors(cur, usable.select("side", "id", "factors"))
    return j.select("user_id", "item_id", "rating", "predicted", (F.col("predicted") - F.col("rating")).alias("error"))


def dsgd_train_current_ratings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Factorize the current ratings of the event stream (F = 4, B = 4, 4 iterations)."""
    ensure_checkpoint_dir(spark)
    r = training_ratings(current_ratings(spark, data_dir).select("user_id", "item_id", "rating"))
    factors, _ = mf.dsgd_train(r, rank=4, num_blocks=4, iterations=4, beta=0.6, lam=0.1, seed=seed)
    return factors


def incremental_dsgd_refresh(spark: SparkSession, data_dir: str, passes: int = 1, num_blocks: int = 4,
                             beta: float = 0.8, lam: float = 1.0, seed: int = 42) -> DataFrame:
    """Warm-start from the saved factors and refresh them with the ratings changed since the save.

    Changed ratings are current ratings of pairs with an event that arrived after the newest saved row,
    however long before that the user acted.
    Each pass draws blocks once and updates all their strata in turn, so it uses every changed rating
    once. Penalty counts come from all current ratings. Ids first seen in the changes start fresh.
    Returns every saved or newly rated ``side, id, factors``.
    """
    ensure_checkpoint_dir(spark)
    usable, _ = saved_factors(spark, data_dir)
    since = usable.agg(F.max("saved_at").alias("t")).first()["t"]
    cur = mf.with_counts(current_ratings(spark, data_dir))
    arrived = events(spark, data_dir).where(F.col("ingest_time") > F.lit(since)).select("user_id", "item_id").distinct()
    changed = cur.join(arrived, ["user_id", "item_id"], "left_semi") if since is not None else cur
    changed = changed.checkpoint(eager=True)
    saved = usable.select("side", "id", "factors")
    fresh = mf.init_for_ratings(changed, SAVED_RANK, seed).join(saved, ["side", "id"], "left_anti")
    factors, seen = saved.unionByName(fresh), 0
    for t in range(passes):
        for stratum in range(num_blocks):
            factors, _ = mf.dsgd_train(changed, rank=SAVED_RANK, num_blocks=num_blocks, iterations=t + 1, first_iteration=t, beta=beta,
                                       lam=lam, seed=seed, start=factors, n_seen=seen, stratum=stratum)
            seen += mf.stratum_sizes(changed, num_blocks, range(t, t + 1), seed, stratum)[0]
    return factors


def mf_top_items_per_user(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten best-scoring items per user among the saved items the user does not currently rate."""
    usable, _ = saved_factors(spark, data_dir)
    w = usable.where(F.col("side") == "w").select("id", "factors")
    h = usable.where(F.col("side") == "h").select("id", "factors")
    rated = current_ratings(spark, data_dir).select("user_id", "item_id")
    return mf.top_items_per_user(w, h, rated, k)


def mf_similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten items most similar to each saved item, for suggestions beside it."""
    usable, _ = saved_factors(spark, data_dir)
    return mf.similar_items(usable.where(F.col("side") == "h").select("id", "factors"), k)


def mf_recommendation_eval(spark: SparkSession, data_dir: str, k: int = 10, least: float = 4.0) -> DataFrame:
    """How many items that users came to like after the save were among their ``k`` recommendations.

    Recommendations rest on the ratings known at the save. A pair is liked when an event that arrived later rates it
    ``least`` or more; pairs rated before and users without a saved vector are left out.
    """
    ensure_checkpoint_dir(spark)
    usable, _ = saved_factors(spark, data_dir)
    run = read_table(spark, data_dir, "factor_checkpoint").where(F.col("run_id") == RUN_ID)
    last = run.groupBy("iteration").agg(F.max("saved_at").alias("saved_at")).agg(F.max(F.struct("iteration", F.unix_micros("saved_at").alias("micros"))).alias("s"))
    saved_at = F.timestamp_micros(F.lit(last.select("s.micros").first()["micros"]).cast("long"))
    known = ev.current_ratings(events(spark, data_dir).where(F.col("ingest_time") <= saved_at)).select("user_id", "item_id").checkpoint()
    users = usable.where(F.col("side") == "w").select("id", "factors")
    later = ev.ratings_arrived_after(events(spark, data_dir), saved_at).where(F.col("rating") >= least).select("user_id", "item_id").distinct()
    liked = later.join(known, ["user_id", "item_id"], "left_anti").join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").checkpoint()
    asked = users.join(liked.select(F.col("user_id").alias("id")), "id", "left_semi")
    top = mf.top_items_per_user(asked, usable.where(F.col("side") == "h").select("id", "factors"), known, k)
    return mf.recommendation_hits(top, liked, k)
