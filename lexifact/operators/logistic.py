"""One-vs-rest logistic regression on hashed words, trained by sharded SGD with lazy L2 decay.

Training follows "Parallelized Stochastic Gradient Descent" (Zinkevich, Weimer, Smola and Li,
2010): documents are spread over shards by a seeded hash, each shard runs sequential SGD over its
own examples, and the model averages the shard weights. With one shard, the ``'compounding'`` rate
and line order, the result is the classic single-pass trainer.

The per-shard update, for every document in step order and every class ``c``:

1. clock ``k``: ``C*(i-1) + c + 1`` (``clock='per_class'``) or ``i`` (``clock='per_document'``);
2. each distinct bucket ``j`` of the document first pays its outstanding decay,
   ``w[c,j] *= (1 - 2*eta*mu) ** (k - last[c,j])``, and ``last[c,j] = k``;
3. ``p = sigmoid(clamp(sum_j tf_j * w[c,j], -20, 20))``;
4. ``w[c,j] += eta * (y_c - p) * tf_j``.

At the end every weight pays the decay still owed up to the shard's final clock. Only buckets a
document touches are updated, so a step costs ``O(C * distinct buckets)``, not ``O(C * N)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lexifact.functions.seeded import seeded_hash
from lexifact.functions.text import bucket_of, tokenize
from lexifact.functions.vectors import clamped_sigmoid
from lexifact.operators.grouping import partition_per_group
from lexifact.sources.workspace import ensure_checkpoint_dir

# Default class codes in class-index order, and the order in which scores are printed.
DEFAULT_CLASSES = ["ca", "de", "el", "es", "fr", "ga", "hu", "hr", "nl", "pl", "pt", "ru", "sl", "tr"]
DEFAULT_PRINT_ORDER = ["nl", "el", "ru", "sl", "pl", "ca", "fr", "tr", "hu", "de", "hr", "es", "ga", "pt"]

RATES = ("epoch", "inverse_epoch", "compounding")
CLOCKS = ("per_class", "per_document")
PENALTIES = ("per_example", "per_corpus")
CLASS_COLUMNS = 100
BROADCAST_WEIGHTS = 5_000_000
"""Weights of a model (classes x buckets) up to which its table is broadcast."""
BROADCAST_SHARDS = 100_000


def _class_array(classes: list[str]) -> F.Column:
    return F.array(*[F.lit(c) for c in classes])


def parse_labels(docs: DataFrame, classes: list[str], field: str = "label_field", on_unknown: str = "mark") -> DataFrame:
    """Add ``pieces`` (distinct non-empty comma pieces), ``y`` (multi-hot over ``classes``) and
    ``label_error`` (``'unknown_label'``, ``'no_label'`` or NULL).

    Pieces compare exactly: case and surrounding spaces count, so ``DE`` or `` fr`` are unknown.
    ``on_unknown='fail'`` raises on the first unknown piece instead of marking its row.
    """
    if on_unknown not in ("mark", "fail"):
        raise ValueError("on_unknown must be 'mark' or 'fail'")
    known = _class_array(classes)
    pieces = F.array_distinct(F.filter(F.split(F.coalesce(F.col(field), F.lit("")), ","), lambda p: p != ""))
    out = docs.withColumn("pieces", pieces)
    if on_unknown == "fail":
        # A filter stays in the plan whatever columns are read.
        unknown = F.filter("pieces", lambda p: ~F.array_contains(known, p))
        error = F.raise_error(F.concat(F.lit("unknown label: "), F.array_join(unknown, ",")))
        out = out.where(F.when(F.size(unknown) == 0, True).otherwise(error.cast("boolean")))
    return out.withColumn(
        "label_error",
        F.when(F.exists("pieces", lambda p: ~F.array_contains(known, p)), F.lit("unknown_label")).when(
            F.size("pieces") == 0, F.lit("no_label")
        ),
    ).withColumn("y", F.transform(known, lambda c: F.array_contains(F.col("pieces"), c).cast("int")))


def with_buckets(docs: DataFrame, num_buckets: int, text_col: str = "text") -> DataFrame:
    """Add ``buckets``: the hashing-trick bucket of every token occurrence, in order."""
    return docs.withColumn("buckets", F.transform(tokenize(text_col), lambda t: bucket_of(t, num_buckets)))


def hash_features(docs: DataFrame, num_buckets: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, bucket, tf``: token occurrences per bucket; repeats and collisions add up."""
    return (
        docs.select(id_col, F.explode(tokenize(text_col)).alias("tok"))
        .select(id_col, bucket_of("tok", num_buckets).alias("bucket"))
        .groupBy(id_col, "bucket")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def shard_of(id_col: str, num_shards: int, seed: int) -> F.Column:
    """The shard of a document: a seeded hash of its id, independent of partitioning."""
    return (seeded_hash(seed, "shard", F.col(id_col)) % num_shards).cast("int")


def _placed(
    docs: DataFrame, *, epochs: int, num_shards: int, seed: int, order: str, id_col: str, order_col: str | None, shard_col: str | None
) -> tuple[DataFrame, list[str]]:
    """Every example with its ``shard``, and the columns that order a shard's examples.

    Without ``order_col`` each document appears once per epoch; with it the rows are passes already laid out.
    """
    if epochs < 1 or num_shards < 1:
        raise ValueError("epochs and num_shards must be at least 1")
    placed = docs.withColumn("shard", F.col(shard_col) if shard_col else shard_of(id_col, num_shards, seed))
    if order_col is not None:
        return placed.withColumn("_place", F.col(order_col)), ["_place", id_col]
    placed = placed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    if order == "shuffled":
        return placed.withColumn("_place", seeded_hash(seed, "order", F.col("epoch"), F.col(id_col))), ["epoch", "_place", id_col]
    if order == "id":
        return placed, ["epoch", id_col]
    raise ValueError("order must be 'shuffled' or 'id'")


def lr_schedule(
    docs: DataFrame,
    *,
    eta0: float,
    epochs: int,
    num_shards: int,
    seed: int = 42,
    rate: str = "epoch",
    order: str = "shuffled",
    id_col: str = "doc_id",
    order_col: str | None = None,
    shard_col: str | None = None,
    train_size: int | None = None,
) -> DataFrame:
    """Lay out the training examples: ``id, epoch, shard, step, eta``.

    Every document appears once per epoch in the shard chosen by a seeded hash of its id. Inside a
    shard, all rows of an epoch come before those of the next; within an epoch rows are ordered by
    a seeded hash of ``(epoch, id)`` (``order='shuffled'``) or by id (``order='id'``). ``step``
    numbers a shard's rows from 1. ``eta`` is ``eta0 / epoch^2`` for ``rate='epoch'``,
    ``eta0 / epoch`` for ``'inverse_epoch'``; for
    ``'compounding'`` the rate is divided by ``(1 + floor(step / n))^2`` at every step, ``n`` being
    the shard's document count.

    With ``order_col`` the caller has laid out the passes: ``docs`` holds every pass and is taken in that
    order, ``epochs`` passes of equal length in each shard, or passes of ``train_size`` rows. ``shard_col``
    names the shards to use, such as the file of a line. The window sorts one shard per task.
    """
    if rate not in RATES:
        raise ValueError(f"rate must be one of {RATES}")
    rows, keys = _placed(docs, epochs=epochs, num_shards=num_shards, seed=seed, order=order, id_col=id_col, order_col=order_col, shard_col=shard_col)
    rows = rows.withColumn("step", F.row_number().over(Window.partitionBy("shard").orderBy(*keys)).cast("long"))
    n = F.lit(train_size) if train_size else F.count(F.lit(1)).over(Window.partitionBy("shard")) / F.lit(epochs)
    rows = rows.withColumn("_n", n)
    if order_col is not None:
        rows = rows.withColumn("epoch", (F.floor((F.col("step") - 1) / F.col("_n")) + 1).cast("int"))
    if rate == "epoch":
        eta = F.lit(float(eta0)) / (F.col("epoch") * F.col("epoch")).cast("double")
    elif rate == "inverse_epoch":
        eta = F.lit(float(eta0)) / F.col("epoch").cast("double")
    else:
        logsum = F.sum(F.log(F.lit(1.0) + F.floor(F.col("step") / F.col("_n")))).over(
            Window.partitionBy("shard").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
        )
        eta = F.lit(float(eta0)) * F.exp(-2.0 * logsum)
    return rows.withColumn("eta", eta).select(id_col, "epoch", "shard", "step", "eta")


_STATE = "class_index int, bucket int, weight double, last_step long, end_clock long, end_eta double"


class _ShardTrainer:
    """Sequential SGD of one shard. It holds the weights and nothing of the examples."""

    def __init__(self, num_classes: int, num_buckets: int, mu: float, rate: str, clock: str, eta0: float, pass_size: float):
        # Bucket-major layout: the weights of one bucket sit together, so a document's buckets
        # are gathered and written back as contiguous rows.
        self._weights = np.zeros((num_buckets, num_classes))
        self._last = np.zeros((num_buckets, num_classes), np.int64)
        self._touched = np.zeros(num_buckets, bool)
        self._ticks = num_classes if clock == "per_class" else 1
        self._offsets = np.arange(1, num_classes + 1) if clock == "per_class" else np.ones(num_classes, np.int64)
        self._mu, self._rate, self._eta0, self._eta, self._n, self._step = mu, rate, eta0, eta0, pass_size, 0

    def learn(self, y: np.ndarray, buckets: np.ndarray) -> None:
        self._step += 1
        if self._rate == "compounding":
            self._eta /= (1 + self._step // self._n) ** 2
        else:
            epoch = 1 + (self._step - 1) // self._n
            self._eta = self._eta0 / (epoch * epoch if self._rate == "epoch" else epoch)
        if not buckets.size:
            return
        j, tf = np.unique(buckets, return_counts=True)
        clock = self._ticks * (self._step - 1) + self._offsets
        w = self._weights[j] * np.power(1.0 - 2.0 * self._eta * self._mu, (clock - self._last[j]).astype(np.float64))
        tf = tf.astype(np.float64)
        p = 1.0 / (1.0 + np.exp(-np.clip(tf @ w, -20.0, 20.0)))
        self._weights[j] = w + (self._eta * (y - p)) * tf[:, None]
        self._last[j] = clock
        self._touched[j] = True

    def state(self, shard: object, schema: pa.Schema) -> pa.RecordBatch:
        buckets = np.nonzero(self._touched)[0]
        classes = self._weights.shape[1]
        weights = self._weights[buckets].ravel()
        if not np.all(np.isfinite(weights)):
            raise ValueError(f"non-finite weight in shard {shard}")
        rows = weights.size
        columns = [
            [shard] * rows, np.tile(np.arange(classes), buckets.size), np.repeat(buckets, classes), weights, self._last[buckets].ravel(),
            np.full(rows, self._ticks * self._step), np.full(rows, float(self._eta)),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def _fit_in_order(
    examples: DataFrame, keys: list[str], *, num_classes: int, num_buckets: int, mu: float, rate: str, clock: str, eta0: float, num_shards: int
) -> DataFrame:
    """Feed each shard's ``examples`` (shard, pass_size, y, buckets) to its trainer in the order of ``keys``.

    Spark sorts the rows, spilling to disk where needed, and a task reads them batch by batch, so the
    memory it needs does not grow with the shard.
    """
    out = T.StructType([examples.schema["shard"], *T.StructType.fromDDL(_STATE)])

    def lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        return column.offsets.to_numpy(), column.values.to_numpy()

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(out)
        current, trainer = None, None
        for batch in batches:
            (y_at, y), (b_at, b) = lists(batch.column("y")), lists(batch.column("buckets"))
            for i, (shard, n) in enumerate(zip(batch.column("shard").to_pylist(), batch.column("pass_size").to_pylist())):
                if trainer is None or shard != current:
                    if trainer is not None:
                        yield trainer.state(current, schema)
                    current, trainer = shard, _ShardTrainer(num_classes, num_buckets, mu, rate, clock, eta0, n)
                trainer.learn(y[y_at[i] : y_at[i + 1]], b[b_at[i] : b_at[i + 1]])
        if trainer is not None:
            yield trainer.state(current, schema)

    rows = partition_per_group(examples.select("shard", "pass_size", "y", "buckets", *keys), "shard", num_shards)
    return rows.sortWithinPartitions("shard", *keys).select("shard", "pass_size", "y", "buckets").mapInArrow(fit, out)


def lr_fit_shards(
    schedule: DataFrame,
    docs: DataFrame,
    *,
    num_classes: int,
    num_buckets: int,
    mu: float,
    eta0: float,
    rate: str = "epoch",
    clock: str = "per_class",
    id_col: str = "doc_id",
    num_shards: int = 1,
) -> DataFrame:
    """Run SGD inside every shard: ``shard, class_index, bucket, weight, last_step, end_clock, end_eta``.

    ``schedule`` comes from :func:`lr_schedule` with the same ``eta0`` and ``rate``; ``docs`` holds
    ``id, y, buckets`` once per document. Weights are returned before their final decay (see
    :func:`lr_finalize`). ``num_shards`` sets the number of tasks (see :mod:`lexifact.operators.grouping`).
    """
    if rate not in RATES or clock not in CLOCKS:
        raise ValueError(f"rate in {RATES}, clock in {CLOCKS}")
    sizes = schedule.where(F.col("epoch") == 1).groupBy("shard").agg(F.count(F.lit(1)).alias("pass_size"))
    features = docs.select(F.col(id_col).alias("_doc"), "y", "buckets")
    examples = schedule.join(features, F.col(id_col) == F.col("_doc")).join(sizes, "shard")
    return _fit_in_order(examples, ["step"], num_classes=num_classes, num_buckets=num_buckets, mu=float(mu), rate=rate, clock=clock,
                         eta0=float(eta0), num_shards=num_shards)


def lr_finalize(state: DataFrame, *, mu: float, num_shards_nonempty: int) -> DataFrame:
    """Pay every weight's outstanding decay and average the shards: ``class_index, bucket, weight``.

    A bucket missing from a shard weighs 0 there, so the sum is divided by the number of shards
    that trained on at least one document (not by the number of shards holding the bucket).
    A key has at most one row per shard; they are added in shard order, so every run rounds alike.
    """
    paid = state.withColumn(
        "w",
        F.col("weight")
        * F.pow(F.lit(1.0) - F.lit(2.0 * mu) * F.col("end_eta"), (F.col("end_clock") - F.col("last_step")).cast("double")),
    )
    by_shard = F.array_sort(F.collect_list(F.struct("shard", "w")))
    total = F.aggregate(by_shard, F.lit(0.0), lambda acc, s: acc + s["w"])
    return paid.groupBy("class_index", "bucket").agg((total / F.lit(float(max(num_shards_nonempty, 1)))).alias("weight"))


def lr_train(
    docs: DataFrame,
    classes: list[str],
    *,
    num_buckets: int,
    eta0: float,
    mu: float,
    epochs: int,
    num_shards: int,
    seed: int = 42,
    rate: str = "epoch",
    clock: str = "per_class",
    order: str = "shuffled",
    penalty: str = "per_example",
    id_col: str = "doc_id",
    text_col: str = "text",
    order_col: str | None = None,
    shard_col: str | None = None,
    train_size: int | None = None,
) -> DataFrame:
    """Train from zero weights: ``label, bucket, weight`` for every non-zero weight.

    ``docs`` carries ``y`` (multi-hot over ``classes``) and the text. No intercept, no stopping
    test. Several shards give an averaged model, not the single-pass one. ``penalty='per_example'``
    decays weights by ``1 - 2 eta mu`` per tick; ``'per_corpus'`` treats ``mu |w|^2`` as one term of
    the whole objective, of which each of the ``n`` training documents pays ``1/n``. The hashed
    features are written once, so the text is read and tokenized a single time.

    ``order_col``, ``shard_col`` and ``train_size`` train on passes laid out by the caller, as in
    :func:`lr_schedule`: each shard's rows are then taken in that order, ``epochs`` passes in all.
    """
    if penalty not in PENALTIES or rate not in RATES or clock not in CLOCKS:
        raise ValueError(f"penalty in {PENALTIES}, rate in {RATES}, clock in {CLOCKS}")
    if 2.0 * eta0 * mu >= 1.0:
        raise ValueError("2 * eta0 * mu must be below 1, or the decay base is not positive")
    given = [c for c in dict.fromkeys((order_col, shard_col)) if c]
    feats = with_buckets(docs.select(list(dict.fromkeys([id_col, "y", text_col, *given]))), num_buckets, text_col).select(
        list(dict.fromkeys([id_col, "y", "buckets", *given]))
    )
    ensure_checkpoint_dir(docs.sparkSession)
    feats = feats.checkpoint()
    examples, keys = _placed(feats, epochs=epochs, num_shards=num_shards, seed=seed, order=order, id_col=id_col, order_col=order_col, shard_col=shard_col)
    laid_out = F.lit(epochs if order_col else 1)
    shard = F.col(shard_col) if shard_col else shard_of(id_col, num_shards, seed)
    sizes = feats.groupBy(shard.alias("shard")).agg((F.count(F.lit(1)) / laid_out).alias("pass_size"))
    total = sizes.agg(F.count(F.lit(1)).alias("shards"), F.sum("pass_size").alias("docs")).first()
    if penalty == "per_corpus":
        mu = mu / max(total["docs"] or 0, 1)
    if train_size:
        sizes = sizes.withColumn("pass_size", F.lit(float(train_size)))
    # One row per shard; joined in place, it leaves the repeated examples to a single shuffle.
    sizes = F.broadcast(sizes) if total["shards"] <= BROADCAST_SHARDS else sizes
    state = _fit_in_order(
        examples.join(sizes, "shard"), keys, num_classes=len(classes), num_buckets=num_buckets, mu=float(mu), rate=rate, clock=clock,
        eta0=float(eta0), num_shards=total["shards"] if shard_col else num_shards,
    )
    model = lr_finalize(state, mu=mu, num_shards_nonempty=total["shards"])
    labels = F.array(*[F.lit(c) for c in classes])
    return model.where(F.col("weight") != 0.0).select(
        F.element_at(labels, F.col("class_index") + 1).alias("label"), "bucket", "weight"
    )


def predict(
    docs: DataFrame,
    weights: DataFrame,
    classes: list[str],
    num_buckets: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_limit: int = BROADCAST_WEIGHTS,
) -> DataFrame:
    """Score every document against every class: ``id, label, p``.

    ``p = sigmoid(clamp(sum over token occurrences of weight(label, bucket)))``; an absent weight
    is 0 and a document without tokens scores 0.5. A bucket's weights stand side by side in one
    row, so a token occurrence stays one row and a document is shuffled as one row of partial sums.
    That table has at most ``num_buckets`` rows whatever the corpus size; it is broadcast when
    ``classes x num_buckets`` is within ``broadcast_limit`` (otherwise Spark joins by shuffle).
    Long class lists are scored ``CLASS_COLUMNS`` at a time.
    """
    buckets = F.transform(tokenize(text_col), lambda t: bucket_of(t, num_buckets))
    tokens = docs.select(id_col, F.explode_outer(buckets).alias("bucket"))
    scored = []
    for first in range(0, len(classes), CLASS_COLUMNS):
        group = classes[first : first + CLASS_COLUMNS]
        rows = weights.where(F.col("label").isin(group)).groupBy("bucket").agg(
            *[F.sum(F.when(F.col("label") == c, F.col("weight"))).alias(f"w{i}") for i, c in enumerate(group)]
        )
        if len(classes) * num_buckets <= broadcast_limit:
            rows = F.broadcast(rows)
        sums = tokens.join(rows, "bucket", "left").groupBy(id_col).agg(
            *[F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"w{i}") for i in range(len(group))]
        )
        pairs = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"w{i}").alias("z")) for i, c in enumerate(group)])
        scored.append(sums.select(id_col, F.explode(pairs).alias("s")).select(id_col, "s.label", clamped_sigmoid("s.z").alias("p")))
    return reduce(DataFrame.unionByName, scored)


def predict_models(
    docs: DataFrame, models: dict[str, tuple[DataFrame, int]], classes: list[str], *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score documents under several models in one pass over their tokens: ``id, label`` and a column ``p`` per model.

    ``models`` maps a name to its weights and number of buckets. Each token occurrence meets its bucket's
    weights of every model in the scan's tasks, and one row of partial sums per document is shuffled. The weight tables
    have at most ``num_buckets`` rows each, whatever the corpus size.
    """
    sizes = list(dict.fromkeys(n for _, n in models.values()))
    buckets = F.transform(tokenize(text_col), lambda t: F.struct(*[bucket_of(t, n).alias(f"b{n}") for n in sizes]))
    rows = docs.select(id_col, F.explode_outer(buckets).alias("b")).select(id_col, "b.*")
    names = []
    for m, (weights, n) in enumerate(models.values()):
        columns = [f"w{m}_{c}" for c in range(len(classes))]
        wide = weights.groupBy(F.col("bucket").alias(f"b{n}")).agg(
            *[F.sum(F.when(F.col("label") == label, F.col("weight"))).alias(w) for label, w in zip(classes, columns)]
        )
        rows = rows.join(F.broadcast(wide) if len(classes) * n <= BROADCAST_WEIGHTS else wide, f"b{n}", "left")
        names += columns
    sums = rows.groupBy(id_col).agg(*[F.sum(w).alias(w) for w in names])
    scores = [
        F.struct(F.lit(label).alias("label"), *[clamped_sigmoid(f"w{m}_{c}").alias(name) for m, name in enumerate(models)])
        for c, label in enumerate(classes)
    ]
    return sums.select(id_col, F.explode(F.array(*scores)).alias("s")).select(id_col, "s.*")


def threshold_report(judged: DataFrame, classes: DataFrame, steps: int = 100) -> DataFrame:
    """Choose per label the probability from which a document counts as having it, and test the choice.

    ``judged`` holds ``label, p, has`` (whether the document has the label) and ``train`` (whether it serves the choice
    or the test); ``classes`` lists the ``label``s. Thresholds are 1 to ``steps - 1`` hundredths (or other
    ``steps``); the one with the greatest F1 wins, ties go to the greater. Returns ``label, threshold, train_f1, tp, fp, fn, test_f1``.
    """
    # The greatest threshold that p reaches; the comparisons mend what rounding does to the product.
    near = F.floor(F.col("p") * steps)
    reached = near + F.when(F.col("p") >= (near + 1) / steps, 1).when(F.col("p") < near / steps, -1).otherwise(0)
    zero = F.lit(0).cast("long")
    binned = judged.groupBy("label", F.least(reached, F.lit(steps - 1)).cast("int").alias("step")).agg(
        *[F.count_if(c).alias(n) for n, c in (("train_right", F.col("train") & F.col("has")), ("train_given", F.col("train")),
                                              ("test_right", ~F.col("train") & F.col("has")), ("test_given", ~F.col("train")))]
    )
    names = ["train_right", "train_given", "test_right", "test_given"]
    grid = classes.select("label", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")).select("label", "step", *[zero.alias(n) for n in names])
    each = grid.unionByName(binned).groupBy("label", "step").agg(*[F.sum(n).alias(n) for n in names])
    from_here, of_label = Window.partitionBy("label").orderBy(F.col("step").desc()), Window.partitionBy("label")
    sums = each.select(
        "label", "step", *[F.sum(n).over(from_here).alias(n) for n in names], *[F.sum(f"{s}_right").over(of_label).alias(f"{s}_all") for s in ("train", "test")]
    )

    def f1(side: str) -> F.Column:
        return F.coalesce(F.try_divide(2.0 * F.col(f"{side}_right"), F.col(f"{side}_given") + F.col(f"{side}_all")), F.lit(0.0))

    rows = sums.where("step > 0").select(
        "label", f1("train").alias("train_f1"), "step", F.col("test_right").alias("tp"), (F.col("test_given") - F.col("test_right")).alias("fp"),
        (F.col("test_all") - F.col("test_right")).alias("fn"), f1("test").alias("test_f1"),
    )
    best = rows.groupBy("label").agg(F.max(F.struct("train_f1", "step", "tp", "fp", "fn", "test_f1")).alias("b"))
    return best.select("label", (F.col("b.step") / steps).alias("threshold"), "b.train_f1", "b.tp", "b.fp", "b.fn", "b.test_f1")
