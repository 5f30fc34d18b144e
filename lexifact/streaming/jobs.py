"""Streaming jobs: current ratings, hourly event counts, Naive Bayes counts and abstract scoring.

Every job takes the path of its input (a Parquet file or folder of files, read as a stream in file
order) and a job folder holding its checkpoints, change logs and quarantine. Running a job again
with the same folder resumes after the last committed micro-batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.functions.text import cat_labels, first_tab_split, tokenize
from lexifact.operators import logistic as lr
from lexifact.operators.naive_bayes import ALL
from lexifact.operators.rating_events import first_arrivals, rejected_upserts, winners
from lexifact.sources.workspace import ensure_checkpoint_dir
from lexifact.streaming.changelog import batch_writer, read_all, read_latest, run_available
from lexifact.streaming.merged import MergedTable

EVENT_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, op string, "
    "event_time timestamp, ingest_time timestamp, device string"
)
NEWSWIRE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, loaded_at timestamp"
ABSTRACT_SCHEMA = "line_id bigint, split string, line string"


def _stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file (read via its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


# ---------------------------------------------------------------- current ratings


WINNER_SCHEMA = "user_id bigint, item_id bigint, event_time timestamp, event_id bigint, op string, rating double"


def ratings_table(spark: SparkSession, job_dir: str, batches_per_snapshot: int = 10) -> MergedTable:
    """The deciding event of every user and item, deletes included, so that a late older event cannot undo one."""
    return MergedTable(spark, posixpath.join(job_dir, "ratings"), WINNER_SCHEMA, winners, batches_per_snapshot)


def rating_upserts(
    spark: SparkSession, source: str, job_dir: str, *, max_files_per_trigger: int | None = None, batches_per_snapshot: int = 10
) -> DataFrame:
    """Apply rating events to the current-ratings table; returns ``user_id, item_id, rating, updated_at``.

    The state store keeps the first arrival of every ``event_id``, without a time limit, so an event
    counts however late it comes and a repeated one counts once. A redelivery must repeat its event: when an id comes back
    in a later micro-batch with other values and an earlier arrival time, what it did before stays. Each micro-batch is
    merged into the table: upserts without a rating are ignored (and listed in ``quarantine``), and the greatest
    ``(event_time, event_id)`` of a pair wins. Reading costs one snapshot, not the history. Ids stay in state
    forever; use the RocksDB state store for large streams.
    """
    arrivals = first_arrivals(_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger))
    table = ratings_table(spark, job_dir, batches_per_snapshot)
    ensure_checkpoint_dir(spark)
    reject = batch_writer(posixpath.join(job_dir, "quarantine"))

    def write(batch: DataFrame, batch_id: int) -> None:
        events = batch.checkpoint()
        table.apply(events, batch_id)
        reject(rejected_upserts(events), batch_id)

    run_available(arrivals.writeStream.outputMode("update").foreachBatch(write), posixpath.join(job_dir, "_checkpoint"))
    table.compact()
    return current_ratings_table(spark, job_dir)


def current_ratings_table(spark: SparkSession, job_dir: str) -> DataFrame:
    rows = ratings_table(spark, job_dir).read()
    return rows.where(F.col("op") != "delete").select("user_id", "item_id", "rating", F.col("event_time").alias("updated_at"))


# ---------------------------------------------------------------- hourly counts


def hourly_rating_counts(spark: SparkSession, source: str, job_dir: str, *, watermark: str = "10 days",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Events per UTC hour of event time: ``window_start, upserts, deletes, mean_rating``.

    Window state is kept until the event-time watermark (``watermark`` behind the latest event)
    passes the window, so events up to that late still count and later ones are dropped.
    ``event_id`` copies count once.
    """
    events = _stream(spark, source, EVENT_SCHEMA, max_files_per_trigger)
    deduped = events.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["event_id"])
    rated = (F.col("op") == "upsert") & F.col("rating").isNotNull()
    counts = deduped.groupBy(F.window("event_time", "1 hour")).agg(
        F.sum((F.col("op") == "upsert").cast("long")).alias("upserts"),
        F.sum((F.col("op") == "delete").cast("long")).alias("deletes"),
        F.sum(F.when(rated, F.col("rating"))).alias("rating_sum"),
        F.sum(rated.cast("long")).alias("rating_n"),
    ).select(F.col("window.start").alias("window_start"), "upserts", "deletes", "rating_sum", "rating_n")
    run_available(
        counts.writeStream.outputMode("update").foreachBatch(batch_writer(posixpath.join(job_dir, "windows"))),
        posixpath.join(job_dir, "_checkpoint"),
    )
    return hourly_counts_table(spark, job_dir)


def hourly_counts_table(spark: SparkSession, job_dir: str) -> DataFrame:
    t = read_latest(spark, posixpath.join(job_dir, "windows"), ["window_start"],
                    "window_start timestamp, upserts bigint, deletes bigint, rating_sum double, rating_n bigint")
    mean = F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n"))
    return t.select("window_start", "upserts", "deletes", mean.alias("mean_rating"))


# ---------------------------------------------------------------- Naive Bayes counts


def nb_stream_counts(spark: SparkSession, source: str, job_dir: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the Naive Bayes count table current over arriving newswire lines: ``key, n``.

    A ``line_id`` seen before, in any earlier micro-batch or run, is ignored (its id stays in the
    state store). Lines without a tab go to ``quarantine``. Each line expands to its count rows
    (``Y=*``; per label ``Y=<label>``, ``Y=<label>,W=*`` and ``Y=<label>,W=<word>``), which one
    streaming aggregation sums per key.
    """
    lines = _stream(spark, source, NEWSWIRE_SCHEMA, max_files_per_trigger).select("line_id", "line")
    has_tab, label_field, body = first_tab_split("line")
    run_available(
        lines.where(~has_tab).select("line_id").dropDuplicates(["line_id"]).select("line_id", F.lit("no_tab").alias("reason"))
        .writeStream.format("parquet").option("path", posixpath.join(job_dir, "quarantine")),
        posixpath.join(job_dir, "_checkpoint_quarantine"),
    )
    docs = lines.where(has_tab).dropDuplicates(["line_id"]).select(tokenize(body).alias("tokens"), cat_labels(label_field).alias("labels"))
    per_label = docs.select(F.explode(F.concat(F.array(F.lit(ALL)), F.col("labels"))).alias("label"), "tokens")
    kinds = F.when(
        F.col("label") == ALL, F.array(F.struct(F.lit("Y=*").alias("key"), F.lit(1).cast("long").alias("n")))
    ).otherwise(
        F.concat(
            F.array(
                F.struct(F.concat(F.lit("Y="), F.col("label")).alias("key"), F.lit(1).cast("long").alias("n")),
                F.struct(F.concat(F.lit("Y="), F.col("label"), F.lit(",W=*")).alias("key"), F.size("tokens").cast("long").alias("n")),
            ),
            F.transform("tokens", lambda t: F.struct(F.concat(F.lit("Y="), F.col("label"), F.lit(",W="), t).alias("key"),
                                                     F.lit(1).cast("long").alias("n"))),
        )
    )
    rows = per_label.select(F.explode(kinds).alias("r")).select("r.key", "r.n")
    totals = rows.groupBy("key").agg(F.sum("n").alias("n"))
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(batch_writer(posixpath.join(job_dir, "counts"))),
        posixpath.join(job_dir, "_checkpoint"),
    )
    return read_latest(spark, posixpath.join(job_dir, "counts"), ["key"], "key string, n bigint")


# ---------------------------------------------------------------- abstract scoring


def abstract_scoring(spark: SparkSession, source: str, weights: DataFrame, classes: list[str], num_buckets: int,
                     job_dir: str, *, split: str = "test", max_files_per_trigger: int | None = None) -> DataFrame:
    """Score arriving abstracts against every class: ``line_id, label, p`` (all batches so far).

    Each micro-batch scores its lines with the static weight table (broadcast, at most
    ``classes x num_buckets`` rows) and appends the scores under its own batch folder; lines
    without a tab go to ``quarantine``. The stream's checkpoint records which input is done, so a
    restart scores every line exactly once.
    """
    lines = _stream(spark, source, ABSTRACT_SCHEMA, max_files_per_trigger).where(F.col("split") == split)
    weights = weights.select("label", "bucket", "weight").cache()
    scores_dir = posixpath.join(job_dir, "scores")
    bad_dir = posixpath.join(job_dir, "quarantine")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        has_tab, _, body = first_tab_split("line")
        batch.where(~has_tab).select("line_id", F.lit("no_tab").alias("reason")).write.mode("overwrite").parquet(
            posixpath.join(bad_dir, f"_batch={batch_id}")
        )
        docs = batch.where(has_tab).select(F.col("line_id").alias("doc_id"), body.alias("text"))
        lr.predict(docs, weights, classes, num_buckets).withColumnRenamed("doc_id", "line_id").write.mode(
            "overwrite"
        ).parquet(posixpath.join(scores_dir, f"_batch={batch_id}"))

    run_available(lines.writeStream.foreachBatch(score_batch), posixpath.join(job_dir, "_checkpoint"))
    return read_all(spark, scores_dir, "line_id bigint, label string, p double")
