"""Streaming jobs fed in several micro-batches, with a restart in between, against batch results."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from lexifact.streaming import jobs


def _split_into_files(src: str, folder: str, parts: int) -> None:
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"part-{k:03d}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_table_merges_batches_and_survives_a_crash(spark, tmp_path):
    """Events made up for the test: a delete must outlast an older upsert that comes later."""
    def events(*rows):
        return spark.createDataFrame([(1, i, t, e, op, r) for i, t, e, op, r in rows],
                                     "user_id long, item_id long, t string, event_id long, op string, rating double").withColumn("event_time", F.to_timestamp("t"))

    day = "2026-10-{:02d} 00:00:00".format
    batches = [
        events((1, day(5), 1, "upsert", 3.0), (2, day(5), 2, "upsert", 4.0), (3, day(5), 9, "upsert", None)),
        events((1, day(7), 3, "delete", None)),
        events((1, day(6), 4, "upsert", 5.0), (2, day(5), 2, "upsert", 4.0)),
        events((2, day(9), 5, "upsert", 1.0)),
    ]
    table = jobs.ratings_table(spark, str(tmp_path), batches_per_snapshot=2)
    for i, batch in enumerate(batches):
        table.apply(batch, i)
        table.apply(batch, i)  # replayed after a crash before Spark's commit
    # A snapshot that was being written when the job died has no mark of completion.
    broken = tmp_path / "ratings/snapshots/upto=99"
    broken.mkdir()
    again = jobs.ratings_table(spark, str(tmp_path))
    again.compact()
    got = {(r["item_id"], r["op"], r["rating"]) for r in again.read().collect()}
    assert got == {(1, "delete", None), (2, "upsert", 1.0)}
    assert [r["rating"] for r in jobs.current_ratings_table(spark, str(tmp_path)).collect()] == [1.0]
    assert len(list((tmp_path / "ratings/changes").glob("batch=*"))) <= 2
