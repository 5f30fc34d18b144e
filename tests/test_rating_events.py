"""Late events, time zones and readers that must fail on bad lines."""

import os

import pytest
from lexifact.plans import ratings
from lexifact.sources.labeled_text import read_labeled_text
from lexifact.sources.ratings import read_ratings
from lexifact.streaming.jobs import rating_upserts

EVENTS = """
    SELECT * FROM VALUES
      (1L, 1L, 1L, 3D, 'upsert', timestamp'2026-10-01 00:00:00Z', timestamp'2026-10-01 00:00:01Z', 'web'),
      (2L, 1L, 2L, 4D, 'upsert', timestamp'2026-11-20 00:00:00Z', timestamp'2026-11-20 00:00:01Z', 'web'),
      (3L, 2L, 1L, NULL, 'upsert', timestamp'2026-11-20 00:00:00Z', timestamp'2026-11-20 00:00:02Z', 'web'),
      (4L, 3L, 3L, 5D, 'upsert', timestamp'2026-10-30 00:00:00Z', timestamp'2026-11-20 00:00:03Z', 'ios'),
      (2L, 1L, 2L, 4D, 'upsert', timestamp'2026-11-20 00:00:00Z', timestamp'2026-11-21 00:00:01Z', 'web')
    AS e(event_id, user_id, item_id, rating, op, event_time, ingest_time, device)
"""


def test_cutoffs_and_months_are_utc_in_any_session(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    jobs = (lambda: ratings.ratings_as_of(spark, path).count(), lambda: sorted(ratings.mf_shape_approx(spark, path).collect()))
    expected = [job() for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [job() for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fail_mode_meets_bad_lines_whatever_is_read(spark, tmp_path):
    (tmp_path / "lines").write_text("BCAT\tgood\nno tab here\n")
    (tmp_path / "ratings").write_text("1,2,3\nuser,item,rating\n")
    for read in (
        lambda: read_labeled_text(spark, str(tmp_path / "lines"), "fail").count(),
        lambda: read_labeled_text(spark, str(tmp_path / "lines"), "fail").select("text").collect(),
        lambda: read_ratings(spark, str(tmp_path / "ratings"), "fail").count(),
        lambda: read_ratings(spark, str(tmp_path / "ratings"), "fail").select("rating").collect(),
    ):
        with pytest.raises(Exception, match="without a tab|malformed rating"):
            read()


def test_copies_are_removed_with_one_shuffle_of_the_text(spark):
    from lexifact.sources.labeled_text import newswire_documents

    lines = spark.range(100).selectExpr("id % 90 AS line_id", "concat('BCAT\t', id % 90) AS line")
    docs, _ = newswire_documents(lines)
    assert docs.count() == 90
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Initial Plan")[0].count("Exchange hashpartitioning") == 1
