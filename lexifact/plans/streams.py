"""Streaming jobs run over the tables of a folder, each in a fresh job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexifact.plans.abstracts import language_classes, published_weights
from lexifact.sources.tables import table_path
from lexifact.sources.workspace import new_job_dir
from lexifact.streaming import jobs


def rating_events_upsert_job(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    return jobs.rating_upserts(spark, table_path(data_dir, "rating_events"), job_dir or new_job_dir(spark, "rating-upserts"))


def rating_counts_hourly_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    return jobs.hourly_rating_counts(spark, table_path(data_dir, "rating_events"), job_dir or new_job_dir(spark, "hourly"))


def rating_counts_watermarked(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    return jobs.hourly_rating_counts(spark, table_path(data_dir, "rating_events"), job_dir or new_job_dir(spark, "hourly-1h"),
                                     watermark="1 hour")


def nb_stream_counts_job(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    return jobs.nb_stream_counts(spark, table_path(data_dir, "newswire_lines"), job_dir or new_job_dir(spark, "nb-stream"))


def abstract_stream_scoring(spark: SparkSession, data_dir: str, model_id: str = "lr-2026-12", job_dir: str | None = None) -> DataFrame:
    classes, _ = language_classes(spark, data_dir)
    weights, n = published_weights(spark, data_dir, model_id)
    return jobs.abstract_scoring(spark, table_path(data_dir, "abstract_lines"), weights, classes, n,
                                 job_dir or new_job_dir(spark, "abstract-scoring"))
