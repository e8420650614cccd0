"""Feedback on predictions: an append-only log with sequential ids, and its accuracy.

Posted bodies are JSON objects holding ``predicted_level`` and
``actual_level``. Each distinct post becomes one record numbered in order of
arrival (``posted_at``, then ``post_id``); the number continues from the
records already stored, and ids are ``FB`` plus the number padded to at least
four digits. Numbering uses the distributed ``row_index``, so no step sorts the
whole batch in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsense.operators.ranking import row_index
from roadsense.operators.requests import body_variant, typed_field
from roadsense.session import path_exists

LOG_SCHEMA = (
    "feedback_id string, post_id bigint, submitted_at timestamp_ntz, "
    "predicted_level int, actual_level int, prediction_correct boolean"
)


def parse_posts(posts: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split distinct posts into parsed records, with the ``keep`` columns, and quarantined bodies."""
    distinct = posts.dropDuplicates(["post_id"])
    v = body_variant(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    tagged = distinct.withColumn("_ok", is_object)
    good = tagged.where("_ok").select(
        "post_id",
        F.col("posted_at").alias("submitted_at"),
        typed_field(v, "predicted_level", T.IntegerType()).alias("predicted_level"),
        typed_field(v, "actual_level", T.IntegerType()).alias("actual_level"),
        *keep,
    )
    bad = tagged.where(~F.col("_ok")).select("post_id", "posted_at", "body", F.lit("not_an_object").alias("reason"))
    return good, bad


def confirmed_levels(posts: DataFrame) -> DataFrame:
    """``(id, confirmed)``: each incident's actual level by its latest feedback with a valid one.

    The body's ``event_id`` must be the incident's id exactly, and the level 0, 1 or 2.
    """
    good, _ = parse_posts(posts, keep=["body"])
    event = typed_field(body_variant(F.col("body")), "event_id", T.StringType())
    valid = good.where(F.col("actual_level").isin(0, 1, 2)).withColumn("id", event).where("id is not null")
    latest = F.max_by("actual_level", F.struct("submitted_at", "post_id"))
    return valid.groupBy("id").agg(latest.alias("confirmed"))


def number_records(records: DataFrame, first: int = 0) -> DataFrame:
    """Give records sequential ``feedback_id``s from ``first`` in arrival order."""
    ranked = row_index(records, [], ["submitted_at", "post_id"], out="_n")
    n = F.col("_n") + F.lit(first)
    return ranked.select(
        F.format_string("FB%04d", n).alias("feedback_id"),
        "post_id",
        "submitted_at",
        "predicted_level",
        "actual_level",
        F.col("predicted_level").eqNullSafe(F.col("actual_level")).alias("prediction_correct"),
    )


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    if path_exists(spark, log_path):
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return spark.createDataFrame([], LOG_SCHEMA)


def append_feedback(spark: SparkSession, log_path: str, posts: DataFrame, quarantine_path: str) -> int:
    """Append new posts to the stored log; posts already stored are skipped.

    Returns the number of records appended. Bodies that are not JSON objects
    are appended to ``quarantine_path``.
    """
    log = read_log(spark, log_path)
    good, bad = parse_posts(posts)
    fresh = good.join(log.select("post_id"), "post_id", "left_anti").cache()
    try:
        start = log.count()
        added = fresh.count()
        if added:
            number_records(fresh, start).write.mode("append").parquet(log_path)
        if path_exists(spark, quarantine_path):  # a batch that is tried again adds nothing
            kept = spark.read.schema(bad.schema).parquet(quarantine_path).select("post_id")
            bad = bad.join(kept, "post_id", "left_anti")
        bad.write.mode("append").parquet(quarantine_path)
    finally:
        fresh.unpersist()
    return added


def feedback_accuracy(log: DataFrame) -> DataFrame:
    """Size of the log, correct predictions and percent correct to 1 decimal."""
    agg = log.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction_correct")).alias("correct"),
    )
    return agg.select(
        "total",
        "correct",
        F.round(F.try_divide(F.col("correct") * 100.0, F.col("total")), 1).alias("accuracy"),
    )
