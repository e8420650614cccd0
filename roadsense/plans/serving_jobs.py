"""Jobs over the service's request logs: scoring-request checks and feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions import rules
from roadsense.operators import evaluation, feedback, requests
from roadsense.plans.incident_jobs import labelled
from roadsense.session import scratch_path
from roadsense.sources.requests import read_table

PARSED_REQUEST_COLUMNS = [
    "request_id", "event_cause", "start_datetime", "written_hour", "written_dow", "event_type",
    "corridor", "zone", "police_station", "veh_type", "priority", "requires_road_closure",
    "latitude", "longitude", "authenticated", "client_id", "description", "gba_identifier", "junction",
]


def validate_requests(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Accept or reject every request; rejected ones are also written to a side table."""
    validated = requests.validate_requests(read_table(spark, data_dir, "score_requests"))
    validated.where("not accepted").select("request_id", "received_at", "body", "reason").write.parquet(
        rejected_path or scratch_path(spark, "rejected-requests")
    )
    return validated.select("request_id", "accepted", "reason")


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.parse_requests(requests.validate_requests(read_table(spark, data_dir, "score_requests")))


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_requests(spark, data_dir).select(*PARSED_REQUEST_COLUMNS)


def recommend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_requests(spark, data_dir)
    return p.select(
        "request_id",
        rules.alerts(
            F.col("requires_road_closure"), F.col("event_type"), F.col("written_hour"), F.col("written_dow")
        ).alias("alerts"),
    )


def record_feedback(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Append the posts to a feedback log and return the log as stored."""
    log_path = log_path or scratch_path(spark, "feedback-log")
    posts = read_table(spark, data_dir, "feedback_posts")
    feedback.append_feedback(spark, log_path, posts, f"{log_path}-quarantine")
    return feedback.read_log(spark, log_path)


def feedback_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback.feedback_accuracy(record_feedback(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_weights(labelled(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.stratified_split(labelled(spark, data_dir)).select("id", "target", "split")
