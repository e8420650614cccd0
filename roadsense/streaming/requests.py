"""Streams of service requests: continuous scoring and running feedback accuracy.

Scoring drops retried request ids with streaming de-duplication (state keyed
by request id, kept in the checkpoint), then scores each micro-batch with the
saved model inside ``foreachBatch``; rejected requests go to a side table.
Feedback accuracy is a streaming global aggregate over de-duplicated posts,
written in complete mode so the result folder always holds the current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadsense.operators import feedback, requests
from roadsense.sources.requests import schema_of
from roadsense.streaming.incident_table import start_batches


def request_file_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int = 16) -> DataFrame:
    return spark.readStream.schema(schema_of(table)).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


def start_scoring(
    spark: SparkSession,
    source_dir: str,
    state,
    out_dir: str,
    checkpoint: str,
) -> StreamingQuery:
    """Score arriving requests once per request id with a loaded ``ModelState``."""
    from roadsense.plans.model_jobs import score_requests

    stream = request_file_stream(spark, source_dir, "score_requests").dropDuplicates(["request_id"])

    def handle(batch: DataFrame, key: str) -> None:
        validated = requests.validate_requests(batch).cache()
        validated.where(~F.col("accepted")).select("request_id", "received_at", "body", "reason").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/rejected/batch={key}")
        score_requests(batch.sparkSession, validated, state).write.mode("overwrite").parquet(
            f"{out_dir}/recommendations/batch={key}"
        )
        validated.unpersist()

    return start_batches(stream, handle, checkpoint)


def start_feedback_accuracy(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str) -> StreamingQuery:
    """Running total, correct and accuracy over distinct posts, rewritten each batch."""
    posts = request_file_stream(spark, source_dir, "feedback_posts")
    good, _ = feedback.parse_posts(posts)
    correct = F.col("predicted_level").eqNullSafe(F.col("actual_level"))
    running = good.agg(F.count(F.lit(1)).alias("total"), F.count_if(correct).alias("correct"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "total",
            "correct",
            F.round(F.try_divide(F.col("correct") * 100.0, F.col("total")), 1).alias("accuracy"),
        ).write.mode("overwrite").parquet(result_path)

    return (
        running.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
