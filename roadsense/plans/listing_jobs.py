"""Jobs answering list queries and filter-menu look-ups over cleaned incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.operators import export, listing
from roadsense.plans.incident_jobs import cleaned_incidents, finished
from roadsense.session import scratch_path
from roadsense.sources.requests import read_table


def list_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.list_incidents(cleaned_incidents(spark, data_dir), read_table(spark, data_dir, "listing_requests"))


def incident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.incident_totals(cleaned_incidents(spark, data_dir), read_table(spark, data_dir, "listing_requests"))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.dimension_values(cleaned_incidents(spark, data_dir))


def similarity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return finished(spark, data_dir).where(F.col("status").isin("closed", "resolved")).select("id", "status", "duration_mins")


def export_listing_json(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write listing records as JSON lines and return ``(id, record)`` as read back."""
    folder = folder or scratch_path(spark, "listing-json")
    export.write_listing_json(cleaned_incidents(spark, data_dir), folder)
    text = spark.read.text(folder)
    return text.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("record"))
