"""Jobs that help to plan staffing, watch the model's input and repair source records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions import rules
from roadsense.operators import planning
from roadsense.plans.incident_jobs import finished, labelled, raw_incidents
from roadsense.plans.serving_jobs import parsed_requests


def audit_incident_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reason for every incident that gets no congestion label."""
    return planning.unlabelled_reasons(raw_incidents(spark, data_dir))


def as_reported_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled incidents as they were first reported, free of later knowledge."""
    found = planning.as_reported(raw_incidents(spark, data_dir), labelled(spark, data_dir))
    return found.select("id", "reported_at", *planning.REPORTED_COLUMNS, "duration_mins", "target")


def station_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moment at which each police station needed most officers."""
    officers = rules.personnel(F.col("target"), rules.severity(F.col("event_cause")))
    lab = labelled(spark, data_dir)
    return planning.peak_demand(lab.select("police_station", officers.alias("officers"), "start_datetime", "actual_end"))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distance between scoring requests and the incidents behind the model."""
    return planning.category_drift(parsed_requests(spark, data_dir), finished(spark, data_dir))


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells with their number of incidents and how unusual their neighbourhood is."""
    return planning.hotspot_cells(finished(spark, data_dir))
