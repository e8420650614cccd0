"""Jobs over the incident export table: cleaning, labels, features, dashboard.

Every job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected except the two fitted threshold numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions import rules
from roadsense.functions.text import normalize_cause
from roadsense.operators import analytics, cleaning, features, labels
from roadsense.operators.encoders import (
    FEATURE_COLUMNS,
    FeatureState,
    feature_columns_filled,
    fit_codes,
    fit_group_stats,
    fit_loads,
    fit_medians,
    fit_pair_medians,
)
from roadsense.session import scratch_path
from roadsense.sources.incidents import read_incidents


def incidents_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/incidents.parquet"


def raw_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_incidents(spark, incidents_path(data_dir))


def cleaned_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per id, cleaned. Not cached, so each job reads only its own columns."""
    return cleaning.clean_latest(raw_incidents(spark, data_dir))


def fitted_thresholds(spark: SparkSession, data_dir: str) -> labels.Thresholds:
    return labels.fit_thresholds(labels.valid_durations(cleaned_incidents(spark, data_dir)))


def labelled(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """Labelled incidents; thresholds fitted, or the stored ones."""
    t = labels.Thresholds(rules.STORED_P33, rules.STORED_P66) if stored else fitted_thresholds(spark, data_dir)
    return labels.labelled_incidents(cleaned_incidents(spark, data_dir), t)[0]


def finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incidents that get a label, without it; needs no thresholds."""
    return labels.valid_durations(cleaned_incidents(spark, data_dir))


# -- cleaning -----------------------------------------------------------------


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_timestamps(raw_incidents(spark, data_dir))


def ingest_incident_exports(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned incident table and return it as read back."""
    out_path = out_path or scratch_path(spark, "cleaned-incidents")
    cleaned_incidents(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def resolution_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_incidents(spark, data_dir).select("id", "start_datetime", "actual_end", "duration_mins")


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_incidents(spark, data_dir).select(
        "id", "corridor", "zone", "junction", "police_station", "veh_type",
        "gba_identifier", "priority", "event_type", "status",
    )


def normalize_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw cause with its normalised form."""
    raw = raw_incidents(spark, data_dir).select(F.col("event_cause").alias("raw_cause")).distinct()
    return raw.select("raw_cause", normalize_cause(F.col("raw_cause")).alias("event_cause"))


def valid_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.valid_durations(cleaned_incidents(spark, data_dir)).select("id", "duration_mins")


def duration_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.threshold_frame(labels.valid_durations(cleaned_incidents(spark, data_dir)))


def duration_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.threshold_frame(labels.valid_durations(cleaned_incidents(spark, data_dir)), exact=False)


def congestion_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select("id", "duration_mins", "requires_road_closure", "target")


def congestion_label_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir, stored=True).select("id", "duration_mins", "target")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.class_distribution(labelled(spark, data_dir))


# -- dashboard ----------------------------------------------------------------


def events_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.events_by_cause(finished(spark, data_dir))


def events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.events_by_hour(finished(spark, data_dir))


def events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.events_by_day(finished(spark, data_dir))


def closure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.closure_rate(finished(spark, data_dir))


def events_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.events_by_zone(finished(spark, data_dir))


def median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.median_duration(finished(spark, data_dir))


def median_duration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.median_duration(finished(spark, data_dir), exact=False)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_trend(finished(spark, data_dir))


def planned_vs_unplanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.planned_vs_unplanned(finished(spark, data_dir))


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hotspots(finished(spark, data_dir))


def congestion_by_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.congestion_by_corridor(labelled(spark, data_dir))


def events_by_corporation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.events_by_corporation(finished(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.dashboard_summary(finished(spark, data_dir))


def dashboard_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all twelve dashboard results as tables; return an index of them.

    The columns they need are cached once and shared by the twelve aggregates.
    The returned frame lists each result's name, folder and row count.
    """
    out_dir = out_dir or scratch_path(spark, "dashboard")
    lab = labelled(spark, data_dir).select(*analytics.DASHBOARD_COLUMNS).cache()
    rows = []
    for name, df in analytics.dashboard_bundle(lab).items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path))
    lab.unpersist()
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("result"), F.lit(path).alias("path"), "rows")
        for name, path in rows
    ]
    return reduce(DataFrame.unionByName, parts)


# -- row features -------------------------------------------------------------


def _featured(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.row_features(finished(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured(spark, data_dir).select("id", "hour", "dow", "month")


def time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured(spark, data_dir).select(
        "id", "is_weekend", "is_night", "is_morning_peak", "is_evening_peak"
    )


def cyclical_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured(spark, data_dir).select(
        "id", "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos"
    )


def cause_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured(spark, data_dir).select("id", "event_cause", "severity", "is_high_impact")


def domain_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured(spark, data_dir).select("id", *features.domain_flag_columns().keys())


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured(spark, data_dir).select("id", *features.PRESENCE_SOURCES.keys())


def description_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured(spark, data_dir).select("id", "desc_len_log")


def severity_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _featured(spark, data_dir).select(
        "id", "sev_x_road", "sev_x_peak", "corr_x_sev", "pri_x_sev",
        "wknd_x_sev", "auth_x_sev", "endpoint_x_sev", "road_x_peak",
    )


# -- fitted features ----------------------------------------------------------


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_codes(finished(spark, data_dir))


def median_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    med = fit_medians(finished(spark, data_dir))
    return med.select("column_name", "value", "median_mins", F.log1p("median_mins").alias("log_median"))


def pair_median_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    med = fit_pair_medians(finished(spark, data_dir))
    return med.select("event_cause", "priority", "median_mins", F.log1p("median_mins").alias("log_cp_med"))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_group_stats(labelled(spark, data_dir))


def load_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    s = fit_loads(finished(spark, data_dir))
    return s.select("column_name", "value", "load", F.log1p(F.col("load").cast("double")).alias("log_load"))


def class_rate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _stats(spark, data_dir).where(F.col("column_name") == "event_cause")
    return s.select(
        F.col("value").alias("event_cause"),
        F.col("cls0").alias("cause_cls0"),
        F.col("cls1").alias("cause_cls1"),
        F.col("cls2").alias("cause_cls2"),
    )


def high_rate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _stats(spark, data_dir).where(
        F.col("column_name").isin("zone", "police_station", "corridor", "gba_identifier")
    )
    return s.select("column_name", "value", "high_rate")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled incident's 63 features in model order, nulls as 0."""
    lab = labelled(spark, data_dir)
    feats = FeatureState.fit(lab).transform(features.row_features(lab))
    return feats.select("id", "target", *feature_columns_filled())


# -- recommendations on labelled incidents ------------------------------------


def recommend_personnel(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(spark, data_dir)
    sev = rules.severity(F.col("event_cause"))
    return lab.select(
        "id",
        F.col("target").alias("level"),
        sev.alias("severity"),
        rules.personnel(F.col("target"), sev).alias("personnel_recommended"),
    )


def recommend_barricades(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(spark, data_dir)
    return lab.select(
        "id",
        F.col("target").alias("congestion_level"),
        rules.level_name(F.col("target")).alias("congestion_label"),
        rules.barricades(F.col("target")).alias("barricades_recommended"),
    )


def recommend_diversions(spark: SparkSession, data_dir: str) -> DataFrame:
    corridors = cleaned_incidents(spark, data_dir).select("corridor").distinct()
    return corridors.select("corridor", rules.diversion_routes(F.col("corridor")).alias("diversion_routes"))

