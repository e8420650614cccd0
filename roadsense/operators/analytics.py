"""Dashboard results over the labelled incidents.

Each result is a small grouped aggregate with map-side partial aggregation, so
the shuffle carries one row per group per task whatever the table size. Medians
use the distributed exact quantiles (or a fixed-size sketch on request).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.operators.quantiles import approx_quantiles, exact_quantiles

DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("count")


def events_by_cause(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy(F.col("event_cause").alias("cause"))
        .agg(_count())
        .orderBy(F.desc("count"), F.asc("cause"))
    )


def events_by_hour(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy(F.hour("start_datetime").alias("hour"))
        .agg(F.count("id").alias("count"))
        .where(F.col("hour").isNotNull())
        .orderBy("hour")
    )


def events_by_day(labelled: DataFrame) -> DataFrame:
    days = F.array(*[F.lit(d) for d in DAY_NAMES])
    return (
        labelled.groupBy(F.weekday("start_datetime").alias("dow"))
        .agg(F.count("id").alias("count"))
        .where(F.col("dow").isNotNull())
        .orderBy("dow")
        .select(F.element_at(days, F.col("dow") + 1).alias("day"), "count")
    )


def closure_rate(labelled: DataFrame) -> DataFrame:
    closure = F.coalesce(F.col("requires_road_closure"), F.lit(False)).cast("double")
    return (
        labelled.groupBy("event_cause")
        .agg(F.avg(closure).alias("closure_rate"))
        .orderBy(F.desc("closure_rate"), F.asc("event_cause"))
    )


def events_by_zone(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("zone").agg(_count()).orderBy(F.desc("count"), F.asc("zone"))


def median_duration(labelled: DataFrame, exact: bool = True) -> DataFrame:
    fit = exact_quantiles if exact else approx_quantiles
    med = fit(labelled, "duration_mins", [0.5], ["median_mins"], ["event_cause"])
    return med.orderBy(F.desc("median_mins"), F.asc("event_cause"))


def monthly_trend(labelled: DataFrame) -> DataFrame:
    ym = F.date_format(F.col("start_datetime").cast("date"), "yyyy-MM")
    return (
        labelled.groupBy(ym.alias("ym"))
        .agg(F.count("id").alias("count"))
        .where(F.col("ym").isNotNull())
        .orderBy("ym")
    )


def planned_vs_unplanned(labelled: DataFrame) -> DataFrame:
    return (
        labelled.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(_count())
        .orderBy(F.desc("count"), F.asc("event_type"))
    )


def hotspots(labelled: DataFrame) -> DataFrame:
    """High-priority closures with both coordinates; clearing time to 1 decimal."""
    lat, lon = F.col("latitude"), F.col("longitude")
    keep = (
        F.coalesce(F.col("requires_road_closure"), F.lit(False))
        & (F.col("priority") == "High")
        & lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
    )
    return labelled.where(keep).select(
        "id",
        "event_cause",
        "corridor",
        "zone",
        "police_station",
        "start_datetime",
        F.bround("duration_mins", 1).alias("duration_mins"),
        "latitude",
        "longitude",
    )


def congestion_by_corridor(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy("corridor")
        .agg(F.avg((F.col("target") == 2).cast("double")).alias("high_rate"))
        .orderBy(F.desc("high_rate"), F.asc("corridor"))
    )


def events_by_corporation(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy("gba_identifier")
        .agg(F.count("id").alias("count"))
        .orderBy("gba_identifier")
    )


SUMMARY_COLUMNS = ["priority", "requires_road_closure", "event_type", "corridor", "zone", "duration_mins"]


def dashboard_summary(labelled: DataFrame) -> DataFrame:
    """One row of totals; the median comes from the distributed exact quantile."""
    totals = labelled.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("priority") == "High").alias("high_priority"),
        F.count_if(F.coalesce(F.col("requires_road_closure"), F.lit(False))).alias("road_closures"),
        F.count_if(F.col("event_type") == "planned").alias("planned"),
        F.count_distinct("corridor").alias("corridors"),
        F.count_distinct("zone").alias("zones"),
    )
    med = exact_quantiles(labelled, "duration_mins", [0.5], ["median_duration"])
    one = F.lit(0).alias("_one")
    joined = totals.select("*", one).join(med.select("*", one), "_one", "left")
    return joined.select(
        "total_events",
        "high_priority",
        "road_closures",
        "planned",
        F.round("median_duration", 1).alias("median_duration"),
        "corridors",
        "zones",
    )


DASHBOARD_COLUMNS = [
    "id", "target", "event_cause", "event_type", "priority", "requires_road_closure", "corridor", "zone",
    "police_station", "gba_identifier", "start_datetime", "duration_mins", "latitude", "longitude",
]

DASHBOARD = {
    "events_by_cause": events_by_cause,
    "events_by_hour": events_by_hour,
    "events_by_day": events_by_day,
    "closure_rate": closure_rate,
    "events_by_zone": events_by_zone,
    "median_duration": median_duration,
    "monthly_trend": monthly_trend,
    "planned_vs_unplanned": planned_vs_unplanned,
    "hotspots": hotspots,
    "congestion_by_corridor": congestion_by_corridor,
    "events_by_corporation": events_by_corporation,
    "summary": dashboard_summary,
}


def dashboard_bundle(labelled: DataFrame) -> dict[str, DataFrame]:
    """All twelve dashboard results over one shared input."""
    return {name: fn(labelled) for name, fn in DASHBOARD.items()}
