"""Row-level model features: time, domain flags, detail flags and interactions.

All features are column expressions over one cleaned row, so they compile into
the same whole-stage-codegen stage as the scan. A feature whose source is null
stays null here and becomes 0 when the feature matrix is assembled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.functions import rules

TWO_PI = 2.0 * math.pi


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def calendar_columns(start: Column) -> dict[str, Column]:
    """UTC hour, weekday (Monday 0) and month of the start time."""
    return {"hour": F.hour(start), "dow": F.weekday(start), "month": F.month(start)}


def time_flag_columns(hour: Column, dow: Column) -> dict[str, Column]:
    return {
        "is_weekend": _flag(dow >= 5),
        "is_night": _flag((hour >= 22) | (hour <= 5)),
        "is_morning_peak": _flag(hour.between(7, 10)),
        "is_evening_peak": _flag(hour.between(17, 21)),
    }


def cyclical_columns(hour: Column, dow: Column, month: Column) -> dict[str, Column]:
    out = {}
    for name, c, period in (("hour", hour, 24.0), ("dow", dow, 7.0), ("month", month, 12.0)):
        angle = F.lit(TWO_PI) * c.cast("double") / F.lit(period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def domain_flag_columns() -> dict[str, Column]:
    """Seven exact-comparison flags over cleaned categories; null gives 0."""
    return {
        "road_cl": _flag(F.col("requires_road_closure")),
        "is_planned": _flag(F.col("event_type") == "planned"),
        "is_major_corridor": _flag(F.col("corridor") != "Non-corridor"),
        "priority_h": _flag(F.col("priority") == "High"),
        "is_authenticated": _flag(F.col("authenticated") == "yes"),
        "has_junction": _flag(F.col("junction") != "Unknown"),
        "is_client2": _flag(F.col("client_id") == 2),
    }


PRESENCE_SOURCES = {
    "has_end_dt": "end_datetime",
    "has_police": "assigned_to_police_id",
    "has_citizen": "citizen_accident_id",
    "has_kgid": "kgid",
    "has_cargo": "cargo_material",
    "has_end_addr": "end_address",
    "has_endpoint": "endlatitude",
    "has_veh_no": "veh_no",
}


def presence_flag_columns() -> dict[str, Column]:
    return {k: F.col(v).isNotNull().cast("int") for k, v in PRESENCE_SOURCES.items()}


def description_length(desc: Column) -> Column:
    """ln(1 + min(characters, 500)); null counts as empty."""
    n = F.least(F.length(F.coalesce(desc, F.lit(""))), F.lit(500))
    return F.log1p(n.cast("double"))


def row_features(df: DataFrame) -> DataFrame:
    """Add every row-level feature to cleaned incident rows."""
    start = F.col("start_datetime")
    cal = calendar_columns(start)
    df = df.withColumns(cal)
    h, d, m = F.col("hour"), F.col("dow"), F.col("month")
    df = df.withColumns(
        {
            **time_flag_columns(h, d),
            **cyclical_columns(h, d, m),
            "severity": rules.severity(F.col("event_cause")),
            "is_high_impact": rules.is_high_impact(F.col("event_cause")),
            **domain_flag_columns(),
            **presence_flag_columns(),
            "desc_len_log": description_length(F.col("description")),
        }
    )
    sev = F.col("severity")
    peak = F.col("is_morning_peak") + F.col("is_evening_peak")
    return df.withColumns(
        {
            "sev_x_road": sev * F.col("road_cl"),
            "sev_x_peak": sev * peak,
            "corr_x_sev": F.col("is_major_corridor") * sev,
            "pri_x_sev": F.col("priority_h") * sev,
            "wknd_x_sev": F.col("is_weekend") * sev,
            "road_x_peak": F.col("road_cl") * peak,
            "auth_x_sev": F.col("is_authenticated") * sev,
            "endpoint_x_sev": F.col("has_endpoint") * sev,
        }
    )
