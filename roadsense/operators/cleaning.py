"""Cleaning of incident exports: latest version per id, times, fills, causes.

An incident is saved again when it is updated or closed, and exports are
re-sent, so the raw table holds several versions and exact copies of each
incident. ``latest_versions`` keeps the version with the greatest
``modified_datetime`` per id with a rank-1 window filter, which Spark runs as a
per-task top-1 before the shuffle and a sorted pass after it. ``clean`` then parses the
times, works out the clearing time and tidies the categories, all as one
projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.functions.rules import CATEGORY_FILLS
from roadsense.functions.text import normalize_cause
from roadsense.functions.timeparse import parse_utc
from roadsense.sources.incidents import INCIDENT_FIELDS

TIME_COLUMNS = ("start_datetime", "end_datetime", "closed_datetime", "resolved_datetime", "created_date")
COORDINATE_COLUMNS = ("latitude", "longitude", "endlatitude", "endlongitude")

# Output columns of the cleaned incident table, in order.
CLEANED_COLUMNS = [n for n, _ in INCIDENT_FIELDS] + ["actual_end", "duration_mins"]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per id: the version with the greatest ``modified_datetime``.

    ``modified_datetime`` is fixed-width UTC text, so text order is time order.
    Rows with equal id and ``modified_datetime`` are copies of one row. The
    rank-1 filter lets Spark keep only each task's newest row per id before
    the shuffle, and columns a caller does not use are pruned from the scan.
    """
    newest_first = Window.partitionBy("id").orderBy(F.col("modified_datetime").desc())
    ranked = raw.withColumn("_version_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_version_rank") == 1).drop("_version_rank")


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from ``start`` to ``end`` (both ``timestamp_ntz``)."""
    return (end - start).cast("decimal(20,6)").cast("double") / F.lit(60.0)


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def clean(df: DataFrame) -> DataFrame:
    """Parse times, derive clearing time, fill categories and normalise causes.

    Works row by row, so it applies to a whole export, a batch or a stream.
    Columns other than the export columns pass through unchanged.
    """
    out = {}
    for name, _ in INCIDENT_FIELDS:
        c = F.col(name)
        if name in TIME_COLUMNS:
            c = parse_utc(c)
        elif name in COORDINATE_COLUMNS:
            c = nan_to_null(c)
        elif name == "event_cause":
            c = normalize_cause(c)
        elif name in CATEGORY_FILLS:
            c = F.coalesce(c, F.lit(CATEGORY_FILLS[name]))
        out[name] = c.alias(name)
    extra = [c for c in df.columns if c not in out]
    parsed = df.select(*out.values(), *extra)
    end = F.coalesce(F.col("closed_datetime"), F.col("resolved_datetime"))
    return parsed.withColumns(
        {
            "actual_end": end,
            "duration_mins": minutes_between(F.col("start_datetime"), end),
        }
    )


def clean_latest(raw: DataFrame) -> DataFrame:
    """The cleaned incident table: latest version per id, cleaned."""
    return clean(latest_versions(raw)).select(*CLEANED_COLUMNS)


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Every distinct version with its six time columns parsed to UTC."""
    versions = raw.select(
        "id", "modified_datetime", *TIME_COLUMNS
    ).dropDuplicates(["id", "modified_datetime"])
    return versions.select(
        "id",
        parse_utc(F.col("modified_datetime")).alias("modified_datetime"),
        *[parse_utc(F.col(c)).alias(c) for c in TIME_COLUMNS if c != "created_date"],
        parse_utc(F.col("created_date")).alias("created_date"),
    )
