"""Listing records as JSON text with explicit nulls and text timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys of a listing record, in output order.
RECORD_KEYS = [
    "id", "event_type", "event_cause", "priority", "status", "requires_road_closure",
    "corridor", "zone", "police_station", "latitude", "longitude", "start_datetime",
    "end_datetime", "duration_mins", "gba_identifier",
]


def timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00`` for a UTC ``timestamp_ntz``."""
    text = ts.cast("string")  # date_format would go through the session's time zone
    fraction = F.substring(text, 21, 6)
    return F.concat(
        F.substring(text, 1, 19),
        F.when(fraction != "", F.concat(F.lit("."), F.rpad(fraction, 6, "0"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def listing_records(cleaned: DataFrame) -> DataFrame:
    """``(id, record)`` where record is the listing JSON object of the incident."""
    fields = []
    for k in RECORD_KEYS:
        c = F.col(k)
        if k in ("start_datetime", "end_datetime"):
            c = timestamp_text(c)
        elif k in ("latitude", "longitude", "duration_mins"):
            c = F.nanvl(c, F.lit(None).cast("double"))
        fields.append(c.alias(k))
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return cleaned.select("id", record.alias("record"))


def write_listing_json(cleaned: DataFrame, folder: str) -> None:
    """Write one JSON object per line, one line per incident."""
    listing_records(cleaned).select(F.col("record").alias("value")).write.mode("overwrite").text(folder)
