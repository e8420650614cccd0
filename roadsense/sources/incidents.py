"""Incident export tables: declared schema, Parquet and CSV readers.

Exports arrive as Parquet or as header CSV. Both go through ``conform``, which
fails before any job starts when a required column is missing, adds typed nulls
for optional columns and casts every named column to its declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, B, D, I = T.StringType(), T.BooleanType(), T.DoubleType(), T.IntegerType()

# Columns of a raw incident export row, in export order, with their types.
INCIDENT_FIELDS = [
    ("id", S),
    ("event_type", S),
    ("event_cause", S),
    ("priority", S),
    ("status", S),
    ("requires_road_closure", B),
    ("corridor", S),
    ("zone", S),
    ("junction", S),
    ("police_station", S),
    ("gba_identifier", S),
    ("veh_type", S),
    ("veh_no", S),
    ("cargo_material", S),
    ("kgid", S),
    ("assigned_to_police_id", S),
    ("citizen_accident_id", S),
    ("latitude", D),
    ("longitude", D),
    ("endlatitude", D),
    ("endlongitude", D),
    ("end_address", S),
    ("description", S),
    ("authenticated", S),
    ("client_id", I),
    ("start_datetime", S),
    ("end_datetime", S),
    ("closed_datetime", S),
    ("resolved_datetime", S),
    ("created_date", S),
    ("modified_datetime", S),
]

INCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INCIDENT_FIELDS])

# Columns that may be absent from an export; they become typed nulls.
OPTIONAL_COLUMNS = frozenset(
    {"end_datetime", "end_address", "endlongitude", "endlatitude", "created_date"}
)

# Text tokens a CSV export uses for a missing value.
CSV_NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan")


class MissingColumnError(ValueError):
    """Raised when an export lacks a column the cleaning steps need."""


def conform(df: DataFrame) -> DataFrame:
    """Return ``df`` with exactly the declared incident columns and types.

    Raises ``MissingColumnError`` when a required column is absent. Optional
    columns that are absent become typed nulls. Casts use ``try_cast`` so that
    a stray value becomes null instead of failing the job.
    """
    present = set(df.columns)
    missing = [n for n, _ in INCIDENT_FIELDS if n not in present and n not in OPTIONAL_COLUMNS]
    if missing:
        raise MissingColumnError(f"incident export lacks required columns: {missing}")
    cols = []
    for name, dtype in INCIDENT_FIELDS:
        if name in present:
            c = F.col(name)
            if df.schema[name].dataType != dtype:
                c = c.try_cast(dtype)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet incident exports from ``path`` and conform them."""
    return conform(spark.read.parquet(path))


def read_incident_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read header CSV incident exports from ``folder`` into typed rows.

    Text values are double-quoted with inner quotes doubled and may span lines.
    Every field is read as text under the declared column names, then the
    empty field and each null token become null, and the values are cast.
    """
    text_schema = T.StructType([T.StructField(n, S, True) for n, _ in INCIDENT_FIELDS])
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .schema(text_schema)
        .csv(folder)
    )
    tokens = F.array(*[F.lit(t) for t in CSV_NULL_TOKENS])
    cleaned = [
        F.when(
            (F.col(n) == "") | F.array_contains(tokens, F.col(n)), F.lit(None)
        ).otherwise(F.col(n)).alias(n)
        for n, _ in INCIDENT_FIELDS
    ]
    return conform(raw.select(*cleaned))
