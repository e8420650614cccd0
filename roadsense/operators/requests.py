"""Scoring requests: validation and parsing of JSON bodies into incident rows.

Bodies are parsed once into a VARIANT with ``try_parse_json``. The variant's
type tells a JSON object from an array, scalar or broken text, and tells an
absent key (SQL null) from a key whose value is JSON null. Each field is read
only when its JSON type matches the declared column type; a value of another
type becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsense.functions.rules import REQUEST_DEFAULTS
from roadsense.functions.timeparse import written_local_time
from roadsense.operators.cleaning import clean
from roadsense.sources.incidents import INCIDENT_FIELDS

REQUIRED_KEYS = ("event_cause", "start_datetime")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def body_variant(body: Column) -> Column:
    """The body as a variant; null unless the whole text is one JSON value.

    The parser stops after the first value, so the text is also read as the first of
    two array elements: anything behind the value changes their number.
    """
    whole = F.json_array_length(F.concat(F.lit("["), body, F.lit(",1]"))) == 2
    return F.when(whole, F.try_parse_json(body))


def json_field(v: Column, key: str) -> Column:
    """The value under ``key`` as a variant; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def typed_field(v: Column, key: str, dtype: T.DataType) -> Column:
    """The value under ``key`` when its JSON type fits ``dtype``, else null."""
    sub = json_field(v, key)
    kind = F.schema_of_variant(sub)
    path = f"$.{key}"
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.try_variant_get(v, path, "string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, path, dtype.simpleString()))
    if isinstance(dtype, T.DoubleType):
        return F.when(kind.rlike(_NUMBER_PATTERN), F.try_variant_get(v, path, "double"))
    raise TypeError(f"unsupported field type {dtype}")


def rejection_reason(body: Column) -> Column:
    """``no_body``, ``malformed``, ``missing_fields`` or null for an accepted body."""
    v = body_variant(body)
    kind = F.schema_of_variant(v)
    missing = F.lit(False)
    for k in REQUIRED_KEYS:
        missing = missing | json_field(v, k).isNull()
    return (
        F.when(body.isNull(), F.lit("no_body"))
        .when(v.isNull() | ~kind.startswith("OBJECT<"), F.lit("malformed"))
        .when(kind == "OBJECT<>", F.lit("no_body"))
        .when(missing, F.lit("missing_fields"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request: ``request_id``, ``accepted``, ``reason``."""
    distinct = requests.dropDuplicates(["request_id"])
    reason = rejection_reason(F.col("body"))
    return distinct.select(
        "request_id", "received_at", "body", reason.alias("reason")
    ).withColumn("accepted", F.col("reason").isNull())


def parse_requests(validated: DataFrame) -> DataFrame:
    """Cleaned incident-like rows for accepted requests, plus the written hour and weekday.

    Absent keys take the fixed request defaults; null values stay null and then
    get the same fills and cause normalisation as incident exports.
    """
    accepted = validated.where("accepted")
    v = body_variant(F.col("body"))
    fields = {}
    for name, dtype in INCIDENT_FIELDS:
        if name == "id":
            continue
        c = typed_field(v, name, dtype)
        if name in REQUEST_DEFAULTS:
            c = F.when(json_field(v, name).isNull(), F.lit(REQUEST_DEFAULTS[name]).cast(dtype)).otherwise(c)
        fields[name] = c.alias(name)
    raw = accepted.select(
        "request_id",
        "received_at",
        F.col("request_id").cast("string").alias("id"),
        *fields.values(),
    )
    written = written_local_time(F.col("start_datetime"))
    with_written = raw.withColumns({"written_hour": F.hour(written), "written_dow": F.weekday(written)})
    return clean(with_written)
