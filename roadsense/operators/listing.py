"""Incident listing: filtered, id-ordered pages for a table of list queries.

A list query names up to six equality filters, a page and a page size. Queries
sharing the same filters share one "filter set". Incidents are matched to the
sets with one equi-join per combination of filters in use (never a join on an
``OR`` condition), then numbered by id within each set with the distributed
``row_index``; a query's page becomes the positions it covers, and an
equi-join on (set, position) fetches exactly the ids on that page. Only these ids
are then looked up for the other columns, so numbering moves ids alone. Incidents
have one row for each id. No step
holds a whole set in one task, even the unfiltered set of all incidents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.operators.ranking import row_index
from roadsense.session import broadcast_if_small

FILTER_COLUMNS = ["event_type", "event_cause", "priority", "zone", "corridor", "status"]
LISTING_COLUMNS = ["id", "event_cause", "priority", "status", "corridor", "zone", "start_datetime", "duration_mins"]
DEFAULT_PAGE = 1
DEFAULT_LIMIT = 20


def _set_key(mask: F.Column, values: list[F.Column]) -> F.Column:
    """Key of a filter set: the filter mask plus the JSON of the filter values."""
    struct = F.struct(*[v.alias(c) for v, c in zip(values, FILTER_COLUMNS)])
    return F.concat(mask.cast("string"), F.lit(":"), F.to_json(struct))


def normalise_queries(requests: DataFrame) -> DataFrame:
    """Apply defaults, drop empty filters and derive the filter-set key and mask."""
    page = F.coalesce(F.col("page"), F.lit(DEFAULT_PAGE)).cast("long")
    lim = F.coalesce(F.col("limit"), F.lit(DEFAULT_LIMIT)).cast("long")
    filters = {f"f_{c}": F.when(F.col(c) != "", F.col(c)) for c in FILTER_COLUMNS}
    q = requests.select("query_id", page.alias("page"), lim.alias("lim"), *[v.alias(k) for k, v in filters.items()])
    mask = reduce(
        lambda a, b: a + b,
        [F.when(F.col(f"f_{c}").isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(FILTER_COLUMNS)],
    )
    q = q.withColumn("mask", mask)
    return q.withColumns(
        {
            "valid": (F.col("page") >= 1) & (F.col("lim") >= 1),
            "set_key": _set_key(F.col("mask"), [F.col(f"f_{c}") for c in FILTER_COLUMNS]),
        }
    )


def set_members(incidents: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows ``(set_key, *LISTING_COLUMNS)``: each incident of each filter set in use.

    Every incident emits one key per filter combination in use (the set of
    combinations is at most 64), and one equi-join against the filter sets
    keeps the keys some query asked for.
    """
    sets = queries.where("valid").select("set_key", "mask").distinct().cache()
    masks = sorted(r["mask"] for r in sets.select("mask").distinct().collect())
    keys = [
        _set_key(
            F.lit(m),
            [F.col(c) if m & (1 << i) else F.lit(None).cast("string") for i, c in enumerate(FILTER_COLUMNS)],
        )
        for m in masks
    ]
    inc = incidents.select(*LISTING_COLUMNS, *[c for c in FILTER_COLUMNS if c not in LISTING_COLUMNS])
    if not keys:
        return inc.select(F.lit(None).cast("string").alias("set_key"), *LISTING_COLUMNS).where(F.lit(False))
    exploded = inc.select(F.explode(F.array(*keys)).alias("set_key"), *LISTING_COLUMNS)
    return exploded.join(broadcast_if_small(sets.select("set_key")), "set_key")


def incident_totals(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Per query: valid flag, matching incident count and page count."""
    q = normalise_queries(requests)
    members = set_members(incidents, q)
    totals = members.groupBy("set_key").agg(F.count(F.lit(1)).alias("n"))
    out = q.join(totals, "set_key", "left")
    total = F.when(F.col("valid"), F.coalesce(F.col("n"), F.lit(0)))
    return out.select(
        "query_id",
        "valid",
        total.alias("total"),
        F.when(F.col("valid"), F.ceil(total / F.col("lim")).cast("long")).alias("pages"),
    )


def list_incidents(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Per query, one row per position on its page, with the incident listed there."""
    q = normalise_queries(requests).where("valid")
    members = set_members(incidents, q).select("set_key", "id")
    ranked = row_index(members, ["set_key"], ["id"], out="idx")
    totals = ranked.groupBy("set_key").agg(F.count(F.lit(1)).alias("n"))
    start = (F.col("page") - 1) * F.col("lim")
    end = F.least(F.col("page") * F.col("lim"), F.col("n"))
    wanted = q.join(totals, "set_key").select(
        "query_id",
        "set_key",
        start.alias("start"),
        F.explode(F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array().cast("array<long>"))).alias("idx"),
    )
    page = wanted.join(ranked, ["set_key", "idx"])
    return page.join(incidents.select(*LISTING_COLUMNS), "id").select(
        "query_id",
        (F.col("idx") - F.col("start") + 1).cast("int").alias("position"),
        *LISTING_COLUMNS,
    )


def dimension_values(incidents: DataFrame) -> DataFrame:
    """Sorted distinct non-null corridors, zones, causes and corporations."""
    dims = ["corridor", "zone", "event_cause", "gba_identifier"]
    long = incidents.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims])).alias("kv")
    ).select("kv.*").where(F.col("value").isNotNull()).distinct()
    ranked = row_index(long, ["dimension"], ["value"], out="idx")
    return ranked.select("dimension", "value", (F.col("idx") + 1).cast("int").alias("position"))
