"""Results for planning and data upkeep: staffing peaks, map hotspots, drift, repairs, reported state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadsense.functions.timeparse import parse_utc
from roadsense.operators.cleaning import clean, latest_versions
from roadsense.operators.encoders import CODED_COLUMNS, NULL_TOKEN, unpivot

# What a row of the as-reported training set takes from an incident's first version.
REPORTED_COLUMNS = [
    "event_type", "event_cause", "priority", "requires_road_closure", "corridor", "zone", "junction",
    "police_station", "gba_identifier", "veh_type", "veh_no", "cargo_material", "kgid", "assigned_to_police_id",
    "citizen_accident_id", "latitude", "longitude", "endlatitude", "end_address", "description", "authenticated",
    "client_id", "start_datetime", "end_datetime",
]
# Side of a map cell in degrees is one over this.
CELLS_PER_DEGREE = 100


def unlabelled_reasons(raw: DataFrame) -> DataFrame:
    """Why the latest version of an incident has no usable clearing time, with its raw time text."""
    start, closed, resolved = (parse_utc(F.col(c)) for c in ("start_datetime", "closed_datetime", "resolved_datetime"))
    end = F.coalesce(closed, resolved)
    reason = (
        F.when(start.isNull(), "no_start")
        .when(F.col("closed_datetime").isNull() & F.col("resolved_datetime").isNull(), "not_ended")
        .when(end.isNull(), "unreadable_end")
        .when(end <= start, "not_positive")
    )
    found = latest_versions(raw).select("id", reason.alias("reason"), "start_datetime", "closed_datetime", "resolved_datetime")
    return found.where(F.col("reason").isNotNull())


def as_reported(raw: DataFrame, labelled: DataFrame) -> DataFrame:
    """Labelled incidents with the values of their first version, where it was saved before the end.

    Later versions know how an incident went on. Features taken from them would tell a
    model things that nobody knows when it has to predict.
    """
    oldest_first = Window.partitionBy("id").orderBy("modified_datetime")
    first = clean(raw.withColumn("_nth", F.row_number().over(oldest_first)).where("_nth = 1"))
    first = first.select("id", parse_utc(F.col("modified_datetime")).alias("reported_at"), *REPORTED_COLUMNS)
    outcome = labelled.select("id", "actual_end", "duration_mins", "target")
    return first.join(outcome, "id").where("reported_at < actual_end").drop("actual_end")


def peak_demand(demand: DataFrame) -> DataFrame:
    """When each police station needed most officers at once.

    ``demand`` has ``(police_station, officers, start_datetime, actual_end)``. Starts add
    and ends subtract officers. The running total is taken day by day from each day's
    opening total, so that a busy station is spread over many groups.
    """
    def change(time: str, sign: int):
        return F.struct(F.col(time).alias("time"), (F.col("officers") * sign).alias("officers"), F.lit(sign).alias("incidents"))

    changes = demand.select("police_station", F.explode(F.array(change("start_datetime", 1), change("actual_end", -1))).alias("c"))
    moments = changes.groupBy("police_station", "c.time").agg(
        F.sum("c.officers").alias("officers"), F.sum("c.incidents").alias("incidents")
    ).withColumn("day", F.to_date("time"))
    earlier = Window.partitionBy("police_station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = moments.groupBy("police_station", "day").agg(F.sum("officers").alias("officers"), F.sum("incidents").alias("incidents"))
    opening = opening.select(
        "police_station", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"opening_{c}") for c in ("officers", "incidents"))
    )
    so_far = Window.partitionBy("police_station", "day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    totals = moments.withColumns({c: F.sum(c).over(so_far) for c in ("officers", "incidents")}).join(opening, ["police_station", "day"])
    level = F.struct(
        (-F.col("officers") - F.col("opening_officers")).alias("fewer"),
        "time",
        (F.col("incidents") + F.col("opening_incidents")).alias("incidents"),
    )
    return totals.groupBy("police_station").agg(F.min(level).alias("peak")).select(
        "police_station",
        (-F.col("peak.fewer")).alias("peak_officers"),
        F.col("peak.time").alias("peak_start"),
        F.col("peak.incidents").alias("open_incidents"),
    )


def category_drift(requests: DataFrame, labelled: DataFrame) -> DataFrame:
    """How far each month's requests differ from the labelled incidents, per category column.

    ``drift`` is the total variation distance of the two distributions. It equals the sum
    of what the requests' shares exceed the incidents' shares by, so values that only
    incidents have need not be joined.
    """
    known = unpivot(labelled, CODED_COLUMNS, [], NULL_TOKEN).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    known = known.select(
        "column_name", "value", (F.col("n") / F.sum("n").over(Window.partitionBy("column_name"))).alias("known_share")
    )
    asked = requests.withColumn("month", F.date_format("received_at", "yyyy-MM"))
    asked = unpivot(asked, CODED_COLUMNS, ["month"], NULL_TOKEN).groupBy("month", "column_name", "value").agg(F.count("*").alias("n"))
    asked = asked.withColumn("requests", F.sum("n").over(Window.partitionBy("month", "column_name")))
    excess = F.greatest(F.col("n") / F.col("requests") - F.coalesce("known_share", F.lit(0.0)), F.lit(0.0))
    return asked.join(known, ["column_name", "value"], "left").groupBy("month", "column_name", "requests").agg(
        (F.sum(F.when(F.col("known_share").isNull(), F.col("n")).otherwise(0)) / F.col("requests")).alias("unseen_share"),
        F.sum(excess).alias("excess"),
    ).select("month", "column_name", "requests", "unseen_share", F.greatest("excess", "unseen_share").alias("drift"))


def hotspot_cells(incidents: DataFrame) -> DataFrame:
    """Incidents for each map cell with its Getis-Ord Gi* score over the occupied cells.

    Every cell sends its count to itself and its eight neighbours, so one grouping gives
    each cell its neighbourhood.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    on_map = (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))
    cells = incidents.where(on_map).groupBy(
        F.floor(lat * CELLS_PER_DEGREE).cast("int").alias("lat_cell"), F.floor(lon * CELLS_PER_DEGREE).cast("int").alias("lon_cell")
    ).agg(F.count("*").alias("incidents"))
    steps = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    sent = cells.select("*", F.explode(steps).alias("to"))
    around = sent.groupBy(
        (F.col("lat_cell") + F.col("to.i")).alias("lat_cell"), (F.col("lon_cell") + F.col("to.j")).alias("lon_cell")
    ).agg(
        F.max(F.when((F.col("to.i") == 0) & (F.col("to.j") == 0), F.col("incidents"))).alias("incidents"),
        F.count("*").alias("k"),
        F.sum("incidents").alias("t"),
    ).where(F.col("incidents").isNotNull())
    whole = cells.agg(F.count("*").alias("n"), F.avg("incidents").alias("m"), F.stddev_pop("incidents").alias("s"))
    spread = F.col("s") * F.sqrt(F.try_divide(F.col("n") * F.col("k") - F.col("k") * F.col("k"), F.col("n") - 1))
    score = F.try_divide(F.col("t") - F.col("k") * F.col("m"), spread)
    return around.crossJoin(F.broadcast(whole)).select("lat_cell", "lon_cell", "incidents", score.alias("z_score"))
