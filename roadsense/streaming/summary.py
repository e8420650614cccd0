"""The dashboard's header row, kept current from what each batch changes.

A batch adds what its current incidents contribute and takes back what the versions they
replace did. Both are stored as signed counts of values: one table of tallies, small
whatever the number of incidents, and one of exact durations. Sums over all batches
give every value of the header row: a corridor counts while its sum is positive, and the
median lies in the range of durations where the running tally passes the middle, so
only the durations of that range are read. Sums do not depend on the order of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadsense.operators.analytics import SUMMARY_COLUMNS
from roadsense.operators.labels import valid_durations
from roadsense.streaming.incident_table import incident_file_stream, merge_batch, start_batches, version_changes

# Ranges of durations for each doubling; they cover all durations with a few thousand.
RANGES_PER_DOUBLING = 64


def duration_range(duration: Column) -> Column:
    return F.floor(F.log2(duration) * RANGES_PER_DOUBLING)


def _contributions(changes: DataFrame) -> DataFrame:
    values = {
        "range": duration_range(F.col("duration_mins")).cast("string"),
        "closure": F.coalesce(F.col("requires_road_closure"), F.lit(False)).cast("string"),
    } | {c: F.col(c) for c in ("corridor", "zone", "priority", "event_type")}
    return valid_durations(changes).select(
        "n",
        "duration_mins",
        duration_range(F.col("duration_mins")).alias("range"),
        F.create_map(*(x for name, value in values.items() for x in (F.lit(name), value))).alias("values"),
    )


def store_changes(changes: DataFrame, folder: str, key: str) -> None:
    """Write one batch's signed counts below ``folder``; the same key is replaced."""
    changes = _contributions(changes).cache()
    tallies = changes.select("n", F.explode("values").alias("measure", "value")).groupBy("measure", "value")
    durations = changes.groupBy("range", "duration_mins").agg(F.sum("n").alias("n")).where("n != 0")
    tallies.agg(F.sum("n").alias("n")).where("n != 0").write.mode("overwrite").parquet(f"{folder}/tallies/batch={key}")
    durations.sortWithinPartitions("range").write.mode("overwrite").parquet(f"{folder}/durations/batch={key}")
    changes.unpersist()


def summary_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The header row that follows from all changes stored below ``folder``."""
    tallies = spark.read.schema("measure string, value string, n long").parquet(f"{folder}/tallies")
    tallies = tallies.groupBy("measure", "value").agg(F.sum("n").alias("n")).where("n > 0")

    def count(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    totals = tallies.agg(
        count("measure = 'range'").alias("total_events"),
        count("measure = 'priority' and value = 'High'").alias("high_priority"),
        count("measure = 'closure' and value = 'true'").alias("road_closures"),
        count("measure = 'event_type' and value = 'planned'").alias("planned"),
        F.count_if(F.expr("measure = 'corridor' and value is not null")).alias("corridors"),
        F.count_if(F.expr("measure = 'zone' and value is not null")).alias("zones"),
    )
    # The middle one or two incidents, counted from 1, and how many lie in lower ranges.
    every = Window.partitionBy("measure")
    up_to = F.sum("n").over(every.orderBy("range"))
    ranges = tallies.where("measure = 'range'").select("measure", F.col("value").cast("long").alias("range"), "n")
    ranges = ranges.select("range", "n", (up_to - F.col("n")).alias("before"), F.sum("n").over(every).alias("all"))
    middle = F.explode(F.array(F.expr("(`all` + 1) div 2"), F.expr("`all` div 2 + 1")))
    ranges = ranges.select("range", "n", "before", middle.alias("place")).where("before < place and place <= before + n")
    wanted = [r.asDict() for r in ranges.select("range", (F.col("place") - F.col("before")).alias("place")).collect()]

    durations = spark.read.schema("range long, duration_mins double, n long").parquet(f"{folder}/durations")
    durations = durations.where(F.col("range").isin([w["range"] for w in wanted]))
    durations = durations.groupBy("range", "duration_mins").agg(F.sum("n").alias("n")).where("n > 0")
    end = F.sum("n").over(Window.partitionBy("range").orderBy("duration_mins"))
    placed = durations.select("range", "duration_mins", (end - F.col("n")).alias("from"), end.alias("to"))
    found = [
        F.max(F.when((F.col("range") == w["range"]) & (F.col("from") < w["place"]) & (F.col("to") >= w["place"]), F.col("duration_mins")))
        for w in wanted
    ]
    median = placed.agg((F.round((found[0] + found[1]) / 2, 1) if found else F.lit(None).cast("double")).alias("median_duration"))
    return totals.crossJoin(F.broadcast(median)).select(
        "total_events", "high_priority", "road_closures", "planned", "median_duration", "corridors", "zones"
    )


def apply_batch(batch: DataFrame, table_path: str, folder: str, key: str) -> None:
    """Merge raw export rows into the table and bring the header row below ``folder`` up to date."""
    spark = batch.sparkSession
    merge_batch(batch, table_path, key)
    store_changes(version_changes(spark, table_path, key, SUMMARY_COLUMNS), folder, key)
    summary_from_changes(spark, folder).write.mode("overwrite").parquet(f"{folder}/summary")


def start_incremental_summary(
    spark: SparkSession, source_dir: str, table_path: str, folder: str, checkpoint: str
) -> StreamingQuery:
    """Merge new export files and keep ``{folder}/summary`` current; resumes from ``checkpoint``."""
    stream = incident_file_stream(spark, source_dir)
    return start_batches(stream, lambda batch, key: apply_batch(batch, table_path, folder, key), checkpoint)
