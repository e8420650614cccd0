"""The cleaned incident table kept current from batches or a file stream.

Each applied batch is cleaned, reduced to its latest version per id and
written to its own folder ``batch=<key>`` under the table path, replacing that
folder if the batch is applied again. Readers see one row per id: the version
with the greatest ``modified_datetime`` across all folders, so a stored row is
only ever replaced by a strictly newer version, re-applying a batch changes
nothing, and batch order does not matter. Reading costs one scan and one
shuffle by id over all folders; where a table format with MERGE is available,
the same batches can be merged in place instead.

The stream jobs use ``foreachBatch``; the stream's id and the micro-batch's number make
the folder key. A micro-batch replayed after a failure rewrites the same folder, which
gives exactly-once effect on top of the checkpointed file source, and a stream with
a new checkpoint adds to the table instead of replacing what others wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from roadsense.operators import analytics, labels
from roadsense.operators.cleaning import CLEANED_COLUMNS, clean, latest_versions
from roadsense.session import path_exists
from roadsense.sources.incidents import INCIDENT_SCHEMA, conform


def clean_batch(raw: DataFrame) -> DataFrame:
    """Latest version per id within the batch, cleaned."""
    return clean(latest_versions(conform(raw))).select(*CLEANED_COLUMNS)


def cleaned_schema(spark: SparkSession) -> StructType:
    """Columns and types of the cleaned table."""
    return clean_batch(spark.createDataFrame([], INCIDENT_SCHEMA)).schema


def merge_batch(raw: DataFrame, table_path: str, batch_key: str) -> None:
    """Merge a batch of raw export rows into the table at ``table_path``."""
    clean_batch(raw).write.mode("overwrite").parquet(f"{table_path}/batch={batch_key}")


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per id: the newest stored version."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], cleaned_schema(spark))
    stored = spark.read.parquet(table_path).drop("batch")
    return latest_versions(stored).select(*CLEANED_COLUMNS)


def incident_file_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Raw export rows from Parquet files arriving in ``source_dir``."""
    return (
        spark.readStream.schema(INCIDENT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str) -> StreamingQuery:
    """Call ``handler(rows, key)`` for all new files, with a key that no other micro-batch of any stream has."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        metadata = batch.sparkSession.read.text(f"{checkpoint}/metadata")
        stream_id = metadata.select(F.get_json_object("value", "$.id")).first()[0]
        handler(batch, f"{stream_id}-{batch_id:012d}")

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str) -> StreamingQuery:
    """Merge every new export file into the cleaned table; resumes from ``checkpoint``."""

    def handle(batch: DataFrame, key: str) -> None:
        merge_batch(batch, table_path, key)

    return start_batches(incident_file_stream(spark, source_dir), handle, checkpoint)


def start_summary(
    spark: SparkSession, source_dir: str, table_path: str, summary_path: str, checkpoint: str
) -> StreamingQuery:
    """Merge new files, then refresh the dashboard header row at ``summary_path``."""

    def handle(batch: DataFrame, key: str) -> None:
        merge_batch(batch, table_path, key)
        lab = labels.valid_durations(read_current(batch.sparkSession, table_path)).select(*analytics.SUMMARY_COLUMNS).persist()
        analytics.dashboard_summary(lab).write.mode("overwrite").parquet(summary_path)
        lab.unpersist()

    return start_batches(incident_file_stream(spark, source_dir), handle, checkpoint)


def version_changes(spark: SparkSession, table_path: str, key: str, columns: list[str]) -> DataFrame:
    """``(n, *columns)``: a stored batch's rows that become current (n is 1) and those that they replace (-1).

    A new version counts only when it is strictly newer than all of its id in other batches.
    The batch itself is never among the versions it replaces, so a replayed batch gives the
    same rows. Only the named columns of the table are read, once. Both joins meet on the
    shuffle by id that finding the latest version needs anyway; broadcast rows would pass
    through the driver again with every batch.
    """
    schema = StructType([*cleaned_schema(spark), StructField("batch", StringType())])
    needed = ["id", "modified_datetime", *columns]
    stored = spark.read.schema(schema).parquet(table_path).select(*needed, "batch")
    new = stored.where(F.col("batch") == key).drop("batch")
    others = stored.where(F.col("batch") != key).drop("batch")
    old = latest_versions(others.join(new.select("id").hint("merge"), "id", "left_semi"))
    row = F.struct("modified_datetime", *columns)
    pairs = new.select("id", row.alias("new")).join(old.select("id", row.alias("old")).hint("merge"), "id", "left")
    pairs = pairs.where("old is null or new.modified_datetime > old.modified_datetime")
    signed = F.array(*(F.struct(F.lit(n).alias("n"), F.col(name).alias("row")) for n, name in ((1, "new"), (-1, "old"))))
    return pairs.select(F.explode(signed).alias("_s")).where("_s.row is not null").select("_s.n", *(f"_s.row.{c}" for c in columns))


def corridor_deltas(spark: SparkSession, table_path: str, key: str, thresholds: labels.Thresholds) -> DataFrame:
    """Per-corridor changes in (incidents, High incidents) caused by one stored batch."""
    changes = version_changes(spark, table_path, key, ["corridor", "duration_mins", "requires_road_closure"])
    lab = labels.label(labels.valid_durations(changes), thresholds)
    high = (F.col("target") == 2).cast("int") * F.col("n")
    return lab.groupBy("corridor").agg(F.sum("n").alias("n"), F.sum(high).alias("high"))


def corridor_high_rate_from_deltas(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Current High share per corridor: the sum of all stored deltas."""
    totals = spark.read.parquet(deltas_path).groupBy("corridor").agg(F.sum("n").alias("n"), F.sum("high").alias("high"))
    return (
        totals.where(F.col("n") > 0)
        .select("corridor", (F.col("high") / F.col("n")).alias("high_rate"))
        .orderBy(F.desc("high_rate"), F.asc("corridor"))
    )


def start_corridor_high_rate(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    result_path: str,
    checkpoint: str,
    thresholds: labels.Thresholds,
) -> StreamingQuery:
    """Merge new files and keep each corridor's share of High congestion current.

    Each micro-batch writes its count deltas to ``{result_path}/deltas``; the
    share is read with ``corridor_high_rate_from_deltas``. Work per batch grows
    with the batch, not with the table, apart from one scan of a few columns.
    """

    def handle(batch: DataFrame, key: str) -> None:
        merge_batch(batch, table_path, key)
        deltas = corridor_deltas(batch.sparkSession, table_path, key, thresholds)
        deltas.write.mode("overwrite").parquet(f"{result_path}/deltas/batch={key}")

    return start_batches(incident_file_stream(spark, source_dir), handle, checkpoint)
