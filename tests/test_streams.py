import os
import tempfile

from pyspark.sql import functions as F

from roadsense.operators import analytics, labels
from roadsense.operators.cleaning import clean_latest
from roadsense.sources.incidents import INCIDENT_SCHEMA
from roadsense.streaming import incident_table, summary


def test_merges_ignore_order_repeats_and_older_versions(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/incidents.parquet")
    month = F.substring("modified_datetime", 1, 7)
    months = sorted(r[0] for r in raw.select(month.alias("m")).distinct().collect())
    table = os.path.join(tempfile.mkdtemp(prefix="roadsense-test-table-"), "t")
    for m in reversed(months):
        incident_table.merge_batch(raw.where(month == m), table, m)
    incident_table.merge_batch(raw.where(month == months[0]), table, months[0])
    merged = incident_table.read_current(spark, table)
    direct = clean_latest(raw)
    cols = ["id", "modified_datetime", "duration_mins", "event_cause", "status"]
    assert merged.count() == direct.count()
    assert merged.select(*cols).exceptAll(direct.select(*cols)).count() == 0


def test_summary_from_changes_equals_the_whole_after_every_batch(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/incidents.parquet").cache()
    month = F.substring("modified_datetime", 1, 7)
    months = sorted(r[0] for r in raw.select(month.alias("m")).distinct().collect())
    received = None
    for key in [*months[::-9], months[-1]]:  # newest first, and one of them twice
        batch = raw.where(month == key)
        summary.apply_batch(batch, f"{tmp_path}/table", f"{tmp_path}/changes", key)
        received = batch if received is None else received.union(batch)
        whole = analytics.dashboard_summary(labels.valid_durations(clean_latest(received))).first().asDict()
        found = spark.read.parquet(f"{tmp_path}/changes/summary").first().asDict()
        assert abs((found.pop("median_duration") or 0) - (whole.pop("median_duration") or 0)) < 0.11
        assert found == whole


def test_a_new_stream_keeps_what_another_one_stored(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/incidents.parquet")
    first = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    for name, rows in (("a", raw.where(first)), ("b", raw.where(~first))):
        rows.write.parquet(f"{tmp_path}/{name}")
        incident_table.start_ingest(spark, f"{tmp_path}/{name}", f"{tmp_path}/table", f"{tmp_path}/{name}-checkpoint").awaitTermination()
    assert incident_table.read_current(spark, f"{tmp_path}/table").count() == raw.select("id").distinct().count()


def _versions(spark, *rows):
    """Made-up export rows ``(id, corridor, minutes to clear, day of the save)``."""
    fields = [f.name for f in INCIDENT_SCHEMA]
    known = [
        {"id": i, "corridor": c, "start_datetime": "2025-01-01 00:00:00", "closed_datetime": f"2025-01-01 00:{m:02d}:00",
         "modified_datetime": f"2025-02-{day:02d} 00:00:00"}
        for i, c, m, day in rows
    ]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in known], INCIDENT_SCHEMA)


def test_changes_of_a_batch_read_few_columns_and_send_no_ids_to_all_tasks(spark, tmp_path):
    table = f"{tmp_path}/table"
    incident_table.merge_batch(_versions(spark, ("a", "x", 10, 5), ("b", "x", 20, 5)), table, "first")
    incident_table.merge_batch(_versions(spark, ("a", "y", 30, 6), ("b", "y", 40, 4), ("c", "y", 50, 1)), table, "second")
    changes = incident_table.version_changes(spark, table, "second", ["corridor", "duration_mins"])
    assert sorted(map(tuple, changes.collect())) == [(-1, "x", 10.0), (1, "y", 30.0), (1, "y", 50.0)]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in plan
    scans = [x for x in changes._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in x]
    assert scans and not any("description" in x for x in scans)


def test_no_incident_ids_pass_through_the_driver_to_find_changes(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/incidents.parquet")
    for key in ("a", "b"):
        incident_table.merge_batch(raw, f"{tmp_path}/table", key)
    changes = incident_table.version_changes(spark, f"{tmp_path}/table", "b", ["corridor"])
    assert changes.count() == 0  # the same versions again
    assert "Broadcast" not in changes._jdf.queryExecution().executedPlan().toString()
