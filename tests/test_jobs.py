import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadsense.functions.timeparse import parse_utc
from roadsense.operators import feedback, requests
from roadsense.operators.export import timestamp_text
from roadsense.plans import incident_jobs, model_jobs, serving_jobs


def test_corridor_job_reads_only_its_columns(spark, small_dir):
    plan = incident_jobs.congestion_by_corridor(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    read = set(re.findall(r"(\w+)#", " ".join(re.findall(r"FileScan parquet \[([^\]]*)", plan))))
    assert "corridor" in read and not read & {"description", "event_type", "status", "zone", "kgid"}
    assert "InMemoryTableScan" not in plan


def test_new_exports_show_in_the_same_session(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/incidents.parquet")
    ids = [r.id for r in raw.select("id").distinct().orderBy("id").limit(20).collect()]
    path = f"{tmp_path}/incidents.parquet"
    raw.where(F.col("id").isin(ids[:10])).write.parquet(path)
    model = model_jobs.default_model_dir(spark, str(tmp_path))
    assert incident_jobs.cleaned_incidents(spark, str(tmp_path)).count() == 10
    assert model_jobs.default_model_dir(spark, str(tmp_path)) == model
    raw.where(F.col("id").isin(ids[10:])).write.mode("append").parquet(path)
    assert incident_jobs.cleaned_incidents(spark, str(tmp_path)).count() == 20
    assert model_jobs.default_model_dir(spark, str(tmp_path)) != model


@pytest.mark.parametrize("text", ["2024-03-15 19:00:00\n", "2024-03-15 19:00:00Z\n"])
def test_time_text_with_a_line_end_is_invalid(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_utc(F.col("t"))).first()[0] is None


def test_exported_times_do_not_follow_the_session_zone(spark):
    times = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 30, 0, 500_000), None]  # skipped in New York
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz").select(timestamp_text(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["2024-03-10 02:30:00+00:00", "2024-03-10 02:30:00.500000+00:00", None]


def test_bodies_must_be_one_json_object(spark):
    full = '{"event_cause":"x","start_datetime":"y"}'
    bodies = {  # made-up bodies
        full: None, f" {full} ": None, f"{full} junk": "malformed", "{}{}": "malformed", "{},{}": "malformed",
        full + "]}": "malformed", "{}": "no_body", "[1]": "malformed", "": "malformed", None: "no_body", '{"a":1}': "missing_fields",
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.reason for r in rows.select("body", requests.rejection_reason(F.col("body")).alias("reason")).collect()}
    assert got == bodies


def test_rejected_requests_are_written_with_their_reason(spark, small_dir, tmp_path):
    found = serving_jobs.validate_requests(spark, small_dir, str(tmp_path / "rejected"))
    side = spark.read.parquet(str(tmp_path / "rejected"))
    assert {(r.request_id, r.reason) for r in side.collect()} == {
        (r.request_id, r.reason) for r in found.where("not accepted").collect()
    }


def test_a_batch_that_is_tried_again_is_quarantined_once(spark, tmp_path):
    posts = spark.createDataFrame([(1, datetime(2024, 1, 1), "[1]")], "post_id long, posted_at timestamp_ntz, body string")
    for _ in range(2):
        feedback.append_feedback(spark, str(tmp_path / "log"), posts, str(tmp_path / "bad"))
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 1
