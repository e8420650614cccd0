from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from roadsense.operators import evaluation, labels
from roadsense.plans import incident_jobs, model_jobs
from roadsense.sources.incidents import INCIDENT_SCHEMA


def test_confirmed_levels_take_the_latest_valid_feedback(spark):
    body = '{{"event_id": {}, "actual_level": {}, "predicted_level": 0}}'.format
    posts = [  # made-up posts: (post_id, minute, body)
        (1, 1, body('"a"', 0)), (2, 5, body('"a"', 2)), (3, 9, body('"a"', 3)), (4, 5, body('"a"', 1)), (4, 5, body('"a"', 1)),
        (5, 1, body('"b "', 1)), (6, 1, body("null", 1)), (7, 1, "[1]"), (8, 1, body(7, 1)),
    ]
    table = spark.createDataFrame(posts, "post_id long, minute int, body string")
    table = table.select("post_id", F.make_timestamp_ntz(*map(F.lit, (2024, 1, 1, 0)), "minute", F.lit(0)).alias("posted_at"), "body")
    assert {tuple(r) for r in model_jobs.feedback.confirmed_levels(table).collect()} == {("a", 1), ("b ", 1)}


def test_parts_keep_the_share_of_every_class(spark):
    rows = spark.range(3000).select(F.col("id").cast("string").alias("id"), F.when(F.col("id") < 4, 2).otherwise(F.col("id") % 2).alias("target"))
    parts = evaluation.stratified_parts(rows, "id", "target", (0.2, 0.5)).cache()
    got = {(r.target, r.part): r["count"] for r in parts.groupBy("target", "part").count().collect()}
    assert got == {(0, 0): 300, (0, 1): 449, (0, 2): 749, (1, 0): 300, (1, 1): 449, (1, 2): 749, (2, 0): 1, (2, 1): 1, (2, 2): 2}
    order = {r.id: r.h for r in rows.select("id", F.xxhash64(F.lit(42), "id").alias("h")).collect()}
    found = [(order[r.id], r.part) for r in parts.where("target = 1").collect()]
    assert [p for _, p in sorted(found)] == sorted(p for _, p in found)
    tiny = evaluation.stratified_parts(rows.where("target = 2"), "id", "target", (0.01, 0.9)).select("part").collect()
    assert {r.part for r in tiny} == {1}


def test_feature_matrix_has_the_features_in_model_order(spark, small_dir):
    found = incident_jobs.feature_matrix(spark, small_dir)
    assert found.columns == ["id", "target", *incident_jobs.FEATURE_COLUMNS] and len(found.columns) == 65
    assert found.where(" or ".join(f"{c} is null or isnan({c})" for c in found.columns[2:])).count() == 0


def test_thresholds_are_fitted_on_the_stored_rows(spark, tmp_path, monkeypatch):
    fields = [f.name for f in INCIDENT_SCHEMA]
    rows = [
        {"id": str(i), "start_datetime": "2025-01-01 00:00:00", "closed_datetime": f"2025-01-01 00:{i:02d}:00", "modified_datetime": "2025-02-01 00:00:00"}
        for i in range(10)
    ]
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], INCIDENT_SCHEMA).write.parquet(f"{tmp_path}/incidents.parquet")
    fitted, fit = [], labels.fit_thresholds
    monkeypatch.setattr(labels, "fit_thresholds", lambda valid: fitted.append(valid) or fit(valid))
    lab, t = model_jobs._stored_labels(spark, str(tmp_path))
    assert not fitted[0].inputFiles()  # the export files are not read and cleaned again
    assert (lab.count(), lab.where("target = 0").count()) == (9, 3) and t.p33 < t.p66
