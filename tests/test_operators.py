import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsense.operators import evaluation, listing, requests
from roadsense.operators.ranking import row_index
from roadsense.plans import listing_jobs


def test_row_index_matches_sorting_whatever_the_partitioning(spark):
    rng = np.random.default_rng(1)
    rows = [(("big" if i % 3 else "small"), int(x), i) for i, x in enumerate(rng.integers(0, 50, 2000))]
    expected = {}
    for g in ("big", "small"):
        ordered = sorted((v, i) for gg, v, i in rows if gg == g)
        expected.update({i: pos for pos, (_, i) in enumerate(ordered)})
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "g string, v long, i long").repartition(parts)
        got = {r["i"]: r["idx"] for r in row_index(df, ["g"], ["v", "i"], "idx", num_partitions=parts + 3).collect()}
        assert got == expected


def _brute(vecs, k):
    u = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    s = u @ u.T
    np.fill_diagonal(s, -np.inf)
    out = {}
    for i in range(len(u)):
        order = sorted(range(len(u)), key=lambda j: (-round(s[i, j], 6), j))
        out[i] = order[:k]
    return out


def test_request_validation_reasons(spark):
    # Request bodies below are made up for the test.
    bodies = [
        (1, None, "no_body"),
        (2, "{}", "no_body"),
        (3, "[1, 2]", "malformed"),
        (4, '{"event_cause": "x", "start', "malformed"),
        (5, '{"event_cause": "x"}', "missing_fields"),
        (6, '{"event_cause": null, "start_datetime": null}', None),
        (7, '{"Event_Cause": "x", "start_datetime": "2024-01-01 00:00:00"}', "missing_fields"),
        (8, '{"event_cause": "x", "start_datetime": "2024-01-01 00:00:00"}', None),
    ]
    df = spark.createDataFrame([(i, None, b) for i, b, _ in bodies], "request_id long, received_at timestamp_ntz, body string")
    got = {r["request_id"]: (r["reason"], r["accepted"]) for r in requests.validate_requests(df).collect()}
    assert got == {i: (reason, reason is None) for i, _, reason in bodies}


def test_parsed_request_defaults_apply_to_absent_keys_only(spark):
    # Request bodies below are made up for the test.
    bodies = [
        (1, '{"event_cause": " Accident ", "start_datetime": "2024-03-16T19:00:00+05:30", "client_id": "2"}'),
        (2, '{"event_cause": null, "start_datetime": "junk", "authenticated": null, "junction": null, "latitude": "1.5"}'),
    ]
    df = spark.createDataFrame([(i, None, b) for i, b in bodies], "request_id long, received_at timestamp_ntz, body string")
    rows = {r["request_id"]: r for r in requests.parse_requests(requests.validate_requests(df)).collect()}
    a, b = rows[1], rows[2]
    assert a["event_cause"] == "accident" and a["client_id"] is None and a["authenticated"] == "yes"
    assert (a["written_hour"], a["written_dow"]) == (19, 5)
    assert a["corridor"] == "Non-corridor" and a["description"] == "" and a["gba_identifier"] == "none"
    assert b["event_cause"] == "others" and b["start_datetime"] is None and b["written_hour"] is None
    assert b["authenticated"] is None and b["junction"] == "Unknown" and b["latitude"] is None
    assert b["client_id"] == 1


def test_metrics_on_a_hand_worked_case(spark):
    cases = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 2), (2, 2), (2, 2), (2, 0)]
    df = spark.createDataFrame(cases, "actual int, predicted int")
    m = evaluation.holdout_metrics(df).first()
    assert m["rows"] == 8 and m["accuracy"] == pytest.approx(5 / 8)
    f1 = [2 * (2 / 3) * (2 / 3) / (4 / 3), 2 * 0.5 * 0.5 / 1.0, 2 * (2 / 3) * (2 / 3) / (4 / 3)]
    assert m["macro_f1"] == pytest.approx(sum(f1) / 3)
    report = {r["label"]: r for r in evaluation.classification_report(df).collect()}
    assert set(report) == {"Low", "Medium", "High", "macro avg", "weighted avg"}
    assert report["macro avg"]["support"] == 8
    assert report["Low"]["precision"] == pytest.approx(2 / 3)


def test_argmax_ties_go_to_the_lower_class(spark):
    df = spark.createDataFrame([(1, 0.4, 0.4, 0.2), (2, 0.2, 0.4, 0.4), (3, 0.1, 0.2, 0.7)], "k int, p_low double, p_medium double, p_high double")
    got = {r["k"]: r["predicted"] for r in evaluation.predict_class(df, "k").collect()}
    assert got == {1: 0, 2: 1, 3: 2}


def test_weight_grid_has_66_triples():
    grid = evaluation.weight_grid()
    assert len(grid) == 66 and all(abs(sum(t) - 1) < 1e-9 for t in grid)


def test_pages_concatenate_to_the_filtered_table(spark):
    inc = spark.createDataFrame(
        [(f"IN{i:04d}", "planned" if i % 2 else None, "accident", "High" if i % 3 else "Low", "active", "Non-corridor", "Z1", None, 1.0)
         for i in range(57)],
        "id string, event_type string, event_cause string, priority string, status string, corridor string, "
        "zone string, start_datetime timestamp_ntz, duration_mins double",
    )
    reqs = spark.createDataFrame(
        [(p, p, 10, None, None, "High", None, None, None) for p in range(1, 6)]
        + [(10, 1, None, None, None, None, None, None, None), (11, 0, 5, None, None, None, None, None, None), (12, 99, 5, "", "", "", "", "", "")],
        "query_id long, page int, limit int, event_type string, event_cause string, priority string, "
        "zone string, corridor string, status string",
    )
    pages = listing.list_incidents(inc, reqs).collect()
    high = sorted(f"IN{i:04d}" for i in range(57) if i % 3)
    got = [r["id"] for r in sorted((r for r in pages if r["query_id"] <= 5), key=lambda r: (r["query_id"], r["position"]))]
    assert got == high
    assert sorted(r["id"] for r in pages if r["query_id"] == 10) == sorted(f"IN{i:04d}" for i in range(20))
    assert not [r for r in pages if r["query_id"] in (11, 12)]
    totals = {r["query_id"]: (r["valid"], r["total"], r["pages"]) for r in listing.incident_totals(inc, reqs).collect()}
    assert totals[1] == (True, len(high), 4) and totals[11] == (False, None, None) and totals[12] == (True, 57, 12)


def test_listing_numbers_ids_without_other_columns(spark, small_dir, monkeypatch):
    numbered = []
    monkeypatch.setattr(listing, "row_index", lambda df, *a, **k: numbered.append(df.columns) or row_index(df, *a, **k))
    assert listing_jobs.list_incidents(spark, small_dir).count() > 0
    assert numbered == [["set_key", "id"]]
