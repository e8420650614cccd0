import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadsense.operators import export
from roadsense.operators.ranking import row_index
from roadsense.plans import incident_jobs


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5)), min_size=1, max_size=60),
    parts=st.integers(1, 6),
)
def test_row_index_is_the_sorted_position(spark, rows, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v long, i long").repartition(parts)
    got = {r["i"]: r["n"] for r in row_index(df, ["g"], ["v", "i"], "n", num_partitions=parts).collect()}
    for g in {g for g, _, _ in data}:
        ordered = sorted((v, i) for gg, v, i in data if gg == g)
        assert [got[i] for _, i in ordered] == list(range(len(ordered)))


def test_listing_json_round_trips(spark, odd_dir):
    cleaned = incident_jobs.cleaned_incidents(spark, odd_dir)
    records = export.listing_records(cleaned).collect()
    assert len(records) == cleaned.count()
    by_id = {r["id"]: r for r in cleaned.collect()}
    for rec in records[:500]:
        obj = json.loads(rec["record"])
        assert list(obj) == export.RECORD_KEYS
        row = by_id[rec["id"]]
        for k in ("event_cause", "priority", "corridor", "gba_identifier", "requires_road_closure"):
            assert obj[k] == row[k]
        for k in ("latitude", "longitude", "duration_mins"):
            assert (obj[k] is None and row[k] is None) or obj[k] == row[k]
        ts = row["start_datetime"]
        if ts is None:
            assert obj["start_datetime"] is None
        else:
            text = ts.strftime("%Y-%m-%d %H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "") + "+00:00"
            assert obj["start_datetime"] == text


def test_dashboard_bundle_writes_twelve_results(spark, small_dir, tmp_path):
    index = incident_jobs.dashboard_bundle(spark, small_dir, out_dir=str(tmp_path / "dash"))
    rows = {r["result"]: r["rows"] for r in index.collect()}
    assert len(rows) == 12 and rows["summary"] == 1
