"""Each job against its DuckDB reference SQL over the same tables."""

import pytest

from oracle import assert_same
from roadsense.plans import incident_jobs as I
from roadsense.plans import listing_jobs as L
from roadsense.plans import planning_jobs as P
from roadsense.plans import reference_sql as R

PLANNING_CASES = [
    (P.audit_incident_exports, R.AUDIT_INCIDENT_EXPORTS),
    (P.as_reported_training_set, R.AS_REPORTED_TRAINING_SET),
    (P.station_peak_demand, R.STATION_PEAK_DEMAND),
    (P.request_drift, R.REQUEST_DRIFT),
    (P.hotspot_grid, R.HOTSPOT_GRID),
]


@pytest.mark.parametrize(
    "job,sql",
    [(I.congestion_by_corridor, R.CONGESTION_BY_CORRIDOR), (L.list_incidents, R.LIST_INCIDENTS), (I.median_encode, R.MEDIAN_ENCODE), *PLANNING_CASES],
)
def test_matches_reference_at_larger_scale(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


def test_ordered_results_keep_their_order(spark, odd_dir):
    assert_same(I.events_by_cause(spark, odd_dir), odd_dir, R.EVENTS_BY_CAUSE, ordered=True)
    assert_same(I.median_duration(spark, odd_dir), odd_dir, R.MEDIAN_DURATION, ordered=True)
    assert_same(I.events_by_day(spark, odd_dir), odd_dir, R.EVENTS_BY_DAY, ordered=True)
