import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadsense.functions import rules
from roadsense.functions.text import normalize_cause
from roadsense.functions.timeparse import parse_utc, written_local_time
from roadsense.operators.cleaning import clean
from roadsense.sources.incidents import INCIDENT_SCHEMA

T = dt.datetime


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_text_parses_to_utc_in_any_session_zone(spark, zone):
    cases = [
        ("2024-03-15 19:00:00", T(2024, 3, 15, 19, 0)),
        ("2024-03-15T19:00:00+05:30", T(2024, 3, 15, 13, 30)),
        ("2024-03-15T19:00:00-02:00", T(2024, 3, 15, 21, 0)),
        ("2024-03-15 19:00:00Z", T(2024, 3, 15, 19, 0)),
        ("  2024-03-15 19:00:00.5  ", T(2024, 3, 15, 19, 0, 0, 500000)),
        ("2024-03-10 02:30:00.123456", T(2024, 3, 10, 2, 30, 0, 123456)),
        ("2024-02-30 10:00:00", None),
        ("2024-13-01 10:00:00", None),
        ("2024-01-01 24:00:00", None),
        ("2024-01-01 10:00:60", None),
        ("15/03/2024 19:00", None),
        ("0000-00-00 00:00:00", None),
        ("2024-01-01 10:00:00.1234567", None),
        ("N/A", None),
        ("TBD", None),
        ("NaT", None),
        ("", None),
        (None, None),
    ]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
        got = [r[0] for r in df.select(parse_utc(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert got == [e for _, e in cases]


def test_written_time_keeps_the_offset_hour(spark):
    df = spark.createDataFrame([("2024-03-15T19:00:00+05:30",)], "t string")
    r = df.select(F.hour(written_local_time(F.col("t"))).alias("h"), F.hour(parse_utc(F.col("t"))).alias("u")).first()
    assert (r["h"], r["u"]) == (19, 13)


def test_cause_normalisation(spark):
    cases = [
        (" Accident ", "accident"),
        (" Vehicle_Breakdown\t", "vehicle_breakdown"),
        ("FOG / LOW VISIBILITY", "fog / low visibility"),
        ("  ", ""),
        ("\t\n", ""),
        (None, "others"),
        ("Road　", "road"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r[0] for r in df.select(normalize_cause(F.col("c"))).collect()]
    assert got == [e for _, e in cases]


def test_rules_on_the_demo_event(spark):
    df = spark.createDataFrame(
        [("public_event", "Mysore Road", True, "planned", 19, 4)],
        "cause string, corridor string, closure boolean, event_type string, hour int, dow int",
    )
    r = df.select(
        rules.severity(F.col("cause")).alias("sev"),
        rules.diversion_routes(F.col("corridor")).alias("routes"),
        rules.alerts(F.col("closure"), F.col("event_type"), F.col("hour"), F.col("dow")).alias("alerts"),
        *[rules.personnel(F.lit(lv), rules.severity(F.col("cause"))).alias(f"p{lv}") for lv in range(3)],
    ).first()
    assert r["sev"] == 5
    assert r["routes"] == ["Kanakapura Road", "Bannerghatta Road"]
    assert r["alerts"] == [rules.ALERT_CLOSURE, rules.ALERT_PLANNED, rules.ALERT_PEAK]
    assert (r["p0"], r["p1"], r["p2"]) == (3, 10, 23)


def test_personnel_bands(spark):
    df = spark.createDataFrame([(lv, s) for lv in range(3) for s in range(1, 6)], "lv int, s int")
    got = {(r[0], r[1]): r[2] for r in df.select("lv", "s", rules.personnel(F.col("lv"), F.col("s"))).collect()}
    expected = {0: [2, 2, 2, 2, 3], 1: [6, 6, 6, 8, 10], 2: [14, 14, 14, 18, 23]}
    for lv, row in expected.items():
        assert [got[(lv, s)] for s in range(1, 6)] == row


def test_unknown_corridor_falls_back(spark):
    df = spark.createDataFrame([("mysore road",), (None,)], "c string")
    got = [r[0] for r in df.select(rules.diversion_routes(F.col("c"))).collect()]
    assert got == [["Use alternate routes"], ["Use alternate routes"]]


def test_offsets_of_up_to_a_day_are_removed(spark):
    cases = [("2024-03-15 19:00:00.5-23:59", T(2024, 3, 16, 18, 59, 0, 500000)), ("2024-03-15 19:00:00+24:00", None), ("x+05:30", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(parse_utc(F.col("t"))).collect()] == [e for _, e in cases]


def test_cleaning_stays_within_the_method_size_that_the_jvm_compiles(spark, tmp_path):
    spark.createDataFrame([], INCIDENT_SCHEMA).write.parquet(f"{tmp_path}/incidents")
    cleaned = clean(spark.read.parquet(f"{tmp_path}/incidents"))
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(cleaned._jdf.queryExecution().executedPlan())
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000
