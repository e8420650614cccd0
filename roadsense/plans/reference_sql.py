"""Reference SQL (DuckDB dialect) stating what the incident jobs return.

Each constant is one self-contained query over the raw tables registered as
views under their own names (``incidents``, ``listing_requests``, ...). The
tests run them in DuckDB and compare with the Spark jobs; they are a second,
independent statement of the semantics, not used by the jobs themselves.
"""

from __future__ import annotations

from roadsense.functions.rules import CAUSE_SEVERITY, DIVERSION_ROUTES, HIGH_IMPACT_CAUSES
from roadsense.functions.text import WHITE_SPACE
from roadsense.functions.timeparse import TIME_PATTERN


def _sql_str(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _parse(col: str) -> str:
    """DuckDB expression parsing raw time text to a UTC timestamp."""
    t = f"trim({col})"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{TIME_PATTERN}', {i})"

    zone = g(8)
    offset = (
        f"(CASE WHEN length({zone}) = 6 THEN (CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END)"
        f" * (CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) ELSE 0 END)"
    )
    base = (
        f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || {g(4)} || ':' || {g(5)}"
        f" || ':' || {g(6)}, '%Y-%m-%d %H:%M:%S')"
    )
    micros = f"to_microseconds(CAST(rpad({g(7)}, 6, '0') AS BIGINT))"
    return (
        f"(CASE WHEN regexp_matches({t}, '{TIME_PATTERN}') THEN "
        f"{base} + {micros} - to_minutes({offset}) END)"
    )


_CAUSE = (
    f"coalesce(regexp_replace(lower(event_cause), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g'), 'others')"
)

_TIMES = ["start_datetime", "end_datetime", "closed_datetime", "resolved_datetime", "created_date"]

# The cleaned incident table: latest version per id, parsed, filled, tidied.
CLEANED_INCIDENTS = f"""
SELECT id, event_type, {_CAUSE} AS event_cause, coalesce(priority, 'Low') AS priority, status,
  requires_road_closure, coalesce(corridor, 'Non-corridor') AS corridor,
  coalesce(zone, 'Unknown') AS zone, coalesce(junction, 'Unknown') AS junction,
  coalesce(police_station, 'Unknown') AS police_station,
  coalesce(gba_identifier, 'none') AS gba_identifier, coalesce(veh_type, 'none') AS veh_type,
  veh_no, cargo_material, kgid, assigned_to_police_id, citizen_accident_id,
  CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
  CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
  CASE WHEN isnan(endlatitude) THEN NULL ELSE endlatitude END AS endlatitude,
  CASE WHEN isnan(endlongitude) THEN NULL ELSE endlongitude END AS endlongitude,
  end_address, description, authenticated, client_id,
  {", ".join(f"{_parse(c)} AS {c}" for c in _TIMES)},
  modified_datetime
FROM incidents
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_datetime DESC) = 1
"""

_WITH_CLEANED = f"""
WITH cleaned0 AS ({CLEANED_INCIDENTS}),
cleaned AS (
  SELECT *, coalesce(closed_datetime, resolved_datetime) AS actual_end,
    CAST(epoch_us(coalesce(closed_datetime, resolved_datetime)) - epoch_us(start_datetime) AS DOUBLE)
      / 1000000.0 / 60.0 AS duration_mins
  FROM cleaned0
)"""


def _with_labelled(p33: str | None = None, p66: str | None = None) -> str:
    if p33 is None:
        th = "SELECT quantile_cont(duration_mins, 0.33e0) AS p33, quantile_cont(duration_mins, 0.66e0) AS p66 FROM valid"
    else:
        th = f"SELECT {p33}::DOUBLE AS p33, {p66}::DOUBLE AS p66"
    return f"""{_WITH_CLEANED},
valid AS (SELECT * FROM cleaned WHERE duration_mins > 0),
thresholds AS ({th}),
labelled AS (
  SELECT v.*, CAST(CASE WHEN coalesce(v.requires_road_closure, false) THEN 2
    WHEN v.duration_mins <= t.p33 THEN 0 WHEN v.duration_mins <= t.p66 THEN 1 ELSE 2 END AS INTEGER) AS target
  FROM valid v, thresholds t
),
feat AS (
  SELECT *, CAST(hour(start_datetime) AS INTEGER) AS hour, CAST(isodow(start_datetime) - 1 AS INTEGER) AS dow,
    CAST(month(start_datetime) AS INTEGER) AS month
  FROM labelled
)"""


WITH_LABELLED = _with_labelled()

_SEVERITY = (
    "CAST(coalesce(CASE event_cause "
    + " ".join(f"WHEN {_sql_str(k)} THEN {v}" for k, v in CAUSE_SEVERITY.items())
    + " END, 2) AS INTEGER)"
)
_HIGH_IMPACT = (
    "CAST(event_cause IN (" + ", ".join(_sql_str(c) for c in HIGH_IMPACT_CAUSES) + ") AS INTEGER)"
)

PARSE_TIMESTAMPS = f"""
SELECT DISTINCT id, {_parse("modified_datetime")} AS modified_datetime,
  {", ".join(f"{_parse(c)} AS {c}" for c in _TIMES)}
FROM incidents
"""

RESOLUTION_DURATION = _WITH_CLEANED + " SELECT id, start_datetime, actual_end, duration_mins FROM cleaned"

FILL_CATEGORIES = _WITH_CLEANED + """
SELECT id, corridor, zone, junction, police_station, veh_type, gba_identifier, priority, event_type, status
FROM cleaned"""

NORMALIZE_CAUSE = f"SELECT DISTINCT event_cause AS raw_cause, {_CAUSE} AS event_cause FROM incidents"

VALID_DURATIONS = _WITH_CLEANED + " SELECT id, duration_mins FROM cleaned WHERE duration_mins > 0"

DURATION_THRESHOLDS = WITH_LABELLED + " SELECT p33, p66 FROM thresholds"

CONGESTION_LABEL = WITH_LABELLED + " SELECT id, duration_mins, requires_road_closure, target FROM labelled"

CONGESTION_LABEL_STORED = _with_labelled("37.07996302066667", "110.58377283033333") + (
    " SELECT id, duration_mins, target FROM labelled"
)

CLASS_DISTRIBUTION = WITH_LABELLED + " SELECT target, count(*) AS count FROM labelled GROUP BY target ORDER BY target"

EVENTS_BY_CAUSE = WITH_LABELLED + (
    " SELECT event_cause AS cause, count(*) AS count FROM labelled GROUP BY 1 ORDER BY count DESC, cause"
)

EVENTS_BY_HOUR = WITH_LABELLED + " SELECT hour, count(id) AS count FROM feat GROUP BY hour ORDER BY hour"

EVENTS_BY_DAY = WITH_LABELLED + """
SELECT ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][dow + 1] AS day, count(id) AS count
FROM feat GROUP BY dow ORDER BY dow"""

CLOSURE_RATE = WITH_LABELLED + """
SELECT event_cause, avg(CAST(coalesce(requires_road_closure, false) AS DOUBLE)) AS closure_rate
FROM labelled GROUP BY event_cause ORDER BY closure_rate DESC, event_cause"""

EVENTS_BY_ZONE = WITH_LABELLED + " SELECT zone, count(*) AS count FROM labelled GROUP BY zone ORDER BY count DESC, zone"

MEDIAN_DURATION = WITH_LABELLED + """
SELECT event_cause, quantile_cont(duration_mins, 0.5e0) AS median_mins
FROM labelled GROUP BY event_cause ORDER BY median_mins DESC, event_cause"""

MONTHLY_TREND = WITH_LABELLED + """
SELECT strftime(start_datetime, '%Y-%m') AS ym, count(id) AS count FROM labelled GROUP BY 1 ORDER BY ym"""

PLANNED_VS_UNPLANNED = WITH_LABELLED + """
SELECT event_type, count(*) AS count FROM labelled WHERE event_type IS NOT NULL
GROUP BY event_type ORDER BY count DESC, event_type"""

HOTSPOTS = WITH_LABELLED + """
SELECT id, event_cause, corridor, zone, police_station, start_datetime,
  round_even(duration_mins, 1) AS duration_mins, latitude, longitude
FROM labelled
WHERE coalesce(requires_road_closure, false) AND priority = 'High'
  AND latitude IS NOT NULL AND longitude IS NOT NULL"""

CONGESTION_BY_CORRIDOR = WITH_LABELLED + """
SELECT corridor, avg(CAST(target = 2 AS DOUBLE)) AS high_rate
FROM labelled GROUP BY corridor ORDER BY high_rate DESC, corridor"""

EVENTS_BY_CORPORATION = WITH_LABELLED + """
SELECT gba_identifier, count(id) AS count FROM labelled GROUP BY gba_identifier ORDER BY gba_identifier"""

DASHBOARD_SUMMARY = WITH_LABELLED + """
SELECT count(*) AS total_events,
  CAST(count_if(priority = 'High') AS BIGINT) AS high_priority,
  CAST(count_if(coalesce(requires_road_closure, false)) AS BIGINT) AS road_closures,
  CAST(count_if(event_type = 'planned') AS BIGINT) AS planned,
  round(quantile_cont(duration_mins, 0.5e0), 1) AS median_duration,
  count(DISTINCT corridor) AS corridors, count(DISTINCT zone) AS zones
FROM labelled"""

CALENDAR_PARTS = WITH_LABELLED + " SELECT id, hour, dow, month FROM feat"

TIME_FLAGS = WITH_LABELLED + """
SELECT id, CAST(dow >= 5 AS INTEGER) AS is_weekend, CAST(hour >= 22 OR hour <= 5 AS INTEGER) AS is_night,
  CAST(hour BETWEEN 7 AND 10 AS INTEGER) AS is_morning_peak,
  CAST(hour BETWEEN 17 AND 21 AS INTEGER) AS is_evening_peak
FROM feat"""

CYCLICAL_TIME = WITH_LABELLED + """
SELECT id, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
  sin(2 * pi() * dow / 7) AS dow_sin, cos(2 * pi() * dow / 7) AS dow_cos,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
FROM feat"""

CAUSE_SEVERITY_SQL = WITH_LABELLED + f"""
SELECT id, event_cause, {_SEVERITY} AS severity, {_HIGH_IMPACT} AS is_high_impact FROM labelled"""

DOMAIN_FLAGS = WITH_LABELLED + """
SELECT id, CAST(coalesce(requires_road_closure, false) AS INTEGER) AS road_cl,
  CAST(coalesce(event_type = 'planned', false) AS INTEGER) AS is_planned,
  CAST(coalesce(corridor <> 'Non-corridor', false) AS INTEGER) AS is_major_corridor,
  CAST(coalesce(priority = 'High', false) AS INTEGER) AS priority_h,
  CAST(coalesce(authenticated = 'yes', false) AS INTEGER) AS is_authenticated,
  CAST(coalesce(junction <> 'Unknown', false) AS INTEGER) AS has_junction,
  CAST(coalesce(client_id = 2, false) AS INTEGER) AS is_client2
FROM labelled"""

PRESENCE_FLAGS = WITH_LABELLED + """
SELECT id, CAST(end_datetime IS NOT NULL AS INTEGER) AS has_end_dt,
  CAST(assigned_to_police_id IS NOT NULL AS INTEGER) AS has_police,
  CAST(citizen_accident_id IS NOT NULL AS INTEGER) AS has_citizen,
  CAST(kgid IS NOT NULL AS INTEGER) AS has_kgid, CAST(cargo_material IS NOT NULL AS INTEGER) AS has_cargo,
  CAST(end_address IS NOT NULL AS INTEGER) AS has_end_addr,
  CAST(endlatitude IS NOT NULL AS INTEGER) AS has_endpoint, CAST(veh_no IS NOT NULL AS INTEGER) AS has_veh_no
FROM labelled"""

DESCRIPTION_LENGTH = WITH_LABELLED + """
SELECT id, ln(1 + least(length(coalesce(description, '')), 500)) AS desc_len_log FROM labelled"""

SEVERITY_INTERACTIONS = WITH_LABELLED + f""",
f2 AS (
  SELECT id, {_SEVERITY} AS sev, CAST(coalesce(requires_road_closure, false) AS INTEGER) AS road_cl,
    CAST(hour BETWEEN 7 AND 10 AS INTEGER) + CAST(hour BETWEEN 17 AND 21 AS INTEGER) AS peak,
    CAST(corridor <> 'Non-corridor' AS INTEGER) AS major, CAST(priority = 'High' AS INTEGER) AS pri,
    CAST(dow >= 5 AS INTEGER) AS wknd, CAST(coalesce(authenticated = 'yes', false) AS INTEGER) AS auth,
    CAST(endlatitude IS NOT NULL AS INTEGER) AS endpoint
  FROM feat
)
SELECT id, sev * road_cl AS sev_x_road, sev * peak AS sev_x_peak, major * sev AS corr_x_sev,
  pri * sev AS pri_x_sev, wknd * sev AS wknd_x_sev, auth * sev AS auth_x_sev,
  endpoint * sev AS endpoint_x_sev, road_cl * peak AS road_x_peak
FROM f2"""

_CODED = [
    "event_cause", "corridor", "zone", "police_station", "event_type",
    "priority", "veh_type", "junction", "gba_identifier",
]

LABEL_ENCODE = WITH_LABELLED + """,
long AS (""" + " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, coalesce({c}, 'unknown') AS value FROM labelled" for c in _CODED
) + """)
SELECT column_name, value,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM long"""


def _long_stats(cols: list[str], select: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, {select} FROM labelled GROUP BY {c}" for c in cols
    )


MEDIAN_ENCODE = WITH_LABELLED + " SELECT *, ln(1 + median_mins) AS log_median FROM (" + _long_stats(
    ["event_cause", "corridor"], "quantile_cont(duration_mins, 0.5e0) AS median_mins"
) + ")"

PAIR_MEDIAN_ENCODE = WITH_LABELLED + """
SELECT event_cause, priority, median_mins, ln(1 + median_mins) AS log_cp_med FROM (
  SELECT event_cause, priority, quantile_cont(duration_mins, 0.5e0) AS median_mins
  FROM labelled GROUP BY event_cause, priority)"""

LOAD_ENCODE = WITH_LABELLED + " SELECT *, ln(1 + load) AS log_load FROM (" + _long_stats(
    ["zone", "corridor", "police_station"], "count(id) AS load"
) + ")"

CLASS_RATE_ENCODE = WITH_LABELLED + """
SELECT event_cause, avg(CAST(target = 0 AS DOUBLE)) AS cause_cls0, avg(CAST(target = 1 AS DOUBLE)) AS cause_cls1,
  avg(CAST(target = 2 AS DOUBLE)) AS cause_cls2
FROM labelled GROUP BY event_cause"""

HIGH_RATE_ENCODE = WITH_LABELLED + " SELECT * FROM (" + _long_stats(
    ["zone", "police_station", "corridor", "gba_identifier"], "avg(CAST(target = 2 AS DOUBLE)) AS high_rate"
) + ")"

CLASS_WEIGHTS = WITH_LABELLED + """
SELECT target, count(*) AS count, (SELECT count(*) FROM labelled) / (3.0 * count(*)) AS weight
FROM labelled GROUP BY target"""

RECOMMEND_PERSONNEL = WITH_LABELLED + f""",
s AS (SELECT id, target AS level, {_SEVERITY} AS severity FROM labelled)
SELECT id, level, severity,
  CAST(floor(least(greatest([2, 6, 14][level + 1] * (severity / 3.0), [2, 6, 14][level + 1]),
    [5, 12, 28][level + 1])) AS INTEGER) AS personnel_recommended
FROM s"""

RECOMMEND_BARRICADES = WITH_LABELLED + """
SELECT id, target AS congestion_level, ['Low', 'Medium', 'High'][target + 1] AS congestion_label,
  [0, 2, 4][target + 1] AS barricades_recommended
FROM labelled"""

RECOMMEND_DIVERSIONS = _WITH_CLEANED + """
SELECT corridor, CASE corridor """ + " ".join(
    f"WHEN {_sql_str(k)} THEN [{', '.join(_sql_str(x) for x in v)}]" for k, v in DIVERSION_ROUTES.items()
) + """ ELSE ['Use alternate routes'] END AS diversion_routes
FROM (SELECT DISTINCT corridor FROM cleaned)"""

DIMENSION_VALUES = _WITH_CLEANED + """,
long AS (""" + " UNION ".join(
    f"SELECT DISTINCT '{c}' AS dimension, {c} AS value FROM cleaned WHERE {c} IS NOT NULL"
    for c in ["corridor", "zone", "event_cause", "gba_identifier"]
) + """)
SELECT dimension, value,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS position
FROM long"""

SIMILARITY_CANDIDATES = WITH_LABELLED + """
SELECT id, status, duration_mins FROM labelled WHERE status IN ('closed', 'resolved')"""

INGEST_INCIDENT_EXPORTS = _WITH_CLEANED + " SELECT * FROM cleaned"

_FILTERS = ["event_type", "event_cause", "priority", "zone", "corridor", "status"]

_LISTING_BASE = _WITH_CLEANED + """,
q AS (
  SELECT query_id, coalesce(page, 1) AS page, coalesce("limit", 20) AS lim, """ + ", ".join(
    f"nullif({c}, '') AS f_{c}" for c in _FILTERS
) + """
  FROM listing_requests
),
m AS (
  SELECT q.query_id, q.page, q.lim, c.*,
    row_number() OVER (PARTITION BY q.query_id ORDER BY c.id COLLATE "binary") AS position_all
  FROM q JOIN cleaned c ON """ + " AND ".join(
    f"(q.f_{c} IS NULL OR q.f_{c} = c.{c})" for c in _FILTERS
) + """
  WHERE q.page >= 1 AND q.lim >= 1
)"""

LIST_INCIDENTS = _LISTING_BASE + """
SELECT query_id, CAST(position_all - (page - 1) * lim AS INTEGER) AS position, id, event_cause, priority, status,
  corridor, zone, start_datetime, duration_mins
FROM m WHERE position_all > (page - 1) * lim AND position_all <= page * lim"""

INCIDENT_TOTALS = _LISTING_BASE + """,
t AS (SELECT query_id, count(*) AS total FROM m GROUP BY query_id)
SELECT q.query_id, q.page >= 1 AND q.lim >= 1 AS valid,
  CASE WHEN q.page >= 1 AND q.lim >= 1 THEN coalesce(t.total, 0) END AS total,
  CASE WHEN q.page >= 1 AND q.lim >= 1 THEN CAST(ceil(coalesce(t.total, 0) / q.lim) AS BIGINT) END AS pages
FROM q LEFT JOIN t USING (query_id)"""


def _written(col: str) -> str:
    """DuckDB expression for the wall-clock time as written, offset ignored."""
    t = f"trim({col})"

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{TIME_PATTERN}', {i})"

    base = (
        f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || {g(4)} || ':' || {g(5)}"
        f" || ':' || {g(6)}, '%Y-%m-%d %H:%M:%S')"
    )
    return f"(CASE WHEN regexp_matches({t}, '{TIME_PATTERN}') THEN {base} END)"


_INT_TYPES = "('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT', 'UINTEGER', 'USMALLINT', 'UTINYINT')"
_NUM_TYPES = "('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'UBIGINT', 'UINTEGER', 'DOUBLE', 'FLOAT', 'HUGEINT')"


def _typed(key: str, kind: str) -> str:
    jt = f"json_type(body, '$.{key}')"
    if kind == "string":
        return f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(body, '$.{key}') END"
    if kind == "boolean":
        return f"CASE WHEN {jt} = 'BOOLEAN' THEN CAST(json_extract(body, '$.{key}') AS BOOLEAN) END"
    if kind == "int":
        return f"CASE WHEN {jt} IN {_INT_TYPES} THEN CAST(json_extract(body, '$.{key}') AS INTEGER) END"
    return f"CASE WHEN {jt} IN {_NUM_TYPES} THEN CAST(json_extract(body, '$.{key}') AS DOUBLE) END"


def _absent(key: str) -> str:
    return f"json_extract(body, '$.{key}') IS NULL"


_VALIDATED = """
d AS (SELECT DISTINCT ON (request_id) request_id, body FROM score_requests),
v AS (
  SELECT request_id, body, CASE WHEN body IS NULL THEN 'no_body'
    WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
    WHEN len(json_keys(body)) = 0 THEN 'no_body'
    WHEN NOT list_contains(json_keys(body), 'event_cause') OR NOT list_contains(json_keys(body), 'start_datetime')
      THEN 'missing_fields'
  END AS reason
  FROM d
)"""

VALIDATE_REQUESTS = "WITH " + _VALIDATED + " SELECT request_id, reason IS NULL AS accepted, reason FROM v"

_REQ_CAUSE = _CAUSE.replace("event_cause", f"({_typed('event_cause', 'string')})")

_PARSED = "WITH " + _VALIDATED + f""",
raw AS (
  SELECT request_id, {_typed('start_datetime', 'string')} AS start_text, {_REQ_CAUSE} AS event_cause,
    {_typed('event_type', 'string')} AS event_type,
    coalesce({_typed('corridor', 'string')}, 'Non-corridor') AS corridor,
    coalesce({_typed('zone', 'string')}, 'Unknown') AS zone,
    coalesce({_typed('police_station', 'string')}, 'Unknown') AS police_station,
    coalesce({_typed('veh_type', 'string')}, 'none') AS veh_type,
    coalesce({_typed('priority', 'string')}, 'Low') AS priority,
    {_typed('requires_road_closure', 'boolean')} AS requires_road_closure,
    {_typed('latitude', 'double')} AS latitude, {_typed('longitude', 'double')} AS longitude,
    CASE WHEN {_absent('authenticated')} THEN 'yes' ELSE {_typed('authenticated', 'string')} END AS authenticated,
    CASE WHEN {_absent('client_id')} THEN 1 ELSE {_typed('client_id', 'int')} END AS client_id,
    CASE WHEN {_absent('description')} THEN '' ELSE {_typed('description', 'string')} END AS description,
    coalesce(CASE WHEN {_absent('gba_identifier')} THEN 'none' ELSE {_typed('gba_identifier', 'string')} END, 'none')
      AS gba_identifier,
    coalesce(CASE WHEN {_absent('junction')} THEN 'Unknown' ELSE {_typed('junction', 'string')} END, 'Unknown')
      AS junction
  FROM v WHERE reason IS NULL
),
parsed AS (
  SELECT *, {_parse('start_text')} AS start_datetime,
    CAST(hour({_written('start_text')}) AS INTEGER) AS written_hour,
    CAST(isodow({_written('start_text')}) - 1 AS INTEGER) AS written_dow
  FROM raw
)"""

PARSE_SCORE_REQUESTS = _PARSED + """
SELECT request_id, event_cause, start_datetime, written_hour, written_dow, event_type, corridor, zone,
  police_station, veh_type, priority, requires_road_closure, latitude, longitude, authenticated, client_id,
  description, gba_identifier, junction
FROM parsed"""

RECOMMEND_ALERTS = _PARSED + """
SELECT request_id, list_filter([
    CASE WHEN coalesce(requires_road_closure, false) THEN '⚠️ Full road closure required' END,
    CASE WHEN event_type = 'planned' THEN '📅 Planned — pre-deploy 2 hrs early' END,
    CASE WHEN written_hour BETWEEN 7 AND 10 OR written_hour BETWEEN 17 AND 21
      THEN '🕐 Peak hour — expect 2× congestion' END,
    CASE WHEN written_dow >= 5 THEN '📆 Weekend — higher civilian traffic' END], lambda x: x IS NOT NULL) AS alerts
FROM parsed"""

_FEEDBACK = f"""
WITH d AS (SELECT DISTINCT ON (post_id) post_id, posted_at, body FROM feedback_posts),
ok AS (SELECT * FROM d WHERE coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'),
p AS (
  SELECT post_id, posted_at AS submitted_at, {_typed('predicted_level', 'int')} AS predicted_level,
    {_typed('actual_level', 'int')} AS actual_level
  FROM ok
),
log AS (
  SELECT printf('FB%04d', row_number() OVER (ORDER BY submitted_at, post_id) - 1) AS feedback_id, post_id,
    submitted_at, predicted_level, actual_level,
    predicted_level IS NOT DISTINCT FROM actual_level AS prediction_correct
  FROM p
)"""

RECORD_FEEDBACK = _FEEDBACK + " SELECT * FROM log"

FEEDBACK_ACCURACY = _FEEDBACK + """
SELECT count(*) AS total, CAST(count_if(prediction_correct) AS BIGINT) AS correct,
  CASE WHEN count(*) > 0 THEN round(100.0 * count_if(prediction_correct) / count(*), 1) END AS accuracy
FROM log"""

# Brute-force top three neighbours by cosine over eligible embeddings.
COSINE_TOP_K = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)),
n AS (SELECT *, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS nv FROM e),
m AS (SELECT len(v) AS l FROM n WHERE nv > 0 GROUP BY l ORDER BY count(*) DESC, l LIMIT 1),
ok AS (SELECT n.* FROM n, m WHERE nv > 0 AND len(v) = m.l),
pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id, list_dot_product(a.v, b.v) / (a.nv * b.nv) AS similarity
  FROM ok a JOIN ok b ON a.vec_id <> b.vec_id
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 6) DESC, neighbour_id) AS rank FROM pairs
) WHERE rank <= 3"""

STREAM_INCIDENT_INGEST = _WITH_CLEANED + """
SELECT id, status, event_cause, start_datetime, duration_mins, modified_datetime FROM cleaned"""

UPSERT_INCIDENT_VERSIONS = _WITH_CLEANED + """
SELECT id, status, priority, event_cause, start_datetime, actual_end, duration_mins, modified_datetime FROM cleaned"""

CONGESTION_BY_CORRIDOR_STORED = _with_labelled("37.07996302066667", "110.58377283033333") + """
SELECT corridor, avg(CAST(target = 2 AS DOUBLE)) AS high_rate
FROM labelled GROUP BY corridor ORDER BY high_rate DESC, corridor"""

AUDIT_INCIDENT_EXPORTS = f"""
WITH latest AS (
  SELECT * FROM incidents QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_datetime DESC) = 1
),
timed AS (
  SELECT *, {_parse("start_datetime")} AS s, coalesce({_parse("closed_datetime")}, {_parse("resolved_datetime")}) AS e
  FROM latest
)
SELECT id, CASE WHEN s IS NULL THEN 'no_start'
  WHEN closed_datetime IS NULL AND resolved_datetime IS NULL THEN 'not_ended'
  WHEN e IS NULL THEN 'unreadable_end' ELSE 'not_positive' END AS reason,
  start_datetime, closed_datetime, resolved_datetime
FROM timed WHERE s IS NULL OR e IS NULL OR e <= s"""

AS_REPORTED_TRAINING_SET = WITH_LABELLED + f""",
first0 AS ({CLEANED_INCIDENTS.replace("modified_datetime DESC", "modified_datetime")})
SELECT f.id, {_parse("f.modified_datetime")} AS reported_at, f.event_type, f.event_cause, f.priority,
  f.requires_road_closure, f.corridor, f.zone, f.junction, f.police_station, f.gba_identifier, f.veh_type, f.veh_no,
  f.cargo_material, f.kgid, f.assigned_to_police_id, f.citizen_accident_id, f.latitude, f.longitude, f.endlatitude,
  f.end_address, f.description, f.authenticated, f.client_id, f.start_datetime, f.end_datetime, l.duration_mins, l.target
FROM first0 f JOIN labelled l ON f.id = l.id WHERE {_parse("f.modified_datetime")} < l.actual_end"""

# At every start, all incidents of the station that are open then; the peak is at a start.
STATION_PEAK_DEMAND = WITH_LABELLED + f""",
need AS (
  SELECT police_station, start_datetime AS s, actual_end AS e,
    floor(least(greatest(lo * ({_SEVERITY} / 3.0e0), lo), hi)) AS officers
  FROM (SELECT *, [2, 6, 14][target + 1] AS lo, [5, 12, 28][target + 1] AS hi FROM labelled)
),
levels AS (
  SELECT a.police_station, a.s, sum(b.officers) AS officers, count(*) AS incidents
  FROM (SELECT DISTINCT police_station, s FROM need) a
  JOIN need b ON a.police_station = b.police_station AND b.s <= a.s AND a.s < b.e GROUP BY ALL
)
SELECT police_station, CAST(officers AS BIGINT) AS peak_officers, s AS peak_start, incidents AS open_incidents
FROM levels QUALIFY row_number() OVER (PARTITION BY police_station ORDER BY officers DESC, s) = 1"""

_CODED = (
    "event_cause, corridor, zone, police_station, event_type, priority, veh_type, junction, gba_identifier"
)
REQUEST_DRIFT = _PARSED + f""",
lab AS ({WITH_LABELLED} SELECT {_CODED} FROM labelled),
dated AS (
  SELECT strftime(received_at, '%Y-%m') AS month, {_CODED}
  FROM parsed JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
),
asked AS (FROM dated UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_CODED}))),
known AS (
  SELECT column_name, coalesce(value, 'unknown') AS value, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS q
  FROM lab UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_CODED})) GROUP BY 1, 2
),
shares AS (
  SELECT month, column_name, coalesce(value, 'unknown') AS value, count(*) AS n,
    sum(count(*)) OVER (PARTITION BY month, column_name) AS requests
  FROM asked GROUP BY 1, 2, 3
),
both_sides AS (
  SELECT m.month, m.column_name, m.requests, v.value, coalesce(s.n, 0) / m.requests AS p, v.q
  FROM (SELECT DISTINCT month, column_name, requests FROM shares) m
  JOIN (SELECT column_name, value, q FROM known UNION ALL
    SELECT DISTINCT column_name, value, NULL FROM shares ANTI JOIN known USING (column_name, value)) v USING (column_name)
  LEFT JOIN shares s ON s.month = m.month AND s.column_name = m.column_name AND s.value = v.value
)
SELECT month, column_name, CAST(requests AS BIGINT) AS requests, coalesce(sum(p) FILTER (q IS NULL), 0) AS unseen_share,
  sum(abs(p - coalesce(q, 0))) / 2 AS drift
FROM both_sides GROUP BY ALL"""

HOTSPOT_GRID = WITH_LABELLED + """,
cells AS (
  SELECT CAST(floor(100 * latitude) AS INTEGER) AS lat_cell, CAST(floor(100 * longitude) AS INTEGER) AS lon_cell,
    count(*) AS incidents
  FROM labelled WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0) GROUP BY 1, 2
),
whole AS (SELECT count(*) AS n, avg(incidents) AS m, stddev_pop(incidents) AS s FROM cells),
near AS (
  SELECT a.lat_cell, a.lon_cell, a.incidents, count(*) AS k, sum(b.incidents) AS t
  FROM cells a JOIN cells b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lon_cell - b.lon_cell) <= 1 GROUP BY ALL
)
SELECT lat_cell, lon_cell, incidents, CASE WHEN n > 1 AND s > 0 AND n > k
  THEN (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z_score
FROM near, whole"""
