"""Fixed domain rules: fills, cause severity, diversions, staffing and alerts.

The values here define the product's behaviour and the meaning of stored
models, so they are kept together as plain literals. Column expressions that
apply them live beside them so every job uses the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-ins for missing category values.
CATEGORY_FILLS = {
    "corridor": "Non-corridor",
    "zone": "Unknown",
    "junction": "Unknown",
    "police_station": "Unknown",
    "veh_type": "none",
    "gba_identifier": "none",
    "priority": "Low",
}

# Cause severity on a 1-5 scale; any other cause is 2.
CAUSE_SEVERITY = {
    "public_event": 5,
    "procession": 5,
    "vip_movement": 5,
    "protest": 4,
    "construction": 4,
    "accident": 4,
    "water_logging": 3,
    "tree_fall": 3,
    "road_conditions": 3,
    "pot_holes": 3,
    "congestion": 3,
    "debris": 3,
    "vehicle_breakdown": 2,
    "others": 2,
    "fog / low visibility": 2,
    "test_demo": 1,
}
DEFAULT_SEVERITY = 2

# Causes whose incidents have a high impact on traffic.
HIGH_IMPACT_CAUSES = (
    "construction",
    "water_logging",
    "road_conditions",
    "pot_holes",
    "tree_fall",
    "public_event",
    "procession",
    "vip_movement",
    "protest",
)

# Diversion routes per corridor, in the order they are recommended.
DIVERSION_ROUTES = {
    "Mysore Road": ["Kanakapura Road", "Bannerghatta Road"],
    "Tumkur Road": ["Magadi Road", "Bellary Road 1"],
    "Bellary Road 1": ["Hebbal Flyover", "ORR North"],
    "Bellary Road 2": ["Bellary Road 1", "ORR North 1"],
    "ORR East 1": ["Old Madras Road", "Whitefield Road"],
    "ORR East 2": ["Sarjapur Road", "Hosur Road"],
    "ORR North 1": ["Bellary Road 1", "Tumkur Road"],
    "ORR North 2": ["Hennur Road", "Bellary Road 2"],
    "ORR West 1": ["Magadi Road", "Mysore Road"],
    "Old Madras Road": ["Whitefield Main Road", "ORR East"],
    "Hosur Road": ["Bannerghatta Road", "Electronics City Flyover"],
    "Bannerghatta Road": ["Kanakapura Road", "Hosur Road"],
    "Magadi Road": ["Tumkur Road", "Mysore Road"],
    "CBD 2": ["MG Road", "Residency Road"],
    "Non-corridor": ["Use alternate local roads", "Check live traffic"],
}
FALLBACK_ROUTES = ["Use alternate routes"]

# Officer bands (lowest, highest) for congestion level 0, 1 and 2.
PERSONNEL_BANDS = [(2, 5), (6, 12), (14, 28)]

# Names and barricade counts for congestion level 0, 1 and 2.
LEVEL_NAMES = ["Low", "Medium", "High"]
BARRICADES = [0, 2, 4]

# Alert messages, in the order they are listed.
ALERT_CLOSURE = "⚠️ Full road closure required"
ALERT_PLANNED = "📅 Planned — pre-deploy 2 hrs early"
ALERT_PEAK = "🕐 Peak hour — expect 2× congestion"
ALERT_WEEKEND = "📆 Weekend — higher civilian traffic"

# Stored thresholds (minutes) of a previously fitted model.
STORED_P33 = 37.07996302066667
STORED_P66 = 110.58377283033333

# Values that absent scoring-request keys take.
REQUEST_DEFAULTS = {
    "authenticated": "yes",
    "client_id": 1,
    "description": "",
    "gba_identifier": "none",
    "junction": "Unknown",
}


def _map_literal(d: dict) -> Column:
    items = []
    for k, v in d.items():
        items.append(F.lit(k))
        items.append(F.array(*[F.lit(x) for x in v]) if isinstance(v, list) else F.lit(v))
    return F.create_map(*items)


def severity(cause: Column) -> Column:
    """Severity of a normalised cause; unlisted causes are 2."""
    return F.coalesce(
        F.try_element_at(_map_literal(CAUSE_SEVERITY), cause), F.lit(DEFAULT_SEVERITY)
    ).cast("int")


def is_high_impact(cause: Column) -> Column:
    return F.coalesce(cause.isin(*HIGH_IMPACT_CAUSES), F.lit(False)).cast("int")


def diversion_routes(corridor: Column) -> Column:
    """Routes for a corridor, matched exactly; anything else gets the fallback."""
    return F.coalesce(
        F.try_element_at(_map_literal(DIVERSION_ROUTES), corridor),
        F.array(*[F.lit(x) for x in FALLBACK_ROUTES]),
    )


def personnel(level: Column, sev: Column) -> Column:
    """floor(min(max(lo * severity / 3, lo), hi)) with the band of the level."""
    lo = F.element_at(F.array(*[F.lit(b[0]) for b in PERSONNEL_BANDS]), level + 1)
    hi = F.element_at(F.array(*[F.lit(b[1]) for b in PERSONNEL_BANDS]), level + 1)
    raw = lo.cast("double") * (sev.cast("double") / F.lit(3.0))
    return F.floor(F.least(F.greatest(raw, lo.cast("double")), hi.cast("double"))).cast("int")


def level_name(level: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in LEVEL_NAMES]), level + 1)


def barricades(level: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in BARRICADES]), level + 1)


def alerts(closure: Column, event_type: Column, hour: Column, dow: Column) -> Column:
    """The alert messages whose condition holds, in fixed order."""
    return F.array_compact(
        F.array(
            F.when(F.coalesce(closure, F.lit(False)), F.lit(ALERT_CLOSURE)),
            F.when(F.coalesce(event_type == "planned", F.lit(False)), F.lit(ALERT_PLANNED)),
            F.when(
                F.coalesce(hour.between(7, 10) | hour.between(17, 21), F.lit(False)),
                F.lit(ALERT_PEAK),
            ),
            F.when(F.coalesce(dow >= 5, F.lit(False)), F.lit(ALERT_WEEKEND)),
        )
    )
