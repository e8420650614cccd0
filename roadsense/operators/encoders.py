"""Fitted features: category codes and group statistics, fitted then looked up.

Fitting aggregates the labelled incidents once per kind of statistic: one pass
for counts and class shares over all single-key columns (rows unpivoted to
``(column_name, value)``), one exact-median pass over cause and corridor, one
over the (cause, priority) pair, and one numbering of distinct values for the
codes. The results are small keyed tables whose size follows the number of
distinct category values, not the number of incidents. Applying them is a
left join per category column; each table is broadcast only after its row
count is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.operators.quantiles import exact_quantiles
from roadsense.operators.ranking import row_index
from roadsense.session import broadcast_if_small, cut_lineage

# Category columns coded by sorted position; a null is coded as this token.
CODED_COLUMNS = [
    "event_cause",
    "corridor",
    "zone",
    "police_station",
    "event_type",
    "priority",
    "veh_type",
    "junction",
    "gba_identifier",
]
NULL_TOKEN = "unknown"

MEDIAN_COLUMNS = ["event_cause", "corridor"]
LOAD_COLUMNS = ["zone", "corridor", "police_station"]
HIGH_RATE_COLUMNS = ["zone", "police_station", "corridor", "gba_identifier"]
CLASS_RATE_COLUMNS = ["event_cause"]

# Values used for a category value that was not seen when fitting.
UNSEEN_MEDIAN_MINS = 60.0
UNSEEN_LOAD = 10
UNSEEN_HIGH_RATE = 0.33
UNSEEN_CLASS_RATE = 1.0 / 3.0

# The 63 model features, in model order.
FEATURE_COLUMNS = [
    "hour", "dow", "month", "is_weekend", "is_night", "is_morning_peak", "is_evening_peak",
    "hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "severity", "road_cl", "is_planned", "is_major_corridor", "priority_h",
    "has_end_dt", "has_police", "has_citizen", "is_high_impact",
    "is_authenticated", "has_kgid", "has_cargo", "has_end_addr",
    "has_junction", "has_endpoint", "desc_len_log", "has_veh_no", "is_client2",
    "gba_enc", "gba_high_rate",
    "sev_x_road", "sev_x_peak", "corr_x_sev", "pri_x_sev", "wknd_x_sev",
    "road_x_peak", "auth_x_sev", "endpoint_x_sev",
    "log_cause_med", "log_corr_med", "log_cp_med",
    "log_zone_load", "log_corr_load", "log_ps_load",
    "cause_cls0", "cause_cls1", "cause_cls2",
    "zone_high_rate", "ps_high_rate", "corr_high_rate",
    "latitude", "longitude",
    "event_cause_enc", "corridor_enc", "zone_enc", "police_station_enc",
    "event_type_enc", "priority_enc", "veh_type_enc", "junction_enc",
]

# Short names used in feature columns for each category column.
SHORT = {
    "event_cause": "cause",
    "corridor": "corr",
    "zone": "zone",
    "police_station": "ps",
    "gba_identifier": "gba",
}

def unpivot(df: DataFrame, columns: list[str], extra: list[str], null_token: str | None = None) -> DataFrame:
    """Rows ``(column_name, value, *extra)`` for each of ``columns``."""
    pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.coalesce(F.col(c), F.lit(null_token)) if null_token else F.col(c)).alias("value"),
        )
        for c in columns
    ]
    return df.select(*extra, F.explode(F.array(*pairs)).alias("_kv")).select(
        "_kv.column_name", "_kv.value", *extra
    )


def fit_codes(labelled: DataFrame) -> DataFrame:
    """``(column_name, value, code)``: 0-based position in code-point order."""
    distinct = unpivot(labelled, CODED_COLUMNS, [], NULL_TOKEN).distinct()
    coded = row_index(distinct, ["column_name"], ["value"], out="code")
    return coded.select("column_name", "value", F.col("code").cast("int").alias("code"))


def fit_group_stats(labelled: DataFrame) -> DataFrame:
    """Counts and class shares per ``(column_name, value)`` in one aggregation."""
    cols = sorted(set(LOAD_COLUMNS + HIGH_RATE_COLUMNS + CLASS_RATE_COLUMNS))
    long = unpivot(labelled, cols, ["id", "target"])
    t = F.col("target")
    return long.groupBy("column_name", "value").agg(
        F.count("id").alias("load"),
        F.avg((t == 2).cast("double")).alias("high_rate"),
        F.avg((t == 0).cast("double")).alias("cls0"),
        F.avg((t == 1).cast("double")).alias("cls1"),
        F.avg((t == 2).cast("double")).alias("cls2"),
    )


def fit_loads(incidents: DataFrame) -> DataFrame:
    """Incidents per zone, corridor and police station."""
    return unpivot(incidents, LOAD_COLUMNS, ["id"]).groupBy("column_name", "value").agg(F.count("id").alias("load"))


def fit_medians(labelled: DataFrame) -> DataFrame:
    """Exact median clearing time per cause and per corridor."""
    long = unpivot(labelled, MEDIAN_COLUMNS, ["duration_mins"])
    return exact_quantiles(long, "duration_mins", [0.5], ["median_mins"], ["column_name", "value"])


def fit_pair_medians(labelled: DataFrame) -> DataFrame:
    """Exact median clearing time per (cause, priority)."""
    return exact_quantiles(
        labelled, "duration_mins", [0.5], ["median_mins"], ["event_cause", "priority"]
    )


@dataclass
class FeatureState:
    """Fitted lookup tables that turn cleaned rows into model features."""

    codes: DataFrame
    stats: DataFrame
    medians: DataFrame
    pair_medians: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "FeatureState":
        """Fit all lookups; the few columns that they need are worked out once and kept meanwhile."""
        needed = labelled.select("id", "target", "duration_mins", *CODED_COLUMNS).persist()
        state = cls(
            codes=cut_lineage(fit_codes(needed)),
            stats=cut_lineage(fit_group_stats(needed)),
            medians=cut_lineage(fit_medians(needed)),
            pair_medians=cut_lineage(fit_pair_medians(needed)),
        )
        needed.unpersist()
        return state

    def save(self, folder: str) -> None:
        for name in ("codes", "stats", "medians", "pair_medians"):
            getattr(self, name).write.mode("overwrite").parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureState":
        return cls(
            **{
                n: spark.read.parquet(f"{folder}/{n}").cache()
                for n in ("codes", "stats", "medians", "pair_medians")
            }
        )

    def lookups(self) -> dict[str, DataFrame]:
        """Per-column lookup tables, built, cached and size-checked once."""
        if getattr(self, "_lookups", None) is None:
            self._lookups = self._build_lookups()
        return self._lookups

    def _build_lookups(self) -> dict[str, DataFrame]:
        stat_cols = ("load", "high_rate", "cls0", "cls1", "cls2", "median_mins")
        out = {}
        for c in CODED_COLUMNS:
            codes = self.codes.where(F.col("column_name") == c).select("value", "code")
            lut = codes
            if c in SHORT:
                stat = self.stats.where(F.col("column_name") == c).select(
                    "value", "load", "high_rate", "cls0", "cls1", "cls2"
                )
                med = self.medians.where(F.col("column_name") == c).select("value", "median_mins")
                lut = codes.join(stat, "value", "full_outer").join(med, "value", "full_outer")
            s = SHORT.get(c, c)
            lut = lut.select(
                F.col("value").alias("_k"),
                F.col("code").alias(f"_{s}_code"),
                *[F.col(x).alias(f"_{s}_{x}") for x in stat_cols if x in lut.columns],
            )
            out[c] = broadcast_if_small(lut.cache())
        pair = self.pair_medians.select(
            F.col("event_cause").alias("_pc"), F.col("priority").alias("_pp"), F.col("median_mins").alias("_cp_med")
        )
        out["_pair"] = broadcast_if_small(pair.cache())
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the code and statistic features to rows with row features.

        One left join per category column against a lookup holding that
        column's code and statistics, plus one for the (cause, priority) pair.
        """
        luts = self.lookups()
        for c in CODED_COLUMNS:
            key = F.coalesce(F.col(c), F.lit(NULL_TOKEN))
            df = df.join(luts[c], key == F.col("_k"), "left").drop("_k")
        df = df.join(
            luts["_pair"],
            (F.col("event_cause") == F.col("_pc")) & (F.col("priority") == F.col("_pp")),
            "left",
        ).drop("_pc", "_pp")

        def log1p_or(col: str, default: float):
            return F.log1p(F.coalesce(F.col(col).cast("double"), F.lit(float(default))))

        out = {
            "log_cause_med": log1p_or("_cause_median_mins", UNSEEN_MEDIAN_MINS),
            "log_corr_med": log1p_or("_corr_median_mins", UNSEEN_MEDIAN_MINS),
            "log_cp_med": log1p_or("_cp_med", UNSEEN_MEDIAN_MINS),
            "log_zone_load": log1p_or("_zone_load", UNSEEN_LOAD),
            "log_corr_load": log1p_or("_corr_load", UNSEEN_LOAD),
            "log_ps_load": log1p_or("_ps_load", UNSEEN_LOAD),
            "cause_cls0": F.coalesce(F.col("_cause_cls0"), F.lit(UNSEEN_CLASS_RATE)),
            "cause_cls1": F.coalesce(F.col("_cause_cls1"), F.lit(UNSEEN_CLASS_RATE)),
            "cause_cls2": F.coalesce(F.col("_cause_cls2"), F.lit(UNSEEN_CLASS_RATE)),
            "zone_high_rate": F.coalesce(F.col("_zone_high_rate"), F.lit(UNSEEN_HIGH_RATE)),
            "ps_high_rate": F.coalesce(F.col("_ps_high_rate"), F.lit(UNSEEN_HIGH_RATE)),
            "corr_high_rate": F.coalesce(F.col("_corr_high_rate"), F.lit(UNSEEN_HIGH_RATE)),
            "gba_high_rate": F.coalesce(F.col("_gba_high_rate"), F.lit(UNSEEN_HIGH_RATE)),
        }
        for c in CODED_COLUMNS:
            name = "gba_enc" if c == "gba_identifier" else f"{c}_enc"
            out[name] = F.coalesce(F.col(f"_{SHORT.get(c, c)}_code"), F.lit(0))
        df = df.withColumns(out)
        return df.drop(*[c for c in df.columns if c.startswith("_")])


def feature_columns_filled() -> list:
    """The 63 features as doubles in model order, nulls and NaN as 0."""
    return [
        F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0)).alias(c)
        for c in FEATURE_COLUMNS
    ]

