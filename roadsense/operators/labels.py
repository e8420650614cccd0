"""Congestion labels from clearing time.

Incidents with a positive clearing time are labelled Low (0), Medium (1) or
High (2) by two thresholds, the 0.33 and 0.66 quantiles of the clearing times;
an incident that needs a road closure is always High. The thresholds are two
numbers, so they are fitted once and then applied as literals, which lets the
labelling stay a plain projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsense.operators.quantiles import approx_quantiles, exact_quantiles

LOW_Q = 0.33
HIGH_Q = 0.66


@dataclass(frozen=True)
class Thresholds:
    p33: float
    p66: float


def valid_durations(cleaned: DataFrame) -> DataFrame:
    """Incidents whose clearing time is known and strictly positive."""
    return cleaned.where(F.col("duration_mins") > 0)


def threshold_frame(valid: DataFrame, exact: bool = True) -> DataFrame:
    """One row ``(p33, p66)`` over the clearing times of ``valid``."""
    fit = exact_quantiles if exact else approx_quantiles
    return fit(valid, "duration_mins", [LOW_Q, HIGH_Q], ["p33", "p66"])


def fit_thresholds(valid: DataFrame, exact: bool = True) -> Thresholds:
    """Both thresholds; NaN where no incident has a clearing time, and so none gets a label."""
    row = threshold_frame(valid, exact).first()
    if row is None or row["p33"] is None:
        return Thresholds(float("nan"), float("nan"))
    return Thresholds(float(row["p33"]), float(row["p66"]))


def label_column(duration: Column, closure: Column, t: Thresholds) -> Column:
    """0 up to p33, 1 up to p66, else 2; a road closure forces 2."""
    by_time = (
        F.when(duration <= F.lit(t.p33), F.lit(0))
        .when(duration <= F.lit(t.p66), F.lit(1))
        .otherwise(F.lit(2))
    )
    return F.when(F.coalesce(closure, F.lit(False)), F.lit(2)).otherwise(by_time).cast("int")


def label(valid: DataFrame, t: Thresholds) -> DataFrame:
    """Add ``target`` to rows of ``valid_durations``."""
    return valid.withColumn(
        "target", label_column(F.col("duration_mins"), F.col("requires_road_closure"), t)
    )


def labelled_incidents(cleaned: DataFrame, t: Thresholds | None = None) -> tuple[DataFrame, Thresholds]:
    """Label the cleaned table, fitting thresholds unless ``t`` is given."""
    valid = valid_durations(cleaned)
    t = t or fit_thresholds(valid)
    return label(valid, t), t


def class_distribution(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("target").agg(F.count(F.lit(1)).alias("count")).orderBy("target")
