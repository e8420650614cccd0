import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsense.operators.quantiles import approx_quantiles, exact_quantiles


def _numpy_quantile(vals, q):
    v = np.sort(np.asarray(vals, dtype=float))
    pos = q * (len(v) - 1)
    lo = int(np.floor(pos))
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_exact_quantiles_match_sorting(spark):
    rng = np.random.default_rng(7)
    rows = [("hot", float(x)) for x in rng.exponential(50, 3000)]
    rows += [("cold", float(x)) for x in rng.normal(10, 3, 7)]
    rows += [("half", 30.0)] * 500 + [("half", float(x)) for x in rng.exponential(50, 500)]
    rows += [("one", 5.0), ("dup", 2.0), ("dup", 2.0), ("dup", 9.0)]
    rows += [("hot", None), ("hot", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {
        r["g"]: (r["a"], r["b"])
        for r in exact_quantiles(df, "v", [0.33, 0.66], ["a", "b"], ["g"]).collect()
    }
    for g in ("hot", "cold", "half", "one", "dup"):
        vals = [v for k, v in rows if k == g and v is not None and not np.isnan(v)]
        assert got[g][0] == pytest.approx(_numpy_quantile(vals, 0.33), rel=1e-12)
        assert got[g][1] == pytest.approx(_numpy_quantile(vals, 0.66), rel=1e-12)


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(i),) for i in range(101)], "v double")
    r = exact_quantiles(df, "v", [0.5, 0.33], ["m", "p"]).first()
    assert r["m"] == 50.0
    assert r["p"] == pytest.approx(33.0)
    assert exact_quantiles(df.where("v < 0"), "v", [0.5], ["m"]).count() == 0


def test_approx_quantiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.lognormal(3, 1, 20000)
    df = spark.createDataFrame([(float(x),) for x in vals], "v double")
    r = approx_quantiles(df, "v", [0.33, 0.66], ["a", "b"]).first()
    n = len(vals)
    for q, got in ((0.33, r["a"]), (0.66, r["b"])):
        assert got in set(vals)
        assert (vals < got).sum() <= (q + 0.01) * n
        assert (vals <= got).sum() >= (q - 0.01) * n
