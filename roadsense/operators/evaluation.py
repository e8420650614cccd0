"""Blending, prediction and quality metrics for three-class classifiers.

Metrics are computed from confusion counts: one partial aggregation collapses
the cases to at most (classes x classes) rows per group, and every metric is
derived from those few rows, so the cost is one pass over the cases however
many there are. The weight grid search explodes each case over the grid and
aggregates once, rather than re-reading the cases per weight triple.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadsense.session import broadcast_if_small, cut_lineage

CLASS_NAMES = ["Low", "Medium", "High"]
VOTE_WEIGHTS = (0.3, 0.4, 0.3)
PROBABILITY_COLUMNS = ["p_low", "p_medium", "p_high"]


def blend(members: Sequence[Column], weights: Sequence) -> Column:
    """Weighted sum of member probability arrays, element by element."""
    def scaled(m: Column, wc: Column) -> Column:
        return F.transform(m, lambda x: x * wc)

    out = None
    for m, w in zip(members, weights):
        term = scaled(m, w if isinstance(w, Column) else F.lit(float(w)))
        out = term if out is None else F.zip_with(out, term, lambda a, b: a + b)
    return out


def soft_vote(df: DataFrame, key: str, member_cols: Sequence[str], weights: Sequence[float] = VOTE_WEIGHTS) -> DataFrame:
    p = blend([F.col(c) for c in member_cols], weights)
    return df.select(key, *[p[i].alias(n) for i, n in enumerate(PROBABILITY_COLUMNS)])


def argmax_class(probs: Column, digits: int = 12) -> Column:
    """Index of the largest probability after rounding; ties go to the lowest."""
    r = F.transform(probs, lambda x: F.round(x, digits))
    return (F.array_position(r, F.array_max(r)) - 1).cast("int")


def predict_class(blended: DataFrame, key: str) -> DataFrame:
    probs = F.array(*[F.col(c) for c in PROBABILITY_COLUMNS])
    return blended.select(key, argmax_class(probs).alias("predicted"))


def prediction_confidence(blended: DataFrame, key: str) -> DataFrame:
    pct = [F.round(F.col(c) * 100.0, 1) for c in PROBABILITY_COLUMNS]
    return blended.select(
        key,
        F.round(F.greatest(*[F.col(c) for c in PROBABILITY_COLUMNS]) * 100.0, 1).alias("confidence_pct"),
        F.struct(pct[0].alias("low"), pct[1].alias("medium"), pct[2].alias("high")).alias("probabilities"),
    )


def confusion(cases: DataFrame, group_cols: Sequence[str] = (), actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    return cases.groupBy(*group_cols, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def per_class(conf: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and class: tp, actual count (support), predicted count, P, R, F1."""
    g = list(group_cols)
    act = conf.groupBy(*g, F.col("actual").alias("cls")).agg(F.sum("n").alias("support"))
    pred = conf.groupBy(*g, F.col("predicted").alias("cls")).agg(F.sum("n").alias("pred"))
    tp = conf.where(F.col("actual") == F.col("predicted")).groupBy(*g, F.col("actual").alias("cls")).agg(
        F.sum("n").alias("tp")
    )
    k = [*g, "cls"]
    out = act.join(pred, k, "full_outer").join(tp, k, "left").fillna(0, ["support", "pred", "tp"])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    out = out.withColumns({"precision": p, "recall": r})
    f1 = F.coalesce(
        F.try_divide(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    return out.withColumn("f1", f1)


def holdout_metrics(cases: DataFrame, group_cols: Sequence[str] = (), actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """``rows``, ``accuracy`` and ``macro_f1`` (classes seen as actual or predicted)."""
    g = list(group_cols)
    pc = per_class(confusion(cases, g, actual, predicted), g)
    agg = [
        F.sum("support").cast("long").alias("rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
    ]
    return pc.groupBy(*g).agg(*agg) if g else pc.agg(*agg)


def majority_macro_f1(cases: DataFrame, actual: str = "actual") -> float:
    """Macro F1 of always predicting the most frequent actual class."""
    counts = cases.groupBy(actual).count().orderBy(F.desc("count"), actual).limit(1).first()
    if counts is None:
        return 0.0
    base = cases.select(F.col(actual).alias("actual"), F.lit(counts[actual]).alias("predicted"))
    return float(holdout_metrics(base).first()["macro_f1"])


def classification_report(cases: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1, support per class, plus macro and weighted means."""
    spark = cases.sparkSession
    classes = spark.createDataFrame([(i, n) for i, n in enumerate(CLASS_NAMES)], "cls int, label string")
    pc = per_class(confusion(cases, (), actual, predicted))
    rows = classes.join(pc, "cls", "left").fillna(0.0, ["precision", "recall", "f1"]).fillna(0, ["support"])
    rows = rows.select("cls", "label", "precision", "recall", "f1", F.col("support").cast("long").alias("support"))
    tot = F.sum("support")
    macro = rows.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        tot.alias("support"),
    )

    def w(c: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), tot), F.lit(0.0))

    weighted = rows.agg(
        F.lit("weighted avg").alias("label"),
        w("precision").alias("precision"),
        w("recall").alias("recall"),
        w("f1").alias("f1"),
        tot.alias("support"),
    )
    return rows.drop("cls").unionByName(macro).unionByName(weighted)


def weight_grid(step: float = 0.1) -> list[tuple[float, float, float]]:
    """All (w1, w2, w3) on multiples of ``step`` in [0, 1] summing to 1."""
    k = round(1 / step)
    return [(i / k, j / k, (k - i - j) / k) for i in range(k + 1) for j in range(k + 1 - i)]


def blend_weight_search(cases: DataFrame, member_cols: Sequence[str], actual: str = "actual", step: float = 0.1) -> DataFrame:
    """Accuracy and macro F1 of the blended prediction for every weight triple."""
    grid = F.array(
        *[F.struct(F.lit(a).alias("w1"), F.lit(b).alias("w2"), F.lit(c).alias("w3")) for a, b, c in weight_grid(step)]
    )
    exploded = cases.select(F.col(actual).alias("actual"), *member_cols, F.explode(grid).alias("w")).select(
        "actual", *member_cols, "w.*"
    )
    probs = blend([F.col(c) for c in member_cols], [F.col("w1"), F.col("w2"), F.col("w3")])
    scored = exploded.select("w1", "w2", "w3", "actual", argmax_class(probs).alias("predicted"))
    return holdout_metrics(scored, ["w1", "w2", "w3"]).select("w1", "w2", "w3", "accuracy", "macro_f1")


def stratified_parts(labelled: DataFrame, key: str, label: str, shares: Sequence[float], seed: int = 42) -> DataFrame:
    """Add ``part``: 0 up to the first of the rising ``shares`` of each class, 1 up to the next, and so on.

    Rows stand in the order of a seeded hash of their key within their class, so each
    class's counts are exact and do not depend on partitioning. Counts for each
    beginning of the hash tell where a part ends; only rows with that beginning
    are put in order, and no other column is shuffled.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = labelled.select(F.col(label).alias("_c"), F.col(key).alias("_k"), h.alias("_h"), F.shiftright(h, 48).alias("_b"))
    counts = rows.groupBy("_c", "_b").agg(F.count(F.lit(1)).alias("_n"))
    one_class = Window.partitionBy("_c")
    counts = cut_lineage(
        counts.withColumns({"_to": F.sum("_n").over(one_class.orderBy("_b")), "_all": F.sum("_n").over(one_class)})
    )
    ends = F.array(*(F.round(F.col("_all") * F.lit(share)).cast("long") for share in shares))
    edges = counts.select("_c", "_b", (F.col("_to") - F.col("_n")).alias("_from"), "_to", F.posexplode(ends).alias("_part", "_end"))
    edges = edges.where("_from < _end and _end <= _to")
    place = F.row_number().over(Window.partitionBy("_c", "_part").orderBy("_h", "_k"))
    last = rows.join(broadcast_if_small(edges), ["_c", "_b"]).withColumn("_i", place).where("_i = _end - _from")
    bounds = last.groupBy("_c").agg(F.collect_list(F.struct("_h", "_k")).alias("_bounds"))
    # A part that ends before the first row has no last row, but counts as passed.
    passed = counts.select("_c", F.size(F.filter(ends, lambda end: end == 0)).alias("_none")).distinct()
    bounds = passed.join(bounds, "_c", "left").withColumnRenamed("_c", label)
    own = F.struct(h.alias("_h"), F.col(key).alias("_k"))
    beyond = F.when(F.col("_bounds").isNull(), 0).otherwise(F.size(F.filter("_bounds", lambda last: own > last)))
    return (
        labelled.join(broadcast_if_small(bounds), label)
        .withColumn("part", (F.col("_none") + beyond).cast("int"))
        .drop("_none", "_bounds")
    )


def stratified_split(labelled: DataFrame, key: str = "id", label: str = "target", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Assign each row to 'train' or 'test' in ``split``, keeping each class's share exactly."""
    parts = stratified_parts(labelled, key, label, [test_share], seed)
    return parts.withColumn("split", F.when(F.col("part") == 0, F.lit("test")).otherwise(F.lit("train"))).drop("part")


def class_weights(labelled: DataFrame, label: str = "target") -> DataFrame:
    """Per class: count and the balanced weight n / (3 * count)."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    one = F.lit(0).alias("_one")
    return counts.select("*", one).join(total.select("*", one), "_one").select(
        label, "count", (F.col("_total") / (3.0 * F.col("count"))).alias("weight")
    )
