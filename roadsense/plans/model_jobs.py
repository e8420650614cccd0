"""Model jobs: train, evaluate, save, reload and score the congestion ensemble.

A model folder holds versions that never change once written, and a manifest that names
them. A version is added to the manifest when all of it is stored, so readers always see
a whole model and trainings that run at once never mix their files. Scoring jobs load
the newest version; where a table has no model yet, they train one first and keep it beside
the shared checkpoint folder, under a key of the table's files.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsense.functions import rules
from roadsense.operators import analytics, evaluation, features, feedback, labels, requests
from roadsense.operators.encoders import FEATURE_COLUMNS, FeatureState
from roadsense.operators.ensemble import MEMBER_SETTINGS, Ensemble, MemberSettings, assemble, fit_ensembles
from roadsense.operators.evaluation import PROBABILITY_COLUMNS
from roadsense.plans.incident_jobs import cleaned_incidents, incidents_path
from roadsense.plans.similarity_jobs import build_similarity_index
from roadsense.session import checkpoint_dir, cut_lineage, file_states, path_exists, scratch_path
from roadsense.sources.requests import read_table

KEEP = ["id", "target", "requires_road_closure"]
TEST_SHARE = 0.2
TEST_PART = 0


@dataclass
class ModelState:
    """All that scoring needs: thresholds, fitted feature lookups and the ensemble."""

    thresholds: labels.Thresholds
    feature_state: FeatureState
    ensemble: Ensemble

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """Blended class probabilities and level for cleaned incident-like rows."""
        return self.ensemble.predict(assemble(self.feature_state.transform(features.row_features(rows)), keep)).drop("features")

    def save(self, spark: SparkSession, folder: str) -> str:
        """Add a version to a model folder; returns the version's own folder."""
        version = uuid.uuid4().hex
        own = f"{folder}/versions/{version}"
        limits = [(self.thresholds.p33, self.thresholds.p66)]
        spark.createDataFrame(limits, "p33 double, p66 double").write.parquet(f"{own}/thresholds")
        order = list(enumerate(FEATURE_COLUMNS))
        spark.createDataFrame(order, "position int, feature string").write.parquet(f"{own}/feature_order")
        self.feature_state.save(f"{own}/features")
        self.ensemble.save(spark, f"{own}/ensemble")
        entry = [(version, datetime.now(UTC).isoformat())]
        spark.createDataFrame(entry, "version string, saved_at string").coalesce(1).write.mode("append").parquet(f"{folder}/manifest")
        return own

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ModelState":
        """The newest whole version in a model folder."""
        newest = spark.read.parquet(f"{folder}/manifest").orderBy(F.desc("saved_at"), "version").first()
        own = f"{folder}/versions/{newest['version']}"
        t = spark.read.parquet(f"{own}/thresholds").first()
        order = [r["feature"] for r in spark.read.parquet(f"{own}/feature_order").orderBy("position").collect()]
        if order != FEATURE_COLUMNS:
            raise ValueError("saved model uses a different feature order")
        return cls(
            labels.Thresholds(t["p33"], t["p66"]),
            FeatureState.load(spark, f"{own}/features"),
            Ensemble.load(spark, f"{own}/ensemble"),
        )


def training_data(lab: DataFrame, shares: tuple[float, ...] = (TEST_SHARE,)) -> tuple[FeatureState, DataFrame]:
    """Feature lookups fitted on labelled incidents, and their features with a stratified ``part``."""
    state = FeatureState.fit(lab)
    parts = evaluation.stratified_parts(lab.select("id", "target"), "id", "target", shares).select("id", "part")
    data = assemble(state.transform(features.row_features(lab)), KEEP)
    return state, cut_lineage(data.join(parts, "id"))


def _stored_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, labels.Thresholds]:
    """Labelled incidents; the cleaned rows are written once, for the thresholds and the many passes of a training."""
    return labels.labelled_incidents(cut_lineage(labels.valid_durations(cleaned_incidents(spark, data_dir))))


def _member_holdout(spark: SparkSession, data_dir: str, settings: MemberSettings) -> DataFrame:
    _, data = training_data(_stored_labels(spark, data_dir)[0])
    (member,) = fit_ensembles(data, [TEST_PART], [settings])
    return member.predict(data.where(F.col("part") == TEST_PART)).select("id", *PROBABILITY_COLUMNS)


def train_member_1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_holdout(spark, data_dir, MEMBER_SETTINGS[0])


def train_member_2(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_holdout(spark, data_dir, MEMBER_SETTINGS[1])


def train_member_3(spark: SparkSession, data_dir: str) -> DataFrame:
    return _member_holdout(spark, data_dir, MEMBER_SETTINGS[2])


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where every session finds the model of the incident table as it is now.

    Spark names a new checkpoint folder for each application; models lie beside them.
    The key covers the table's files, so changed data leads to a new model.
    """
    state = repr((data_dir.rstrip("/"), file_states(spark, incidents_path(data_dir))))
    shared = checkpoint_dir(spark).rpartition("/")[0]
    return f"{shared}/roadsense-models/{hashlib.sha1(state.encode()).hexdigest()[:16]}"


@dataclass
class Trained:
    state: ModelState
    holdout: DataFrame  # id, target, requires_road_closure and level of the test rows
    folder: str


def fit_and_save(
    spark: SparkSession, lab: DataFrame, t: labels.Thresholds, model_dir: str, settings=MEMBER_SETTINGS
) -> Trained:
    """Train on the training part and on all rows, and save the latter as the model's newest version.

    Both ensembles are boosted in the same jobs. The test rows' predictions, made by the
    first, are stored beside the model.
    """
    state, data = training_data(lab)
    tested, whole = fit_ensembles(data, [TEST_PART, None], settings)
    holdout = tested.predict(data.where(F.col("part") == TEST_PART)).select(*KEEP, "level")
    predictions = f"{model_dir}/holdout/{uuid.uuid4().hex}"
    holdout.write.parquet(predictions)
    model = ModelState(t, state, whole)
    folder = model.save(spark, model_dir)
    return Trained(model, spark.read.parquet(predictions), folder)


def _evaluation(lab: DataFrame, holdout: DataFrame, **counts) -> DataFrame:
    """One row with ``labelled_rows``, further counts over ``lab``, and the quality on the test rows."""
    metrics = evaluation.holdout_metrics(holdout, actual="target", predicted="level")
    total = lab.agg(F.count(F.lit(1)).alias("labelled_rows"), *(c.alias(name) for name, c in counts.items()))
    one = F.lit(0).alias("_one")
    return total.select("*", one).join(metrics.select("*", one), "_one").select(
        "labelled_rows", *counts, F.col("rows").alias("test_rows"), "macro_f1", "accuracy"
    )


def train_model(spark: SparkSession, data_dir: str, model_dir: str, settings=MEMBER_SETTINGS) -> DataFrame:
    """Hold-out evaluation, refit on all rows, save state and derived results.

    Returns one row: labelled_rows, test_rows, macro_f1, accuracy. The dashboard results
    and the similarity index are written beside the model's version.
    """
    lab, t = _stored_labels(spark, data_dir)
    trained = fit_and_save(spark, lab, t, model_dir, settings)
    for name, df in analytics.dashboard_bundle(lab).items():
        df.write.parquet(f"{trained.folder}/dashboard/{name}")
    build_similarity_index(lab, state=trained.state.feature_state).write.parquet(f"{trained.folder}/similarity_index")
    return _evaluation(lab, trained.holdout)


def train_congestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_model(spark, data_dir, default_model_dir(spark, data_dir))


def trained_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved model for ``data_dir``, training it first if needed."""
    model_dir = default_model_dir(spark, data_dir)
    if not path_exists(spark, f"{model_dir}/manifest"):
        fit_and_save(spark, *_stored_labels(spark, data_dir), model_dir)
    return model_dir


def holdout_metrics_without_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality on the test rows whose label the road closure does not give away."""
    _, data = training_data(_stored_labels(spark, data_dir)[0])
    (tested,) = fit_ensembles(data, [TEST_PART])
    open_rows = ~F.coalesce(F.col("requires_road_closure"), F.lit(False))
    pred = tested.predict(data.where((F.col("part") == TEST_PART) & open_rows))
    m = evaluation.holdout_metrics(pred, actual="target", predicted="level")
    return m.select(F.col("rows").alias("test_rows"), "accuracy", "macro_f1")


def save_and_reload_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the model in memory, reload it in a new session, score again."""
    lab, t = _stored_labels(spark, data_dir)
    folder = scratch_path(spark, "model")
    model = fit_and_save(spark, lab, t, folder).state
    before = model.score(lab, ["id"]).select("id", F.col("level").alias("level_before"), *PROBABILITY_COLUMNS)
    fresh = spark.newSession()
    reloaded = ModelState.load(fresh, folder)
    lab2, _ = labels.labelled_incidents(cleaned_incidents(fresh, data_dir), reloaded.thresholds)
    after = reloaded.score(lab2, ["id"]).select(
        "id", F.col("level").alias("level_after"), *[F.col(c).alias(f"{c}_after") for c in PROBABILITY_COLUMNS]
    )
    joined = before.join(after, "id").cache()
    differs = F.lit(False)
    for c in PROBABILITY_COLUMNS:
        differs = differs | (F.abs(F.col(c) - F.col(f"{c}_after")) > 1e-9)
    mismatched = joined.where(differs).count()
    if mismatched:
        raise ValueError(f"reloaded model gives different probabilities on {mismatched} incidents")
    return joined.select("id", "level_before", "level_after")


def score_requests(spark: SparkSession, validated: DataFrame, state: ModelState) -> DataFrame:
    """Predict and recommend for accepted, parsed requests."""
    parsed = requests.parse_requests(validated)
    keep = [
        "request_id", "event_cause", "event_type", "corridor", "police_station", "zone",
        "requires_road_closure", "written_hour", "written_dow",
    ]
    scored = state.score(parsed, keep)
    level = F.col("level")
    sev = rules.severity(F.col("event_cause"))
    pct = [F.round(F.col(c) * 100.0, 1) for c in PROBABILITY_COLUMNS]
    return scored.select(
        "request_id",
        level.alias("congestion_level"),
        rules.level_name(level).alias("congestion_label"),
        F.round(F.greatest(*[F.col(c) for c in PROBABILITY_COLUMNS]) * 100.0, 1).alias("confidence_pct"),
        rules.personnel(level, sev).alias("personnel_recommended"),
        rules.barricades(level).alias("barricades_recommended"),
        rules.diversion_routes(F.col("corridor")).alias("diversion_routes"),
        rules.alerts(
            F.col("requires_road_closure"), F.col("event_type"), F.col("written_hour"), F.col("written_dow")
        ).alias("alerts"),
        F.struct(pct[0].alias("low"), pct[1].alias("medium"), pct[2].alias("high")).alias("probabilities"),
        "corridor",
        "police_station",
        "zone",
    )


def score_requests_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, score and recommend; write rejections and recommendations."""
    out_dir = out_dir or scratch_path(spark, "scored-requests")
    state = ModelState.load(spark, trained_model_dir(spark, data_dir))
    validated = requests.validate_requests(read_table(spark, data_dir, "score_requests")).cache()
    validated.where(~F.col("accepted")).select("request_id", "received_at", "body", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/rejected")
    score_requests(spark, validated, state).write.mode("overwrite").parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def station_deployment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers and barricades that each police station needs for its open incidents."""
    state = ModelState.load(spark, trained_model_dir(spark, data_dir))
    still_open = cleaned_incidents(spark, data_dir).where("status = 'active' and actual_end is null")
    scored = state.score(still_open, ["police_station", "event_cause"])
    level = F.col("level")
    officers = rules.personnel(level, rules.severity(F.col("event_cause")))
    return scored.groupBy("police_station").agg(
        F.count(F.lit(1)).alias("open_incidents"),
        *(F.count_if(level == i).alias(name) for i, name in enumerate(("low", "medium", "high"))),
        F.sum(officers).cast("long").alias("officers"),
        F.sum(rules.barricades(level)).cast("long").alias("barricades"),
    )


def retrain_with_feedback(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the levels that officers confirmed, where an incident has one, and save the model.

    The latest feedback with a valid level counts. Features built from labels follow the
    confirmed levels too; the thresholds stay as fitted.
    """
    confirmed = feedback.confirmed_levels(read_table(spark, data_dir, "feedback_posts"))
    lab, t = _stored_labels(spark, data_dir)
    lab = lab.withColumnRenamed("target", "fitted").join(confirmed, "id", "left")
    lab = lab.withColumn("target", F.coalesce("confirmed", "fitted"))
    lab = cut_lineage(lab)
    trained = fit_and_save(spark, lab.drop("fitted", "confirmed"), t, model_dir or scratch_path(spark, "confirmed-model"))
    changed = F.count_if(F.col("confirmed") != F.col("fitted"))
    return _evaluation(lab, trained.holdout, confirmed_rows=F.count("confirmed"), changed_rows=changed)


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5, settings=MEMBER_SETTINGS) -> DataFrame:
    """Stratified k-fold macro F1 of the ensemble, all folds trained in the same jobs."""
    _, data = training_data(_stored_labels(spark, data_dir)[0], tuple((f + 1) / folds for f in range(folds - 1)))
    scored = None
    for fold, ensemble in enumerate(fit_ensembles(data, range(folds), settings)):
        pred = ensemble.predict(data.where(F.col("part") == fold)).select(F.col("part").alias("fold"), "target", "level")
        scored = pred if scored is None else scored.union(pred)
    metrics = evaluation.holdout_metrics(scored, ["fold"], actual="target", predicted="level")
    return metrics.select("fold", "rows", "macro_f1")


def leak_free_evaluation(spark: SparkSession, data_dir: str, settings=MEMBER_SETTINGS) -> DataFrame:
    """Thresholds, lookups and models fitted on the training part only."""
    lab, _ = labels.labelled_incidents(cleaned_incidents(spark, data_dir))
    split = evaluation.stratified_parts(lab, "id", "target", [TEST_SHARE]).drop("target")
    split = cut_lineage(split)
    train_rows = split.where(F.col("part") != TEST_PART)
    t = labels.fit_thresholds(train_rows)
    state = FeatureState.fit(labels.label(train_rows, t))
    data = assemble(state.transform(features.row_features(labels.label(split, t))), [*KEEP, "part"])
    data = cut_lineage(data)
    (tested,) = fit_ensembles(data, [TEST_PART], settings)
    m = evaluation.holdout_metrics(tested.predict(data.where(F.col("part") == TEST_PART)), actual="target", predicted="level")
    return m.select(
        F.lit(t.p33).alias("p33"), F.lit(t.p66).alias("p66"), F.col("rows").alias("test_rows"), "accuracy", "macro_f1"
    )


# Candidate settings searched for the first member: step sizes, depths and leaf sizes.
TUNE_CANDIDATES = tuple(
    replace(MEMBER_SETTINGS[0], step=step, depth=depth, min_leaf=least)
    for step in (0.01775, 0.05)
    for depth in (4, 6)
    for least in (20, 78)
)
TUNE_FIRST_ROUNDS = 40


def tune_member(spark: SparkSession, data_dir: str, candidates=TUNE_CANDIDATES) -> DataFrame:
    """Search settings by successive halving; one row for each candidate, the best one flagged.

    All candidates start with few rounds. The better half by macro F1 on the test rows goes
    on with twice as many, until one is left. A row has the rounds a candidate came to and
    its scores with them; the best row of all is flagged.
    """
    _, data = training_data(_stored_labels(spark, data_dir)[0])
    test = data.where(F.col("part") == TEST_PART)
    running, rounds, rows = list(enumerate(candidates)), TUNE_FIRST_ROUNDS, {}
    while running:
        scored = []
        settings = [replace(s, rounds=min(rounds, s.rounds)) for _, s in running]
        (together,) = fit_ensembles(data, [TEST_PART], settings)
        for (i, _), s, trees in zip(running, settings, together.trees):
            pred = Ensemble(together.cuts, [trees], [1.0]).predict(test)
            m = evaluation.holdout_metrics(pred, actual="target", predicted="level").first()
            rows[i] = (i, s.rounds, s.step, s.depth, s.row_sample, s.feature_sample, s.min_leaf, m["accuracy"], m["macro_f1"])
            scored.append((-m["macro_f1"], i))
        ahead = {i for _, i in sorted(scored)[: len(scored) // 2]}
        running, rounds = [(i, s) for i, s in running if i in ahead], rounds * 2
    best = max(rows.values(), key=lambda row: (row[-1], -row[0]))[0]
    return spark.createDataFrame(
        [rows[i] + (i == best,) for i in sorted(rows)],
        "candidate int, rounds int, step double, depth int, row_sample double, feature_sample double, "
        "min_leaf int, accuracy double, macro_f1 double, best boolean",
    )
