"""Outbreak model training, evaluation, batch scoring and the model store."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicgrid.functions.columns import outbreak_band, round_half_even, table_stat
from civicgrid.operators import metrics as MX
from civicgrid.operators import outbreak_models as OM
from civicgrid.operators import outbreak_panel as O
from civicgrid.operators import store
from civicgrid.session import ensure_checkpoint_dir, materialize, write_table
from civicgrid.plans.signals import OUTBREAK_CLASS_WEIGHTS_SQL
from civicgrid.sources.sinks import write_csv
from civicgrid.sources.tables import Tables

KEY = ["district_norm", "week_start"]
CANDIDATES = ["random_forest", "boosting"]


class OutbreakTraining:
    """Panel, split and the two candidate models, fitted once per folder."""

    def __init__(self, spark: SparkSession, root: str):
        t = Tables(spark, root)
        sig = O.WeeklySignals(t.health, t.env, t.requests, t.safety)
        self.panel = O.weekly_panel(sig, t.population)
        if self.panel.select("district_norm").limit(1).isEmpty():
            raise ValueError("no district of the weekly signals appears in the population table")
        self.features = O.training_features(self.panel)
        self.split = materialize(O.time_split(self.features))
        self.train = self.split.where(F.col("split") == "train")
        self.test = self.split.where(F.col("split") == "test")
        self._models: dict[str, PipelineModel] = {}

    def model(self, name: str) -> PipelineModel:
        if name not in self._models:
            self._models[name] = OM.fit_forest(self.train) if name == "random_forest" else OM.fit_boosting(self.train)
        return self._models[name]

    def test_scores(self, name: str) -> DataFrame:
        scored = OM.class1_probability(self.model(name), self.test.select(*KEY, *O.MODEL_FEATURES, O.LABEL))
        return scored.select(*KEY, F.col(O.LABEL).cast("int").alias("label"), "p")

    @cached_property
    def evaluation(self) -> DataFrame:
        rows = None
        n_train = self.train.count()
        n_test = self.test.count()
        for name in CANDIDATES:
            scored = materialize(self.test_scores(name))
            m = MX.ranking_metrics(scored)
            f1 = MX.classification_report(scored).where(F.col("row_label") == "1").select("f1")
            r = m.select(
                F.lit(name).alias("model"), "roc_auc", "average_precision", "brier"
            ).withColumn("f1", F.lit(f1.first()["f1"]))
            rows = r if rows is None else rows.unionByName(r)
        rows = rows.withColumns({"n_train": F.lit(n_train).cast("bigint"), "n_test": F.lit(n_test).cast("bigint")})
        return materialize(rows)

    def selected(self) -> str:
        ev = self.evaluation.collect()
        best = None
        for name in CANDIDATES:
            r = next(x for x in ev if x["model"] == name)
            ap = r["average_precision"] if r["average_precision"] is not None else -1.0
            if best is None or ap > best[1]:
                best = (name, ap)
        return best[0]


def model_dir(spark: SparkSession, root: str) -> str:
    """Default model location for a warehouse folder, under the checkpoint root."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/models/outbreak-{tag}"


def train_and_save(spark: SparkSession, root: str, out_dir: str | None = None) -> dict:
    """Train both candidates, keep the one with the best test average precision,
    save it with its imputer, and export the weekly panel as CSV."""
    return save_selected(spark, OutbreakTraining(spark, root), out_dir or model_dir(spark, root))


def save_selected(spark: SparkSession, tr: OutbreakTraining, path: str) -> dict:
    """Save the better candidate of ``tr`` and its weekly panel under ``path``."""
    best = tr.selected()
    tr.model(best).write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(best,)], "model string").coalesce(1).write.mode("overwrite").json(f"{path}/selected")
    write_csv(tr.panel.select(*O.PANEL_COLUMNS), f"{path}/weekly_panel_csv")
    return {"model": best, "path": path}


def load_model(spark: SparkSession, root: str, path: str | None = None) -> PipelineModel:
    """The saved outbreak model, training and saving it first when absent."""
    path = path or model_dir(spark, root)
    try:
        spark.read.text(f"{path}/selected").schema
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        train_and_save(spark, root, path)
    return PipelineModel.load(f"{path}/model")


def outbreak_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights and the boosting positive weight of the training split."""
    return OM.class_weights(OutbreakTraining(spark, root).train)


def outbreak_forest(spark: SparkSession, root: str) -> DataFrame:
    """Test-split class-1 probabilities of the balanced random forest."""
    return OutbreakTraining(spark, root).test_scores("random_forest")


def outbreak_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Test-split class-1 probabilities of the positively weighted boosted trees."""
    return OutbreakTraining(spark, root).test_scores("boosting")


def _calibration_split(tr: OutbreakTraining):
    n = tr.train.count()
    return OM.latest_rows(tr.train, max(1, n // 10))


def outbreak_svm(spark: SparkSession, root: str) -> DataFrame:
    """Test-split probabilities of the calibrated kernel support-vector classifier."""
    tr = OutbreakTraining(spark, root)
    fit_rows, cal_rows = _calibration_split(tr)
    svm = OM.KernelSVM().fit(fit_rows)
    cal = OM.Calibrator(margins=True).fit(svm.margin(cal_rows))
    test = cal.apply(svm.margin(tr.test.select(*KEY, *O.MODEL_FEATURES, O.LABEL)))
    return test.select(*KEY, F.col(O.LABEL).cast("int").alias("label"), "p")


def outbreak_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Sigmoid calibration of the forest's scores on the latest tenth of training rows."""
    tr = OutbreakTraining(spark, root)
    fit_rows, cal_rows = _calibration_split(tr)
    model = OM.fit_forest(fit_rows)
    cal = OM.Calibrator().fit(OM.class1_probability(model, cal_rows, "raw_score"))
    test = OM.class1_probability(model, tr.test.select(*KEY, *O.MODEL_FEATURES, O.LABEL), "raw_score")
    return cal.apply(test).select(*KEY, "raw_score", "p", F.lit(cal.calibrated).alias("calibrated"))


def _selected_scores(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    tr = OutbreakTraining(spark, root)
    best = tr.selected()
    return best, materialize(tr.test_scores(best))


def outbreak_ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC, average precision and Brier score of the selected model on the test split."""
    best, scored = _selected_scores(spark, root)
    return MX.ranking_metrics(scored).select(F.lit(best).alias("model"), "*")


def outbreak_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the selected model."""
    _, scored = _selected_scores(spark, root)
    return MX.classification_report(scored)


def outbreak_recall_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Share of test positives in the top tenth of the selected model's scores."""
    _, scored = _selected_scores(spark, root)
    return MX.recall_at_k(scored, order=KEY)


def outbreak_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The ten most important features of the fitted forest."""
    pairs = OM.feature_importance(OutbreakTraining(spark, root).model("random_forest"), 10)
    return spark.createDataFrame(
        [(i + 1, f, v) for i, (f, v) in enumerate(pairs)], "rank int, feature string, importance double"
    )


def outbreak_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Both candidates' test metrics and which one is selected.

    That one is saved for scoring, and the weekly panel as CSV beside it, in
    the folder's ``model_dir``.
    """
    tr = OutbreakTraining(spark, root)
    best = save_selected(spark, tr, model_dir(spark, root))["model"]
    return tr.evaluation.select(
        "model", "roc_auc", "average_precision", "brier", "f1", "n_train", "n_test",
        (F.col("model") == best).alias("selected"),
    )


def outbreak_notebook_training(spark: SparkSession, root: str) -> DataFrame:
    """Forest (no depth limit), boosting and kernel SVM, each sigmoid-calibrated,
    on a continuous weekly calendar; the best test ROC AUC is selected.

    That model is saved as ``notebook`` in the folder's ``model_dir``, unless
    the training rows hold one class only and there is nothing to fit.
    """
    t = Tables(spark, root)
    sig = O.WeeklySignals(t.health, t.env, t.requests, t.safety)
    weeks = sig.keys().agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    calendar = weeks.select(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS")).alias("w")).first()["w"]
    week_arr = F.array(*[F.lit(d) for d in calendar])
    panel = O.weekly_panel(sig, t.population, weeks=week_arr)
    split = materialize(O.time_split(O.training_features(panel)))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    n = train.count()
    fit_rows, cal_rows = OM.latest_rows(train, max(1, n // 10))
    test_x = test.select(*KEY, *O.MODEL_FEATURES, O.LABEL)
    results, fitted = [], {}
    classes = fit_rows.agg(F.count_distinct(O.LABEL)).first()[0]
    for name in ["random_forest", "boosting", "svm"]:
        if classes < 2:
            # A training window with one class cannot separate anything: every
            # candidate scores the training positive share.
            share = fit_rows.agg(F.avg(O.LABEL)).first()[0] or 0.0
            scored = test_x.withColumn("p", F.lit(float(share)))
        else:
            if name == "svm":
                model = OM.KernelSVM().fit(fit_rows)
                cal = OM.Calibrator(margins=True).fit(model.margin(cal_rows))
            else:
                model = OM.fit_forest(fit_rows, max_depth=30) if name == "random_forest" else OM.fit_boosting(fit_rows)
                cal = OM.Calibrator().fit(OM.class1_probability(model, cal_rows, "raw_score"))
            fitted[name] = OM.CalibratedModel(model, cal)
            scored = fitted[name].score(test_x)
        scored = materialize(scored.select(*KEY, F.col(O.LABEL).cast("int").alias("label"), "p"))
        m = MX.ranking_metrics(scored).first()
        r = MX.recall_at_k(scored, order=KEY).first()["recall_at_k"]
        results.append((name, m["roc_auc"], m["average_precision"], m["brier"], r))
    best = None
    for row in results:
        auc = row[1] if row[1] is not None else -1.0
        if best is None or auc > best[1]:
            best = (row[0], auc)
    if fitted:
        fitted[best[0]].save(f"{model_dir(spark, root)}/notebook")
    return spark.createDataFrame(
        [(*r, r[0] == best[0]) for r in results],
        "model string, roc_auc double, average_precision double, brier double, recall_at_k double, selected boolean",
    )


def scoring_features(health: DataFrame, env: DataFrame, population: DataFrame) -> DataFrame:
    """The latest week of every population district, on filled values where it has none of its own.

    The weeks are those of the health reports. A district is left out only if
    a feature is missing from the whole grid.
    """
    weekly = write_table(O.health_weekly(health), "health-weeks")
    people = O.population_dedupe(population)
    weeks = table_stat(weekly, F.sort_array(F.collect_set("week_start")))
    panel = (
        people.select("district_norm", *O.POPULATION_FIELDS, F.explode(weeks).alias("week_start"))
        .join(weekly, KEY, "left").join(O.env_weekly(env), KEY, "left")
        .withColumn("outbreak_count", F.coalesce("outbreak_count", F.lit(0)))
    )
    filled = O.fill_series(panel, [*O.FILLED, "population_density_per_sqkm", "avg_household_size"])
    latest = Window.partitionBy("district_norm").orderBy(F.col("week_start").desc())
    last = O.training_features(filled).withColumn("__rn", F.row_number().over(latest)).where("__rn = 1")
    return last.drop("__rn").na.drop(subset=O.MODEL_FEATURES)


def outbreak_district_scoring(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Risk percentage and band of every population district's latest week."""
    t = Tables(spark, root)
    model = load_model(spark, root, model_path)
    scored = OM.class1_probability(model, scoring_features(t.health, t.env, t.population).select(*KEY, *O.MODEL_FEATURES))
    risk = round_half_even(100.0 * F.col("p"), 2)
    return scored.select(*KEY, risk.alias("risk"), outbreak_band(risk).alias("level"))


def run_outbreak_scoring(spark: SparkSession, root: str, store_dir: str, model_path: str | None = None) -> str:
    """Score every district and upsert its record into the district risk store."""
    scores = outbreak_district_scoring(spark, root, model_path).select(
        F.col("district_norm").alias("district"), "risk", "level"
    )
    merged = store.upsert(store.read_store(spark, store_dir), scores, "district")
    return store.write_snapshot(merged, store_dir)
