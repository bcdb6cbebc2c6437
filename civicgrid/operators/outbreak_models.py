"""Outbreak classifiers on the weekly district panel.

Training rows are district-weeks, so a fit sees at most districts x weeks
rows whatever the size of the fact tables. Every model is a ``Pipeline``
(mean imputer, vector assembler, classifier) so the same fitted object scores
batch and streaming frames, and its imputer carries the training means.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LinearSVCModel, LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicgrid.operators.outbreak_panel import LABEL, MODEL_FEATURES
from civicgrid.session import reload_model

FILLED = [f"{c}__f" for c in MODEL_FEATURES]
SEED = 42


def class1(probability) -> F.Column:
    """Class-1 probability; 0 when the model only ever saw the negative class."""
    return F.coalesce(F.get(vector_to_array(probability), 1), F.lit(0.0))


def _base_stages() -> list:
    return [
        Imputer(inputCols=MODEL_FEATURES, outputCols=FILLED, strategy="mean"),
        VectorAssembler(inputCols=FILLED, outputCol="features", handleInvalid="keep"),
    ]


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weight per label value and the boosting positive weight."""
    counts = train.groupBy(F.col(LABEL).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    totals = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(LABEL) == 1).alias("pos"),
        F.count_if(F.col(LABEL) == 0).alias("neg"),
    ).first()
    n, pos, neg = totals["n"], totals["pos"], totals["neg"]
    pos_weight = (neg / pos) if pos else 1.0
    return counts.select(
        "label", "rows",
        (F.lit(float(n)) / (2.0 * F.col("rows"))).alias("balanced_weight"),
        F.lit(float(pos_weight)).alias("pos_weight"),
    )


def with_weights(train: DataFrame, kind: str) -> DataFrame:
    """Add ``weight``: balanced class weights, or ``neg/pos`` on positives."""
    t = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("pos")).first()
    n, pos = int(t["n"]), int(t["pos"])
    neg = n - pos
    if kind == "balanced":
        wp = n / (2.0 * pos) if pos else 1.0
        wn = n / (2.0 * neg) if neg else 1.0
    else:
        wp, wn = ((neg / pos) if pos else 1.0), 1.0
    return train.withColumn("weight", F.when(F.col(LABEL) == 1, wp).otherwise(wn))


def fit_forest(train: DataFrame, max_depth: int = 10) -> PipelineModel:
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label_d", weightCol="weight", numTrees=100,
        maxDepth=max_depth, seed=SEED,
    )
    data = with_weights(train, "balanced").withColumn("label_d", F.col(LABEL).cast("double"))
    return reload_model(train.sparkSession, Pipeline(stages=_base_stages() + [rf]).fit(data))


def fit_boosting(train: DataFrame) -> PipelineModel:
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label_d", weightCol="weight", maxIter=100, maxDepth=6,
        stepSize=0.1, seed=SEED,
    )
    data = with_weights(train, "positive").withColumn("label_d", F.col(LABEL).cast("double"))
    return Pipeline(stages=_base_stages() + [gbt]).fit(data)


def class1_probability(model: PipelineModel, rows: DataFrame, out: str = "p") -> DataFrame:
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(*keep, class1(F.col("probability")).alias(out))


class KernelSVM:
    """Class-balanced linear SVM on random Fourier features of the
    standardised inputs, approximating a Gaussian-kernel SVM (Rahimi and
    Recht, 2007). The feature map is a fixed random matrix applied with
    native array expressions, so scoring stays on the JVM."""

    def __init__(self, n_components: int = 64, gamma: float | None = None):
        self.n_components = n_components
        self.gamma = gamma if gamma is not None else 1.0 / len(MODEL_FEATURES)
        rng = np.random.default_rng(SEED)
        d = len(MODEL_FEATURES)
        self.W = rng.normal(0.0, math.sqrt(2.0 * self.gamma), size=(n_components, d))
        self.b = rng.uniform(0.0, 2.0 * math.pi, size=n_components)
        self.prep: PipelineModel | None = None
        self.svm = None

    def _rff(self, df: DataFrame) -> DataFrame:
        scale = math.sqrt(2.0 / self.n_components)
        # A row of the matrix each, with its shift in front.
        matrix = F.lit(np.column_stack([self.b, self.W]).tolist())
        x = F.concat(F.array(F.lit(1.0)), vector_to_array("scaled"))

        def component(row: F.Column) -> F.Column:
            return F.cos(F.aggregate(F.zip_with(x, row, lambda a, b: a * b), F.lit(0.0), lambda total, one: total + one)) * scale

        return df.withColumn("rff", array_to_vector(F.transform(matrix, component)))

    def fit(self, train: DataFrame) -> "KernelSVM":
        stages = _base_stages() + [StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)]
        self.prep = Pipeline(stages=stages).fit(train)
        data = with_weights(self._rff(self.prep.transform(train)), "balanced").withColumn(
            "label_d", F.col(LABEL).cast("double")
        )
        svm = LinearSVC(featuresCol="rff", labelCol="label_d", weightCol="weight", maxIter=100, regParam=0.01)
        self.svm = reload_model(train.sparkSession, svm.fit(data))
        return self

    def margin(self, rows: DataFrame, out: str = "raw_score") -> DataFrame:
        scored = self.svm.transform(self._rff(self.prep.transform(rows)))
        return scored.select(*rows.columns, vector_to_array("rawPrediction")[1].alias(out))


def latest_rows(df: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into its latest ``k`` rows by week (ties by district) and the rest.

    Whole weeks after the boundary week are taken by a filter; only the
    boundary week's rows are ordered, inside that week.
    """
    per_week = df.groupBy("week_start").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy(F.col("week_start").desc()).rowsBetween(Window.unboundedPreceding, 0)
    # One row per distinct week: a short calendar, so one ordered pass is cheap.
    cum = per_week.withColumn("cum", F.sum("c").over(w)).where(F.col("cum") >= k).orderBy(F.col("week_start").desc()).first()
    if cum is None:
        return df, df.limit(0)
    edge, before = cum["week_start"], cum["cum"] - cum["c"]
    wk = Window.partitionBy("week_start").orderBy(F.col("district_norm").asc())
    ranked = df.withColumn(
        "__late",
        (F.col("week_start") > F.lit(edge))
        | ((F.col("week_start") == F.lit(edge)) & (F.row_number().over(wk) <= k - before)),
    )
    return ranked.where(~F.col("__late")).drop("__late"), ranked.where(F.col("__late")).drop("__late")


class Calibrator:
    """Sigmoid (Platt) calibration ``p = 1 / (1 + exp(a*s + b))`` of a score.

    Where it can't be fitted, probabilities stay as they are, and ``margins``
    go through the plain sigmoid.
    """

    def __init__(self, margins: bool = False):
        self.margins = margins
        self.model = None
        self.calibrated = False

    def fit(self, scored: DataFrame, score: str = "raw_score") -> "Calibrator":
        labels = scored.agg(F.count_distinct(F.col(LABEL)).alias("k")).first()["k"]
        if labels < 2:
            return self
        try:
            data = scored.select(array_to_vector(F.array(F.col(score))).alias("s"), F.col(LABEL).cast("double").alias("y"))
            self.model = LogisticRegression(featuresCol="s", labelCol="y", regParam=0.0, maxIter=100).fit(data)
            self.calibrated = True
        except Exception:
            self.model = None
        return self

    def apply(self, scored: DataFrame, score: str = "raw_score", out: str = "p") -> DataFrame:
        if not self.calibrated:
            raw = F.col(score)
            return scored.withColumn(out, 1.0 / (1.0 + F.exp(-raw)) if self.margins else raw)
        w = float(self.model.coefficients[0])
        c = float(self.model.intercept)
        return scored.withColumn(out, 1.0 / (1.0 + F.exp(-(F.col(score) * w + c))))


class CalibratedModel:
    """A fitted tree pipeline or ``KernelSVM`` with the calibration of its scores; can be saved and loaded."""

    def __init__(self, model: PipelineModel | KernelSVM, calibrator: Calibrator):
        self.model, self.calibrator = model, calibrator

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``raw_score`` and its calibrated probability ``p``."""
        raw = self.model.margin(rows) if isinstance(self.model, KernelSVM) else class1_probability(self.model, rows, "raw_score")
        return self.calibrator.apply(raw)

    def save(self, path: str) -> None:
        """Write all parts under ``path``, in place of a model saved there before."""
        kernel = isinstance(self.model, KernelSVM)
        parts = {"scaling": self.model.prep, "classifier": self.model.svm} if kernel else {"classifier": self.model}
        if self.calibrator.calibrated:
            parts["calibration"] = self.calibrator.model
        for name, part in parts.items():
            part.write().overwrite().save(f"{path}/{name}")
        spark = SparkSession.active()
        spark.createDataFrame([(kernel, self.calibrator.calibrated)], "kernel boolean, calibrated boolean").coalesce(1).write.mode("overwrite").json(f"{path}/parts")

    @classmethod
    def load(cls, path: str) -> CalibratedModel:
        parts = SparkSession.active().read.schema("kernel boolean, calibrated boolean").json(f"{path}/parts").first()
        calibrator = Calibrator(margins=parts["kernel"])
        if parts["calibrated"]:
            calibrator.model, calibrator.calibrated = LogisticRegressionModel.load(f"{path}/calibration"), True
        if not parts["kernel"]:
            return cls(PipelineModel.load(f"{path}/classifier"), calibrator)
        # The feature map follows from its seed.
        model = KernelSVM()
        model.prep, model.svm = PipelineModel.load(f"{path}/scaling"), LinearSVCModel.load(f"{path}/classifier")
        return cls(model, calibrator)


def feature_importance(model: PipelineModel, top: int = 10):
    """(feature, importance) pairs of a fitted tree model, normalised to sum 1."""
    tree = model.stages[-1]
    imp = tree.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    pairs = [(MODEL_FEATURES[i], float(imp[i]) / total) for i in range(len(MODEL_FEATURES))]
    pairs.sort(key=lambda t: (-t[1], t[0]))
    return pairs[:top]
