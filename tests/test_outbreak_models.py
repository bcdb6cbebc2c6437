"""Outbreak models: selection, saving and loading, and calibration that can't be fitted."""

import numpy as np
import pytest

from civicgrid.operators import outbreak_models as OM
from civicgrid.operators.outbreak_panel import LABEL, MODEL_FEATURES
from civicgrid.plans import outbreak


@pytest.fixture(scope="module")
def rows(spark):
    """District-weeks whose label follows the first feature; made up for the tests."""
    values = np.random.default_rng(0).normal(size=(300, len(MODEL_FEATURES)))
    data = [(*map(float, v), int(v[0] > 0)) for v in values]
    return spark.createDataFrame(data, ", ".join(f"{f} double" for f in MODEL_FEATURES) + f", {LABEL} int").cache()


@pytest.mark.parametrize("kernel", [False, True])
def test_saved_models_score_alike(rows, tmp_path, kernel):
    model = OM.KernelSVM(n_components=64).fit(rows) if kernel else OM.fit_forest(rows)
    raw = model.margin(rows) if kernel else OM.class1_probability(model, rows, "raw_score")
    calibrated = OM.CalibratedModel(model, OM.Calibrator(margins=kernel).fit(raw))
    calibrated.save(str(tmp_path))
    calibrated.save(str(tmp_path))
    before, after = (m.score(rows).toPandas() for m in (calibrated, OM.CalibratedModel.load(str(tmp_path))))
    assert np.allclose(before.p, after.p)
    assert before.p[before[LABEL] == 1].mean() > before.p[before[LABEL] == 0].mean() + 0.2


def test_scores_keep_their_order_without_calibration(spark):
    scored = spark.createDataFrame([(s, 0) for s in (-2.0, 0.0, 0.9, 1.1, 3.0)], f"raw_score double, {LABEL} int")
    p = [r.p for r in OM.Calibrator(margins=True).fit(scored).apply(scored).orderBy("raw_score").collect()]
    assert p == sorted(set(p)) and 0 < p[0] and p[-1] < 1
    shares = scored.where("raw_score between 0 and 1")
    assert all(r.p == r.raw_score for r in OM.Calibrator().fit(shares).apply(shares).collect())


def test_training_saves_the_selected_model(spark, sf01, monkeypatch):
    result = outbreak.outbreak_model_training(spark, sf01).toPandas()
    assert result.selected.sum() == 1 and (result.roc_auc > 0.6).all()
    assert result.average_precision[result.selected].item() == result.average_precision.max()
    panel = spark.read.option("header", True).csv(f"{outbreak.model_dir(spark, sf01)}/weekly_panel_csv")
    assert panel.count() and "district_norm" in panel.columns

    def refuse(*args):
        raise AssertionError("a saved model is there")

    monkeypatch.setattr(outbreak, "train_and_save", refuse)
    assert outbreak.outbreak_district_scoring(spark, sf01).count()
