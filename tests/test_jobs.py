"""Jobs without a SQL statement of their result, checked against exact or brute-force versions."""

import math

import numpy as np
import pytest

from vintra import catalog
from vintra.operators import drives, risk, samples
from vintra.operators.linear import Penalty, fit_linear
from vintra.operators.splits import stratified_split
from vintra.plans import linear_jobs
from vintra.sources.tables import MEASUREMENTS, read_table


def within_rank(values, value, p, slack):
    """``value`` is one of ``values`` whose ascending rank is within ``slack`` of ceil(p n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_approx_feature_quantiles(spark, odd_folder):
    got = catalog.approx_feature_quantiles(spark, odd_folder).collect()
    wine = samples.distinct_samples(read_table(spark, odd_folder, "wine_samples")).toPandas()
    assert len(got) == 11 * 7
    for r in got:
        values = wine[r["feature"]].dropna().tolist()
        assert within_rank(values, r["value"], r["p"], 0.01 * len(values))


def test_approx_risk_and_calibrated_quantiles(spark, odd_folder):
    t = lambda name: read_table(spark, odd_folder, name)
    eligible = risk.eligible_files(t("files"), t("drives"), t("drive_scores"),
                                   t("drive_models")).toPandas()
    for r in catalog.approx_risk_quantiles(spark, odd_folder).collect():
        values = eligible[eligible.batch_id == r["batch_id"]].risk.tolist()
        assert within_rank(values, r["p50_risk"], 0.5, 0.01 * len(values))
        assert within_rank(values, r["p99_risk"], 0.99, 0.01 * len(values))
    calibrated = drives.calibrate_scores(t("drives"), t("drive_scores"), t("drive_models")).toPandas()
    for r in catalog.approx_calibrated_quantiles(spark, odd_folder).collect():
        values = calibrated[calibrated.model == r["model"]].calibrated.tolist()
        assert within_rank(values, r["value"], r["p"], 0.001 * len(values) + 1)


def test_approx_distinct_drives(spark, odd_folder):
    files = read_table(spark, odd_folder, "files").toPandas()
    exact = files.dropna(subset=["drive_id"]).groupby("batch_id").drive_id.nunique()
    got = {r["batch_id"]: r["approx_drives"]
           for r in catalog.approx_distinct_drives_per_batch(spark, odd_folder).collect()}
    errors = [abs(got[b] - n) / n for b, n in exact.items()]
    assert max(errors) <= 0.15
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95


def test_unlabelled_scores_follow_the_fitted_model(spark, small_folder):
    wine = read_table(spark, small_folder, "wine_samples")
    fit = fit_linear(samples.graded_samples(wine), linear_jobs.ELASTIC_NET)
    batch = {r["sample_id"]: r for r in catalog.score_unlabelled_samples(spark, small_folder).collect()}
    streamed = {r["sample_id"]: r for r in catalog.stream_quality_scoring(spark, small_folder).collect()}
    rows = samples.ungraded_samples(wine).toPandas()
    assert set(batch) == set(streamed) == set(rows.sample_id)
    for _, row in rows.iterrows():
        want = fit.intercept + sum(w * row[f] for f, w in zip(MEASUREMENTS, fit.coefficients))
        got = batch[row.sample_id]
        assert got["prediction"] == pytest.approx(want, rel=1e-12)
        assert got["grade"] == math.floor(want + 0.5)
        assert streamed[row.sample_id]["prediction"] == pytest.approx(want, rel=1e-12)


def test_elastic_net_job_scores_held_out_rows(spark, small_folder):
    job = catalog.elastic_net_quality_job(spark, small_folder).first()
    wine = read_table(spark, small_folder, "wine_samples")
    split = catalog.random_split(spark, small_folder).toPandas()
    graded = samples.graded_samples(wine).toPandas().merge(split, on="sample_id")
    train, test = graded[graded.split == "train"], graded[graded.split == "test"]
    train_df = spark.createDataFrame(train[["sample_id", *MEASUREMENTS, "quality"]])
    fit = fit_linear(train_df, linear_jobs.ELASTIC_NET)
    pred = fit.intercept + test[list(MEASUREMENTS)].to_numpy() @ np.array(fit.coefficients)
    y = test.quality.to_numpy(float)
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert (job["n_train"], job["n_test"]) == (len(train), len(test))
    assert job["r2"] == pytest.approx(r2, rel=1e-9)
    # weighted F1 of predictions rounded half away from zero, counted directly
    g = np.floor(pred + 0.5).astype(int)
    f1 = 0.0
    for c in np.unique(y.astype(int)):
        s, q, tp = (y == c).sum(), (g == c).sum(), ((y == c) & (g == c)).sum()
        f1 += s / len(y) * 2 * tp / (s + q)
    assert job["weighted_f1"] == pytest.approx(f1, rel=1e-12)


def test_linear_study_ols_test_scores(spark, small_folder):
    wine = read_table(spark, small_folder, "wine_samples")
    rows = {(r["model"], r["alpha"]): r
            for r in linear_jobs.linear_model_study_job(spark, wine).collect()}
    split = stratified_split(samples.graded_samples(wine)).toPandas()
    train, test = split[split.split == "train"], split[split.split == "test"]
    X = np.column_stack([np.ones(len(train)), train[list(MEASUREMENTS)].to_numpy()])
    beta = np.linalg.lstsq(X, train.quality.to_numpy(float), rcond=None)[0]
    pred = np.column_stack([np.ones(len(test)), test[list(MEASUREMENTS)].to_numpy()]) @ beta
    y = test.quality.to_numpy(float)
    ols = rows[("ols", None)]
    assert ols["test_mse"] == pytest.approx(((y - pred) ** 2).mean(), rel=1e-6)
    assert sum(r["best"] for r in rows.values()) == 1
    assert len(rows) == 9


def test_forest_tuning_job_laws(spark, small_folder):
    r = catalog.forest_quality_tuning_job(spark, small_folder).first()
    assert r["cv_rmse_depth_2"] >= 0 and r["cv_rmse_depth_10"] >= 0 and r["test_rmse"] >= 0
    best = 2 if r["cv_rmse_depth_2"] <= r["cv_rmse_depth_10"] else 10
    assert r["best_max_depth"] == best


def test_penalties_shrink_slopes(spark, small_folder):
    graded = samples.graded_samples(read_table(spark, small_folder, "wine_samples"))
    ols = np.abs(fit_linear(graded, Penalty.ols()).coefficients).sum()
    lasso = np.abs(fit_linear(graded, Penalty.lasso(1.0)).coefficients).sum()
    assert lasso < ols
