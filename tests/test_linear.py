"""Linear fits from moments against closed forms, NumPy and MLlib."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from vintra.operators import linear, tuning
from vintra.operators.linear import Penalty, fit_linear
from vintra.operators.samples import graded_samples
from vintra.plans import linear_jobs
from vintra.sources.tables import MEASUREMENTS, read_table


def made_up(spark, n=200, seed=1):
    """Three correlated features on very different scales and a noisy linear label."""
    rnd = np.random.default_rng(seed)
    a = rnd.normal(10, 3, n)
    b = 0.5 * a + rnd.normal(0, 0.01, n) + 100
    c = rnd.normal(0, 1000, n)
    y = 1.5 + 0.3 * a - 2.0 * b + 0.001 * c + rnd.normal(0, 0.5, n)
    rows = [(float(x1), float(x2), float(x3), float(t)) for x1, x2, x3, t in zip(a, b, c, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, y double"), a, b, c, y


def soft(z, t):
    return np.sign(z) * max(abs(z) - t, 0.0)


@pytest.mark.parametrize("kind", ["ols", "ridge", "lasso", "elastic_net"])
def test_one_feature_closed_forms(spark, kind):
    df, a, _, _, y = made_up(spark)
    n = len(a)
    var_x, var_y = a.var(), y.var()
    cov = np.mean((a - a.mean()) * (y - y.mean()))
    penalty = {"ols": Penalty.ols(), "ridge": Penalty.ridge(5.0), "lasso": Penalty.lasso(0.2),
               "elastic_net": Penalty.elastic_net(0.03, 0.8)}[kind]
    fit = fit_linear(df, penalty, features=("a",), label="y")
    sx, sy = np.sqrt(var_x), np.sqrt(var_y)
    want = {"ols": cov / var_x, "ridge": cov / (var_x + 5.0 / n),
            "lasso": soft(cov, 0.2) / var_x,
            "elastic_net": soft(cov / sx, 0.03 * 0.8) / (sx * (1 + 0.03 * 0.2 / sy))}[kind]
    assert fit.coefficients[0] == pytest.approx(want, rel=1e-10)
    assert fit.intercept == pytest.approx(y.mean() - want * a.mean(), rel=1e-9)


def test_ols_matches_numpy(spark):
    df, a, b, c, y = made_up(spark)
    X = np.column_stack([np.ones_like(a), a, b, c])
    want = np.linalg.lstsq(X, y, rcond=None)[0]
    fit = fit_linear(df, Penalty.ols(), features=("a", "b", "c"), label="y")
    assert np.allclose([fit.intercept, *fit.coefficients], want, rtol=1e-8)


def test_ridge_matches_normal_equations(spark):
    df, a, b, c, y = made_up(spark)
    X = np.column_stack([a, b, c])
    Xc, yc = X - X.mean(axis=0), y - y.mean()
    want = np.linalg.solve(Xc.T @ Xc + 1.0 * np.eye(3), Xc.T @ yc)
    fit = fit_linear(df, Penalty.ridge(1.0), features=("a", "b", "c"), label="y")
    assert np.allclose(fit.coefficients, want, rtol=1e-8)


def test_lasso_optimality_conditions(spark, small_folder):
    wine = graded_samples(read_table(spark, small_folder, "wine_samples"))
    m = linear.moments(wine)[None]
    for alpha in (0.001, 0.1, 1.0):
        fit = linear.fit_from_moments(m, Penalty.lasso(alpha))
        w = np.array(fit.coefficients)
        p = len(w)
        grad = m.cov[:p, p] - m.cov[:p, :p] @ w
        active = w != 0
        assert np.allclose(grad[active], alpha * np.sign(w[active]), rtol=1e-7, atol=1e-9)
        assert np.all(np.abs(grad[~active]) <= alpha * (1 + 1e-7))


def test_constant_feature_gets_zero_slope(spark):
    rows = [(float(i), 3.0, 2.0 * i + 1) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, k double, y double")
    for penalty in (Penalty.ols(), Penalty.lasso(0.1), Penalty.elastic_net()):
        fit = fit_linear(df, penalty, features=("a", "k"), label="y")
        assert fit.coefficients[1] == 0.0


def test_elastic_net_matches_mllib(spark, small_folder):
    wine = graded_samples(read_table(spark, small_folder, "wine_samples"))
    fit = fit_linear(wine, Penalty.elastic_net(0.03, 0.8))
    rows = VectorAssembler(inputCols=list(MEASUREMENTS), outputCol="features").transform(wine)
    model = LinearRegression(labelCol="quality", regParam=0.03, elasticNetParam=0.8,
                             solver="normal", tol=1e-12, maxIter=10000).fit(rows)
    assert fit.intercept == pytest.approx(model.intercept, rel=1e-5)
    assert np.allclose(fit.coefficients, model.coefficients.toArray(), rtol=1e-4, atol=1e-7)


def test_fold_scores_match_refits(spark, small_folder):
    wine = read_table(spark, small_folder, "wine_samples")
    folded = tuning.graded_folds(wine, 5).toPandas()
    cols = list(MEASUREMENTS)
    got = {r["fold"]: r for r in tuning.cv_scores(spark, wine).collect()}
    for f in range(5):
        train, test = folded[folded.fold != f], folded[folded.fold == f]
        X = np.column_stack([np.ones(len(train)), train[cols].to_numpy()])
        beta = np.linalg.lstsq(X, train.quality.to_numpy(float), rcond=None)[0]
        pred = np.column_stack([np.ones(len(test)), test[cols].to_numpy()]) @ beta
        y = test.quality.to_numpy(float)
        sse = float(((y - pred) ** 2).sum())
        assert got[f]["n"] == len(test)
        assert got[f]["mse"] == pytest.approx(sse / len(test), rel=1e-6)
        assert got[f]["r2"] == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum(), rel=1e-6)


def test_grid_search_marks_one_best(spark, small_folder):
    rows = tuning.lasso_grid_search(spark, read_table(spark, small_folder, "wine_samples")).collect()
    assert [r["alpha"] for r in rows] == list(tuning.LASSO_ALPHAS)
    best = [r for r in rows if r["best"]]
    assert len(best) == 1
    assert best[0]["mean_r2"] == max(r["mean_r2"] for r in rows)


def test_hashed_pipeline_agrees_with_the_exact_elastic_net(spark, small_folder):
    wine = read_table(spark, small_folder, "wine_samples")
    hashed = linear_jobs.hashed_elastic_net_job(spark, wine, width=4096).first()
    exact = linear_jobs.elastic_net_quality_job(spark, wine).first()
    assert (hashed["n_train"], hashed["n_test"]) == (exact["n_train"], exact["n_test"])
    assert hashed["r2"] == pytest.approx(exact["r2"], abs=1e-4)
    assert hashed["weighted_f1"] == pytest.approx(exact["weighted_f1"], abs=0.02)
