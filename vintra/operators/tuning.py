"""Cross-validation and grid search of linear models from per-fold moments.

The rows are summarized once by :func:`vintra.operators.linear.moments`
grouped by fold.  Each (model, fold) fit then merges the other folds'
moments and is scored on the held-out fold's moments, so a 7-value lasso
grid over 5 folds costs one grouped aggregation instead of 35 fits over the
data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vintra.operators.linear import (LinearFit, Penalty, Score, fit_from_moments, merged,
                                     moments, score_from_moments)
from vintra.operators.samples import graded_samples
from vintra.operators.splits import assign_folds
from vintra.sources.tables import LABEL, MEASUREMENTS

# Lasso penalties searched by the grid: seven powers of ten.
LASSO_ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)


@dataclass(frozen=True)
class FoldScore:
    fold: int
    score: Score


def fold_moments(folded: DataFrame, fold: str = "fold", features=MEASUREMENTS,
                 label: str = LABEL) -> dict:
    return moments(folded, features, label, by=fold)


def cross_validate(per_fold: dict, penalty: Penalty, features=MEASUREMENTS) -> list[FoldScore]:
    """Fit without each fold and score on it (R^2 about the fold's own mean)."""
    out = []
    for f in sorted(per_fold):
        train = merged([m for g, m in per_fold.items() if g != f])
        fit = fit_from_moments(train, penalty, features)
        out.append(FoldScore(int(f), score_from_moments(fit, per_fold[f])))
    return out


def summarize(scores: list[FoldScore]) -> tuple[float | None, float | None, float]:
    """Unweighted mean and population stddev of fold R^2, and mean fold MSE."""
    r2 = np.array([s.score.r2 for s in scores if s.score.r2 is not None], dtype=float)
    mse = float(np.mean([s.score.mse for s in scores]))
    if r2.size == 0:
        return None, None, mse
    return float(np.mean(r2)), float(np.std(r2)), mse


def graded_folds(wine: DataFrame, k: int = 5) -> DataFrame:
    return assign_folds(graded_samples(wine), k)


def cv_scores(spark: SparkSession, wine: DataFrame, k: int = 5,
              penalty: Penalty = Penalty.ols()) -> DataFrame:
    """Per fold: rows, R^2, MSE and negated MSE of a model fitted on the other folds."""
    scores = cross_validate(fold_moments(graded_folds(wine, k)), penalty)
    rows = [(s.fold, int(s.score.n), s.score.r2, s.score.mse, -s.score.mse) for s in scores]
    schema = T.StructType([T.StructField("fold", T.IntegerType()),
                           T.StructField("n", T.LongType()),
                           T.StructField("r2", T.DoubleType()),
                           T.StructField("mse", T.DoubleType()),
                           T.StructField("neg_mse", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def cv_summary(spark: SparkSession, wine: DataFrame, k: int = 5) -> DataFrame:
    """Least squares, ridge (alpha 1) and lasso (alpha 1) by mean and spread of fold R^2."""
    per_fold = fold_moments(graded_folds(wine, k))
    rows = []
    for name, penalty in (("ols", Penalty.ols()), ("ridge", Penalty.ridge(1.0)),
                          ("lasso", Penalty.lasso(1.0))):
        mean_r2, std_r2, _ = summarize(cross_validate(per_fold, penalty))
        rows.append((name, mean_r2, std_r2))
    schema = T.StructType([T.StructField("model", T.StringType()),
                           T.StructField("cv_mean_r2", T.DoubleType()),
                           T.StructField("cv_std_r2", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


@dataclass(frozen=True)
class GridResult:
    alpha: float
    mean_r2: float | None
    std_r2: float | None
    mean_mse: float


def lasso_grid(per_fold: dict, alphas=LASSO_ALPHAS) -> tuple[list[GridResult], float]:
    """Cross-validated R^2 per alpha and the winner (highest mean, ties to smaller alpha)."""
    results = []
    for alpha in alphas:
        mean_r2, std_r2, mse = summarize(cross_validate(per_fold, Penalty.lasso(alpha)))
        results.append(GridResult(float(alpha), mean_r2, std_r2, mse))
    ranked = sorted(results, key=lambda r: (-(r.mean_r2 if r.mean_r2 is not None else -np.inf),
                                            r.alpha))
    return results, ranked[0].alpha


def lasso_grid_search(spark: SparkSession, wine: DataFrame, k: int = 5, alphas=LASSO_ALPHAS,
                      coefficients_path: str | None = None) -> DataFrame:
    """Tune lasso alpha by k-fold R^2; the winner is refitted on all graded samples.

    The refit needs no further pass: all graded samples are the merge of the
    folds.  With ``coefficients_path`` its (term, estimate) table is written
    there.
    """
    per_fold = fold_moments(graded_folds(wine, k))
    results, best = lasso_grid(per_fold, alphas)
    fit: LinearFit = fit_from_moments(merged(per_fold.values()), Penalty.lasso(best))
    if coefficients_path:
        fit.table(spark).write.mode("overwrite").parquet(coefficients_path)
    rows = [(r.alpha, r.mean_r2, r.std_r2, r.alpha == best) for r in results]
    schema = T.StructType([T.StructField("alpha", T.DoubleType()),
                           T.StructField("mean_r2", T.DoubleType()),
                           T.StructField("std_r2", T.DoubleType()),
                           T.StructField("best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
