"""Choice of the quality model: linear models and a tuned forest on one held-out set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintra.functions.columns import round_half_away
from vintra.operators.linear import Penalty, fit_from_moments, merged
from vintra.operators.metrics import regression_metrics, weighted_f1
from vintra.operators.samples import graded_samples, ungraded_samples
from vintra.operators.splits import assign_folds, random_split
from vintra.operators.tuning import fold_moments, lasso_grid
from vintra.plans.forest_jobs import tune_depth, tuning_rows
from vintra.plans.linear_jobs import ELASTIC_NET
from vintra.sources.tables import LABEL


def quality_model_selection_job(spark: SparkSession, wine: DataFrame, output_dir: str) -> DataFrame:
    """Score five models on the held-out samples, keep the best, grade the ungraded with it.

    All models are fitted on the training split only; lasso's penalty and the
    forest's depth are tuned within it.  The best model has the lowest RMSE,
    ties to the one named first.  It is saved in ``best_model/`` (a table of
    terms, or the fitted MLlib pipeline), and ``grades/`` gets a prediction and
    grade for every ungraded sample without missing measurements.
    """
    split = random_split(graded_samples(wine))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")

    per_fold = fold_moments(assign_folds(train))
    whole = merged(per_fold.values())
    _, alpha = lasso_grid(per_fold)
    linear = {name: fit_from_moments(whole, penalty) for name, penalty in (
        ("ols", Penalty.ols()), ("ridge", Penalty.ridge(1.0)), ("lasso", Penalty.lasso(alpha)),
        ("elastic_net", ELASTIC_NET))}
    rows = tuning_rows(train).cache()
    forest = tune_depth(rows).bestModel
    rows.unpersist()

    def predicted(name: str, samples: DataFrame) -> DataFrame:
        if name == "forest":
            return forest.transform(samples)
        return samples.withColumn("prediction", linear[name].prediction())

    test = test.cache()
    scores = []
    for name in ("ols", "ridge", "elastic_net", "lasso", "forest"):
        scored = predicted(name, test).select(LABEL, "prediction")
        m = regression_metrics(scored).first()
        scores.append((name, m["n"], m["rmse"], m["mae"], m["r2"], weighted_f1(scored).first()["weighted_f1"]))
    test.unpersist()
    best = min(scores, key=lambda s: float("inf") if s[2] is None else s[2])[0]

    if best == "forest":
        forest.write().overwrite().save(f"{output_dir}/best_model")
    else:
        linear[best].table(spark).write.mode("overwrite").parquet(f"{output_dir}/best_model")
    (predicted(best, ungraded_samples(wine))
     .select("sample_id", "prediction", round_half_away("prediction").alias("grade"))
     .write.mode("overwrite").parquet(f"{output_dir}/grades"))
    return spark.createDataFrame(
        [(*s, s[0] == best) for s in scores],
        "model string, n_test bigint, rmse double, mae double, r2 double, weighted_f1 double, best boolean")
