"""Calibration learned from recorded failures, against the one from class priors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintra.functions.columns import calibrated_probability
from vintra.operators.drives import MAX_MODEL_ROWS, model_priors, scored_days
from vintra.operators.isotonic import apply_function, learned_function
from vintra.operators.joins import bounded_broadcast

#: First day that the learned calibration is tested on.
FIRST_TEST_DAY = date(2026, 6, 1)


def calibration_refit(drives: DataFrame, scores: DataFrame, models: DataFrame, output_dir: str,
                      first_test_day: date = FIRST_TEST_DAY) -> DataFrame:
    """Per drive model: squared error of learned and prior failure probabilities on later days.

    The learned function of each model (model, score, probability) is written to
    ``calibration/``; it comes from the days before ``first_test_day`` alone.
    """
    is_test = F.coalesce(F.col("score_date") >= F.lit(first_test_day), F.lit(True))
    days = scored_days(drives, scores).join(
        bounded_broadcast(model_priors(models), MAX_MODEL_ROWS), "model")
    # Days with equal scores count together from here on.
    counts = (days.groupBy("model", "score", "pi", "rho")
              .agg(F.count_if(~is_test).alias("n_train"), F.count_if(~is_test & F.col("failed")).alias("train_failures"),
                   F.count_if(is_test).alias("n_test"), F.count_if(is_test & F.col("failed")).alias("test_failures"))
              .checkpoint())
    learned_function(counts.where("n_train > 0").select(
        "model", "score", F.col("n_train").alias("n"), F.col("train_failures").alias("failures")), "model").write.parquet(
        f"{output_dir}/calibration")
    points = counts.sparkSession.read.parquet(f"{output_dir}/calibration")

    def squared_error(probability) -> "F.Column":
        healthy = F.col("n_test") - F.col("test_failures")
        return F.sum(F.col("test_failures") * (1 - probability) ** 2 + healthy * probability ** 2)

    tested = counts.where("n_test > 0")
    learned = (apply_function(tested.select("model", "score", "n_test", "test_failures"), points, "model")
               .groupBy("model").agg(squared_error(F.col("learned")).alias("_learned")))
    prior = tested.groupBy("model").agg(squared_error(calibrated_probability("score", "pi", "rho")).alias("_prior"))
    sums = ("n_train", "train_failures", "n_test", "test_failures")
    return (counts.groupBy("model").agg(*[F.sum(c).alias(c) for c in sums])
            .join(learned, "model", "left").join(prior, "model", "left")
            .select("model", *sums, (F.col("_learned") / F.col("n_test")).alias("brier_learned"),
                    (F.col("_prior") / F.col("n_test")).alias("brier_prior"),
                    (F.col("_learned") < F.col("_prior")).alias("learned_better")))
