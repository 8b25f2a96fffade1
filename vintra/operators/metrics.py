"""Scores of grade predictions, each computed in a single aggregation pass.

Inputs are any DataFrame with a label column and a prediction column.  Class
metrics work on the confusion table ``(label, rounded prediction) -> count``,
which has at most (#grades)^2 rows however large the input is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintra.functions.columns import round_half_away

# A stand-in predictor used to exercise the scoring jobs without a fitted
# model: grade = 2.6 + 0.31 * alcohol.
STAND_IN_INTERCEPT = 2.6
STAND_IN_ALCOHOL_SLOPE = 0.31


def stand_in_prediction() -> Column:
    return F.lit(STAND_IN_INTERCEPT) + F.lit(STAND_IN_ALCOHOL_SLOPE) * F.col("alcohol")


def row_errors(df: DataFrame, label: str = "quality", prediction: str = "prediction") -> DataFrame:
    """Absolute error and signed percentage error 100*|p - y|/y (null when y = 0)."""
    err = F.abs(F.col(prediction) - F.col(label))
    return df.withColumn("abs_error", err).withColumn(
        "pct_error", F.try_divide(F.lit(100.0) * err, F.col(label).cast("double")))


def regression_metrics(df: DataFrame, label: str = "quality",
                       prediction: str = "prediction") -> DataFrame:
    """n, MSE, -MSE, RMSE, R^2 (about the rows' own mean), MAE and 100 - MAPE, in one pass.

    R^2 is 1 - SSE/SST, not the squared correlation, and may be negative; it is
    null when the label is constant.  Rows with a zero label are left out of
    the percentage error and counted in ``n_zero_label``.
    """
    y = F.col(label).cast("double")
    e = F.col(prediction) - y
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(y).alias("_var"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(y != 0, F.lit(100.0) * F.abs(e) / y)).alias("_mape"),
        F.count_if(y == 0).alias("n_zero_label"))
    mse = F.try_divide(F.col("_sse"), F.col("n"))
    sst = F.col("_var") * F.col("n")
    return stats.select(
        "n", mse.alias("mse"), (-mse).alias("neg_mse"), F.sqrt(mse).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
        "mae", (F.lit(100.0) - F.col("_mape")).alias("accuracy"), "n_zero_label")


def confusion_counts(df: DataFrame, label: str = "quality", prediction: str = "prediction",
                     predicted: str = "predicted_grade") -> DataFrame:
    """Rows per (true grade, prediction rounded half away from zero)."""
    return (df.groupBy(F.col(label), round_half_away(prediction).alias(predicted))
            .agg(F.count(F.lit(1)).alias("n")))


def _class_table(confusion: DataFrame, label: str, predicted: str) -> DataFrame:
    """support, predicted and true positives per class, from the confusion table."""
    truth = confusion.groupBy(F.col(label).alias("grade")).agg(F.sum("n").alias("support"))
    guess = confusion.groupBy(F.col(predicted).alias("grade")).agg(F.sum("n").alias("predicted"))
    hits = (confusion.where(F.col(label) == F.col(predicted))
            .select(F.col(label).alias("grade"), F.col("n").alias("true_positive")))
    return (truth.join(guess, "grade", "full").join(hits, "grade", "left")
            .select("grade", F.coalesce("support", F.lit(0)).alias("support"),
                    F.coalesce("predicted", F.lit(0)).alias("predicted"),
                    F.coalesce("true_positive", F.lit(0)).alias("true_positive")))


def per_grade_f1(df: DataFrame, label: str = "quality", prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 of rounded predictions for every grade seen on either side."""
    classes = _class_table(confusion_counts(df, label, prediction), label, "predicted_grade")
    tp = F.col("true_positive").cast("double")
    return classes.select(
        F.col("grade").cast("int").alias("grade"), "support", "predicted", "true_positive",
        F.try_divide(tp, F.col("predicted")).alias("precision"),
        F.try_divide(tp, F.col("support")).alias("recall"),
        F.try_divide(2 * tp, F.col("support") + F.col("predicted")).alias("f1"))


def weighted_f1(df: DataFrame, label: str = "quality", prediction: str = "prediction") -> DataFrame:
    """Support-weighted mean over true grades of the F1 of rounded predictions.

    sum_c (s_c / n) * 2 TP_c / (s_c + q_c); a grade that is predicted but never
    true carries no weight.
    """
    classes = _class_table(confusion_counts(df, label, prediction), label, "predicted_grade")
    term = F.when(F.col("support") > 0, F.col("support") * 2.0 * F.col("true_positive")
                  / (F.col("support") + F.col("predicted")))
    return classes.agg(F.sum("support").alias("n"),
                       F.try_divide(F.sum(term), F.sum("support")).alias("weighted_f1"))


def preview(df: DataFrame, n: int = 10, key: str = "sample_id", label: str = "quality",
            prediction: str = "prediction") -> DataFrame:
    """The first ``n`` (key, prediction, label) rows in key order, for a quick look.

    The order makes the preview stable; Spark plans it as a top-n sort, so
    each partition keeps only its own first n rows.
    """
    return df.select(key, prediction, label).orderBy(key).limit(n)
