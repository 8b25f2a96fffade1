"""End-to-end linear-model jobs on the lab-sample table.

Each job reads graded samples once into a moments summary (grouped by split
or fold), fits on the Spark driver from that summary, and only goes back to
the rows where a per-row result is needed (rounded predictions for F1,
predictions for ungraded samples).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression

from vintra.functions.columns import round_half_away
from vintra.operators.features import HASH_WIDTH
from vintra.operators.lasso_path import lasso_knots
from vintra.operators.linear import Penalty, fit_from_moments, fit_linear, moments, merged
from vintra.operators.linear import score_from_moments
from vintra.operators.metrics import weighted_f1
from vintra.operators.samples import graded_samples, ungraded_samples
from vintra.operators.splits import (contiguous_fold, random_split, stratified_split,
                                     uniform_rank)
from vintra.operators.tuning import LASSO_ALPHAS, cross_validate, lasso_grid, summarize
from vintra.sources.tables import LABEL, MEASUREMENTS, WINE_SAMPLES

# The elastic net of the quality model: overall penalty and its L1 share.
ELASTIC_NET = Penalty.elastic_net(0.03, 0.8)


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Lab samples read with their declared schema."""
    return spark.read.schema(WINE_SAMPLES).parquet(path)


def fit_table(spark: SparkSession, wine: DataFrame, penalty: Penalty) -> DataFrame:
    """Intercept and slopes of ``penalty``'s model fitted on all graded samples."""
    return fit_linear(graded_samples(wine), penalty).table(spark)


def elastic_net_quality_job(spark: SparkSession, wine: DataFrame) -> DataFrame:
    """Fit the elastic net on the training split; report held-out R^2 and weighted F1.

    Repeated and incomplete samples are dropped before splitting; the model
    sees training rows only.  One pass computes train and test moments; a
    second pass over test rows builds the confusion table of rounded grades.
    """
    split = random_split(graded_samples(wine))
    per_split = moments(split, by="split")
    train = per_split.get("train")
    test = per_split.get("test")
    fit = fit_from_moments(train, ELASTIC_NET)
    r2 = score_from_moments(fit, test).r2 if test is not None else None
    f1 = weighted_f1(split.where(F.col("split") == "test")
                     .select(LABEL, fit.prediction().alias("prediction"))).first()
    return spark.createDataFrame(
        [(int(train.n), int(test.n) if test is not None else 0, r2, f1["weighted_f1"])],
        "n_train bigint, n_test bigint, r2 double, weighted_f1 double")


def elastic_net_predictions(wine: DataFrame) -> DataFrame:
    """Held-out samples with the grade that the elastic net of the training split predicts."""
    split = random_split(graded_samples(wine))
    fit = fit_linear(split.where("split = 'train'"), ELASTIC_NET)
    return split.where("split = 'test'").select("sample_id", fit.prediction().alias("prediction"), LABEL)


def score_unlabelled_samples(wine: DataFrame, output_path: str | None = None) -> DataFrame:
    """Predict grades of ungraded samples with the elastic net fitted on all graded ones.

    With ``output_path``, the predictions are also written there as a table
    keyed by sample_id (overwritten as a whole, so a rerun leaves no repeats).
    """
    fit = fit_linear(graded_samples(wine), ELASTIC_NET)
    scored = ungraded_samples(wine).select(
        "sample_id", fit.prediction().alias("prediction"))
    scored = scored.withColumn("grade", round_half_away("prediction"))
    if output_path:
        scored.write.mode("overwrite").parquet(output_path)
        scored = scored.sparkSession.read.parquet(output_path)
    return scored


def linear_model_study_job(spark: SparkSession, wine: DataFrame, k: int = 5,
                           alphas=LASSO_ALPHAS) -> DataFrame:
    """Compare OLS, ridge and lasso on a stratified split with k-fold CV; tune lasso alpha.

    Test rows are an exact stratified 20%; training rows are cut into k
    contiguous folds in (u, sample_id) order.  One aggregation grouped by
    fold (test rows as fold -1) feeds every fit and score.
    """
    split = stratified_split(graded_samples(wine))
    train = split.where(F.col("split") == "train")
    ranked = uniform_rank(train, "u", "sample_id", rank="_rank", total="_n")
    folded = ranked.withColumn("fold", contiguous_fold(F.col("_rank"), F.col("_n"), k))
    test = split.where(F.col("split") == "test").withColumn("fold", F.lit(-1))
    cols = ["sample_id", *MEASUREMENTS, LABEL, "fold"]
    per_group = moments(folded.select(*cols).unionByName(test.select(*cols)), by="fold")
    test_m = per_group.pop(-1, None)
    train_all = merged(per_group.values())

    grid, best = lasso_grid(per_group, alphas)
    rows = []
    models = [("ols", None, Penalty.ols()), ("ridge", 1.0, Penalty.ridge(1.0))]
    models += [("lasso", a, Penalty.lasso(a)) for a in alphas]
    for name, alpha, penalty in models:
        mean_r2, std_r2, mean_mse = summarize(cross_validate(per_group, penalty))
        fit = fit_from_moments(train_all, penalty)
        score = score_from_moments(fit, test_m) if test_m is not None else None
        rows.append((name, alpha, mean_r2, std_r2, mean_mse,
                     score.r2 if score else None, score.mse if score else None,
                     name == "lasso" and alpha == best))
    schema = T.StructType([T.StructField("model", T.StringType()),
                           T.StructField("alpha", T.DoubleType()),
                           T.StructField("cv_mean_r2", T.DoubleType()),
                           T.StructField("cv_std_r2", T.DoubleType()),
                           T.StructField("cv_mean_mse", T.DoubleType()),
                           T.StructField("test_r2", T.DoubleType()),
                           T.StructField("test_mse", T.DoubleType()),
                           T.StructField("best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def monthly_refit_job(spark: SparkSession, wine: DataFrame, penalty: Penalty = ELASTIC_NET) -> DataFrame:
    """How a model fitted on all samples of earlier months does in each month (UTC) but the first.

    Every month is summarized once, and the summaries are added up month by
    month, so a refit reads no samples again.  Samples without a time of receipt are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    samples = (graded_samples(wine).where("received_at IS NOT NULL")
               .select(F.trunc(day, "month").alias("month"), *MEASUREMENTS, LABEL))
    per_month = moments(samples, by="month")
    models, so_far = [], None
    for month in sorted(per_month):
        if so_far is not None:
            fit = fit_from_moments(so_far, penalty)
            models.append((month, int(so_far.n), fit.intercept, list(fit.coefficients)))
        so_far = per_month[month] if so_far is None else so_far + per_month[month]
    # One row for each month.
    fits = spark.createDataFrame(models, "month date, n_train bigint, _intercept double, _slopes array<double>")
    prediction = reduce(add, [F.col("_slopes")[i] * F.col(c) for i, c in enumerate(MEASUREMENTS)], F.col("_intercept"))
    error = F.col("_error")
    return (samples.join(F.broadcast(fits), "month").withColumn("_error", prediction - F.col(LABEL))
            .groupBy("month", "n_train")
            .agg(F.count("*").alias("n_test"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
                 F.avg(error).alias("bias"),
                 F.when(F.min(LABEL) < F.max(LABEL), 1 - F.avg(error * error) / F.var_pop(LABEL)).alias("r2")))


def lasso_path(spark: SparkSession, wine: DataFrame) -> DataFrame:
    """The lasso's terms at every penalty where a measurement enters or leaves, from one summary of the samples."""
    summary = moments(graded_samples(wine)).get(None)
    rows = [(step, float(knot.alpha), term, float(estimate))
            for step, knot in enumerate(lasso_knots(summary) if summary else [])
            for term, estimate in zip(("intercept", *MEASUREMENTS), (knot.intercept, *knot.slopes))]
    return spark.createDataFrame(rows, "step int, alpha double, term string, estimate double")


def hashed_elastic_net_job(spark: SparkSession, wine: DataFrame, width: int = HASH_WIDTH,
                           max_iter: int = 1250) -> DataFrame:
    """The same question answered with MLlib end to end on hashed features.

    A ``Pipeline`` of ``FeatureHasher`` (2^18 slots by default) and MLlib's
    ``LinearRegression`` (penalty 0.03, L1 share 0.8, up to 1250 iterations)
    is fitted on the training split, as a team already running that pipeline
    would; with this many slots MLlib optimizes iteratively (OWL-QN) over the
    cluster rather than from one moments pass.  Reports held-out R^2 (MLlib's
    evaluator) and the weighted F1 of rounded predictions.
    """
    split = random_split(graded_samples(wine)).cache()
    # every optimizer iteration is one pass over the training rows: spread
    # them over the cores once and keep them
    parallelism = spark.sparkContext.defaultParallelism
    train = split.where(F.col("split") == "train").repartition(parallelism).cache()
    test = split.where(F.col("split") == "test")
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=list(MEASUREMENTS), outputCol="features", numFeatures=width),
        LinearRegression(labelCol=LABEL, maxIter=max_iter, regParam=ELASTIC_NET.alpha,
                         elasticNetParam=ELASTIC_NET.l1_ratio)])
    scored = pipeline.fit(train).transform(test).select(LABEL, "prediction").cache()
    r2 = RegressionEvaluator(labelCol=LABEL, metricName="r2").evaluate(scored)
    f1 = weighted_f1(scored).first()["weighted_f1"]
    n_train, n_test = train.count(), scored.count()
    for frame in (scored, train, split):
        frame.unpersist()
    return spark.createDataFrame([(n_train, n_test, float(r2), f1)],
                                 "n_train bigint, n_test bigint, r2 double, weighted_f1 double")
