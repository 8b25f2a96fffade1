"""Per-drive failure scores, class priors and calibration.

A drive's *current* score is, among its score rows with a non-null score, the
one with the latest score_date, then latest loaded_at, then highest score.
That is the maximum of the struct (score_date, loaded_at, score), so it is a
plain hash aggregate: no sort, no window, and repeated or rescored rows need
no special handling.  A drive's *outcome* is 1 when any of its rows says it
failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintra.functions.columns import calibrated_probability, normalized_model
from vintra.operators.joins import bounded_broadcast
from vintra.operators.running import sums_before

# Drive models are a small dimension table; broadcasting it is only done
# after its row count has been checked against this bound.
MAX_MODEL_ROWS = 100_000


def current_scores(scores: DataFrame) -> DataFrame:
    """One row per drive seen in the score table.

    score, score_date and loaded_at come from the current row (all null when
    the drive has no non-null score); outcome is 1 if any row has failed = 1.
    """
    current = F.max(F.when(F.col("score").isNotNull(),
                           F.struct("score_date", "loaded_at", "score")))
    return (scores.groupBy("drive_id")
            .agg(current.alias("_cur"),
                 F.max(F.when(F.col("failed") == 1, 1).otherwise(0)).alias("outcome"))
            .select("drive_id", F.col("_cur.score_date").alias("score_date"),
                    F.col("_cur.loaded_at").alias("loaded_at"),
                    F.col("_cur.score").alias("score"), "outcome"))


def model_priors(models: DataFrame) -> DataFrame:
    """pi (population positive rate) and rho (rate in the rebalanced sample) per model."""
    return models.select(
        F.col("model"),
        F.try_divide(F.col("pop_pos").cast("double"), F.col("pop_total")).alias("pi"),
        F.try_divide(F.col("sample_pos").cast("double"), F.col("sample_total")).alias("rho"),
        F.lit(True).alias("_known"))


def attach_priors(drives: DataFrame, models: DataFrame) -> DataFrame:
    """Each drive with its normalized model name and that model's priors.

    ``known`` is false (and pi, rho null) for drives whose model is missing
    from the model table, so callers can report them rather than lose them.
    """
    priors = bounded_broadcast(model_priors(models), MAX_MODEL_ROWS)
    return (drives.select("drive_id", normalized_model("model").alias("model"))
            .join(priors, "model", "left")
            .select("drive_id", "model", "pi", "rho",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known")))


def drive_table(drives: DataFrame, scores: DataFrame, models: DataFrame) -> DataFrame:
    """Everything known about each drive of the fleet, one row per drive_id.

    drive_id, model, pi, rho, known, score, score_date, outcome, calibrated.
    Both join inputs hold one row per drive, so the join is even.
    """
    return (attach_priors(drives, models)
            .join(current_scores(scores), "drive_id", "left")
            .withColumn("calibrated", calibrated_probability("score", "pi", "rho")))


def calibrate_scores(drives: DataFrame, scores: DataFrame, models: DataFrame) -> DataFrame:
    """Current score and its calibrated probability for drives of a known model."""
    return (drive_table(drives, scores, models)
            .where(F.col("known") & F.col("score").isNotNull())
            .select("drive_id", "model", "score", "calibrated"))


def model_failure_rates(drives: DataFrame, scores: DataFrame, models: DataFrame) -> DataFrame:
    """Observed failure rate among scored drives of each model beside its priors."""
    scored = (drives.select("drive_id", normalized_model("model").alias("model"))
              .join(current_scores(scores).where(F.col("score").isNotNull()), "drive_id"))
    per_model = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_drives"), F.sum("outcome").cast("long").alias("failed_drives"))
    return (model_priors(models).join(per_model, "model", "left")
            .select("model", F.coalesce("n_drives", F.lit(0)).cast("long").alias("n_drives"),
                    F.coalesce("failed_drives", F.lit(0)).cast("long").alias("failed_drives"),
                    F.try_divide(F.col("failed_drives").cast("double"), F.col("n_drives"))
                    .alias("observed_rate"),
                    F.col("pi").alias("prior_rate"), F.col("rho").alias("sample_rate")))


def calibration_reliability(drives: DataFrame, scores: DataFrame, models: DataFrame,
                            bands: int = 10) -> DataFrame:
    """Observed failure share against mean calibrated probability per raw-score band."""
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int")
    known = drive_table(drives, scores, models).where(F.col("known") & F.col("score").isNotNull())
    return (known.groupBy("model", band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_drives"),
                 F.sum("outcome").cast("long").alias("failed_drives"),
                 F.avg("calibrated").alias("mean_calibrated"))
            .select("model", "band", "n_drives", "failed_drives",
                    (F.col("failed_drives") / F.col("n_drives")).alias("observed_rate"),
                    "mean_calibrated"))


def approx_calibrated_quantiles(drives: DataFrame, scores: DataFrame, models: DataFrame,
                                probabilities=(0.5, 0.9, 0.99, 0.999),
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate upper quantiles of calibrated failure probability per model.

    ``percentile_approx`` keeps a bounded sketch per model and partition, so
    the cost does not grow with the number of drives of a model; the rank
    error is at most n/accuracy.
    """
    known = calibrate_scores(drives, scores, models)
    qs = F.percentile_approx("calibrated", list(probabilities), accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"),
                         F.col("_q").alias("value"))
    return (known.groupBy("model").agg(qs.alias("_q"))
            .select("model", F.inline(pairs)))


def score_history(scores: DataFrame) -> DataFrame:
    """Each drive's current score as it was known over time.

    One row per drive and load time with a score: ``score`` is the current one
    from ``known_from`` until the next row's.
    """
    by_load = (scores.where(F.col("score").isNotNull()).groupBy("drive_id", "loaded_at")
               .agg(F.max(F.struct("score_date", "loaded_at", "score")).alias("_row")))
    order = Window.partitionBy("drive_id").orderBy("loaded_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_load.select("drive_id", F.col("loaded_at").alias("known_from"),
                          F.max("_row").over(so_far)["score"].alias("score"))


def scored_days(drives: DataFrame, scores: DataFrame) -> DataFrame:
    """Drive-days with a score: model, score_date, score and whether the drive failed that day.

    A drive-day's score is the last loaded non-null one, then the highest.
    """
    scored = F.max(F.when(F.col("score").isNotNull(), F.struct("loaded_at", "score")))
    days = (scores.groupBy("drive_id", "score_date")
            .agg(scored.alias("_last"), F.coalesce(F.max(F.col("failed") == 1), F.lit(False)).alias("failed"))
            .where(F.col("_last").isNotNull()))
    models = (drives.select("drive_id", normalized_model("model").alias("model"))
              .where(F.col("model").isNotNull()))
    return days.join(models, "drive_id").select("model", "score_date", F.col("_last.score").alias("score"), "failed")


def failure_score_auc(drives: DataFrame, scores: DataFrame) -> DataFrame:
    """Per drive model: how often a failed drive-day has a higher score than a healthy one.

    Days are counted per model and score first, so equal scores are one row; each
    failed day then beats the healthy days of lower scores and half of its own.
    """
    counts = (scored_days(drives, scores).groupBy("model", "score")
              .agg(F.count_if("failed").alias("failed"), F.count_if(~F.col("failed")).alias("healthy")))
    won = F.col("failed") * (F.col("healthy_before") + F.col("healthy") / 2)
    return (sums_before(counts, "model", [F.asc("score")], ["healthy"])
            .groupBy("model")
            .agg(F.sum(F.col("failed") + F.col("healthy")).alias("n_days"),
                 F.sum("failed").alias("failed_days"), F.sum(won).alias("_won"),
                 F.sum("healthy").cast("double").alias("_healthy"))
            .select("model", "n_days", "failed_days",
                    F.try_divide("_won", F.col("failed_days") * F.col("_healthy")).alias("auc")))


def upsert_summary(scores: DataFrame) -> DataFrame:
    """Current row, failure flag and distinct-row count per scored drive."""
    distinct_rows = scores.dropDuplicates()
    current = F.max(F.when(F.col("score").isNotNull(),
                           F.struct("score_date", "loaded_at", "score")))
    return (distinct_rows.groupBy("drive_id")
            .agg(current.alias("_cur"),
                 F.max(F.when(F.col("failed") == 1, 1).otherwise(0)).alias("failed_ever"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("_cur").isNotNull())
            .select("drive_id", "_cur.score_date", "_cur.score", "_cur.loaded_at",
                    "failed_ever", "n_rows"))
