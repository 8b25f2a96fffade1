"""Every job of the package as a function of ``(spark, folder)``.

``folder`` holds the input tables as Parquet (``wine_samples``, ``drives``,
``drive_scores``, ``drive_models``, ``files``).  Each function reads what it
needs with the declared schemas and returns the job's result as a lazy
DataFrame (jobs that fit models or write state run those steps first).
Jobs that write state put it in a fresh folder under the session's shared
checkpoint location (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintra.operators import (drives as drv, features, metrics, read_budget, risk, samples, selection,
                              splits, tuning)
from vintra.operators.linear import Penalty
from vintra.plans import (calibration_jobs, forest_jobs, importance_jobs, linear_jobs, model_selection, score_merge,
                          verification_jobs)
from vintra.session import run_dir
from vintra.sources import registrations
from vintra.sources.tables import LABEL, Tables
from vintra.streaming import jobs as streaming_jobs


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _fleet(spark, folder):
    t = _t(spark, folder)
    return t.drives, t.drive_scores, t.drive_models


def _eligible(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return risk.eligible_files(t.files, t.drives, t.drive_scores, t.drive_models)


def _stand_in_scored(spark, folder) -> DataFrame:
    """Graded samples scored by the fixed stand-in predictor."""
    return (samples.graded_samples(_t(spark, folder).wine_samples)
            .withColumn("prediction", metrics.stand_in_prediction()))


# --- lab samples ---------------------------------------------------------------

def hash_features(spark, folder):
    return features.hash_features(_t(spark, folder).wine_samples)


def assemble_features(spark, folder):
    return features.assemble_features(_t(spark, folder).wine_samples)


def random_split(spark, folder):
    return (splits.random_split(samples.graded_samples(_t(spark, folder).wine_samples))
            .select("sample_id", "u", "split"))


def exact_split(spark, folder):
    return (splits.exact_split(samples.graded_samples(_t(spark, folder).wine_samples))
            .select("sample_id", "u", "split"))


def stratified_split(spark, folder):
    return (splits.stratified_split(samples.graded_samples(_t(spark, folder).wine_samples))
            .select("sample_id", LABEL, "split"))


def assign_folds(spark, folder):
    return (splits.assign_folds(samples.graded_samples(_t(spark, folder).wine_samples))
            .select("sample_id", "fold"))


def validate_wine_samples(spark, folder):
    return samples.quarantine_incomplete(_t(spark, folder).wine_samples,
                                         f"{run_dir(spark, 'incomplete-samples')}/quarantine")


def grade_counts(spark, folder):
    return samples.grade_counts(_t(spark, folder).wine_samples)


def feature_moments(spark, folder):
    return samples.feature_moments(_t(spark, folder).wine_samples)


def fit_ols(spark, folder):
    return linear_jobs.fit_table(spark, _t(spark, folder).wine_samples, Penalty.ols())


def fit_ridge(spark, folder):
    return linear_jobs.fit_table(spark, _t(spark, folder).wine_samples, Penalty.ridge(1.0))


def fit_lasso(spark, folder):
    return linear_jobs.fit_table(spark, _t(spark, folder).wine_samples, Penalty.lasso(1.0))


def fit_elastic_net(spark, folder):
    return linear_jobs.fit_table(spark, _t(spark, folder).wine_samples, linear_jobs.ELASTIC_NET)


def weighted_f1(spark, folder):
    return metrics.weighted_f1(_stand_in_scored(spark, folder))


def confusion_counts(spark, folder):
    return metrics.confusion_counts(_stand_in_scored(spark, folder))


def per_grade_f1(spark, folder):
    return metrics.per_grade_f1(_stand_in_scored(spark, folder))


def row_errors(spark, folder):
    return (metrics.row_errors(_stand_in_scored(spark, folder))
            .select("sample_id", LABEL, "prediction", "abs_error", "pct_error"))


def regression_metrics(spark, folder):
    return metrics.regression_metrics(_stand_in_scored(spark, folder))


def score_unlabelled_samples(spark, folder):
    return linear_jobs.score_unlabelled_samples(
        _t(spark, folder).wine_samples, f"{run_dir(spark, 'unlabelled-scores')}/predictions")


def cv_scores(spark, folder):
    return tuning.cv_scores(spark, _t(spark, folder).wine_samples)


def cv_summary(spark, folder):
    return tuning.cv_summary(spark, _t(spark, folder).wine_samples)


def lasso_grid_search(spark, folder):
    return tuning.lasso_grid_search(spark, _t(spark, folder).wine_samples,
                                    coefficients_path=f"{run_dir(spark, 'lasso')}/coefficients")


def elastic_net_quality_job(spark, folder):
    wine = linear_jobs.read_samples(spark, f"{folder.rstrip('/')}/wine_samples.parquet")
    return linear_jobs.elastic_net_quality_job(spark, wine)


def prediction_preview(spark, folder):
    return metrics.preview(elastic_net_predictions(spark, folder))


def elastic_net_predictions(spark, folder):
    return linear_jobs.elastic_net_predictions(_t(spark, folder).wine_samples)


def quality_model_selection_job(spark, folder):
    return model_selection.quality_model_selection_job(spark, _t(spark, folder).wine_samples,
                                                       run_dir(spark, "quality-model"))


def hashed_elastic_net_job(spark, folder):
    return linear_jobs.hashed_elastic_net_job(spark, _t(spark, folder).wine_samples)


def linear_model_study_job(spark, folder):
    return linear_jobs.linear_model_study_job(spark, _t(spark, folder).wine_samples)


def forest_predict(spark, folder):
    return forest_jobs.forest_predict(_t(spark, folder).wine_samples)


def forest_tree_stats(spark, folder):
    return forest_jobs.forest_tree_stats(spark, _t(spark, folder).wine_samples)


def feature_importances(spark, folder):
    return forest_jobs.feature_importances(spark, _t(spark, folder).wine_samples)


def tree_nodes(spark, folder):
    return forest_jobs.tree_nodes(spark, _t(spark, folder).wine_samples,
                                  f"{run_dir(spark, 'small-forest')}/model")


def forest_quality_tuning_job(spark, folder):
    return forest_jobs.forest_quality_tuning_job(spark, _t(spark, folder).wine_samples,
                                                 run_dir(spark, "forest-tuning"))


def forest_error_study_job(spark, folder):
    return forest_jobs.forest_error_study_job(spark, _t(spark, folder).wine_samples,
                                              output_dir=run_dir(spark, "forest-error-study"))


def approx_feature_quantiles(spark, folder):
    return samples.approx_feature_quantiles(_t(spark, folder).wine_samples)


# --- drives and files -------------------------------------------------------------

def attach_priors(spark, folder):
    t = _t(spark, folder)
    return drv.attach_priors(t.drives, t.drive_models)


def calibrate_scores(spark, folder):
    return drv.calibrate_scores(*_fleet(spark, folder))


def model_failure_rates(spark, folder):
    return drv.model_failure_rates(*_fleet(spark, folder))


def calibration_reliability(spark, folder):
    return drv.calibration_reliability(*_fleet(spark, folder))


def approx_calibrated_quantiles(spark, folder):
    return drv.approx_calibrated_quantiles(*_fleet(spark, folder))


def failure_score_auc(spark, folder):
    t = _t(spark, folder)
    return drv.failure_score_auc(t.drives, t.drive_scores)


def upsert_current_scores(spark, folder):
    scores = _t(spark, folder).drive_scores
    return score_merge.upsert_current_scores(spark, scores,
                                             run_dir(spark, "current-scores"))


def attach_scores(spark, folder):
    t = _t(spark, folder)
    return risk.attach_scores(t.files, t.drive_scores)


def batch_totals(spark, folder):
    t = _t(spark, folder)
    return risk.batch_totals(t.files, t.drive_scores)


def orphan_files(spark, folder):
    t = _t(spark, folder)
    return risk.orphan_files(t.files, t.drives, t.drive_scores, t.drive_models)


def load_file_registrations(spark, folder):
    return registrations.load_file_registrations(spark, _t(spark, folder).files,
                                                 run_dir(spark, "file-registrations"))


def item_risk(spark, folder):
    t = _t(spark, folder)
    return risk.item_risk(t.files, t.drives, t.drive_scores, t.drive_models)


def exactly_one_probability(spark, folder):
    return risk.exactly_one_probability(_eligible(spark, folder))


def batches_within_budget(spark, folder):
    return risk.batches_within_budget(_eligible(spark, folder))


def drive_risk_exposure(spark, folder):
    t = _t(spark, folder)
    return risk.drive_risk_exposure(t.files, t.drives, t.drive_scores, t.drive_models)


def approx_risk_quantiles(spark, folder):
    return risk.approx_risk_quantiles(_eligible(spark, folder))


def approx_distinct_drives_per_batch(spark, folder):
    return risk.approx_distinct_drives(_t(spark, folder).files)


def _walk(spark, folder) -> selection.RiskWalk:
    """Risk walk of the eligible files; hot batches are found from raw registration counts."""
    sizes = selection.group_sizes(_t(spark, folder).files)
    return selection.risk_walk(_eligible(spark, folder), sizes=sizes)


def rank_by_risk(spark, folder):
    return selection.rank_by_risk(_walk(spark, folder))


def residual_risk(spark, folder):
    return selection.residual_risk(_walk(spark, folder))


def select_for_verification(spark, folder, factor: float = 2):
    return selection.selected_files(_walk(spark, folder), factor)


def capture_rate_by_model(spark, folder):
    return selection.capture_rate_by_model(_walk(spark, folder))


def selective_verification_job(spark, folder, factor: float = 2, output_dir: str | None = None):
    """One run; give the same ``output_dir`` again to add to its results log."""
    t = _t(spark, folder)
    return verification_jobs.selective_verification_job(
        t.files, t.drives, t.drive_scores, t.drive_models, factor,
        output_dir=output_dir or run_dir(spark, "selective-verification"))


def verification_run_log(spark, folder, factors=(2, 10, 100, 2)):
    """The results log after one run for each of ``factors``; a repeated factor adds nothing."""
    t, output_dir = _t(spark, folder), run_dir(spark, "verification-log")
    verification_jobs.selective_verification_runs(t.files, t.drives, t.drive_scores, t.drive_models, factors, output_dir)
    return verification_jobs.read_log(spark, output_dir).select(
        F.col("factor").cast("int"), "workload", F.col("batch_id").cast("string"), "overhead", "capture_rate")


def verification_factor_sweep(spark, folder):
    t = _t(spark, folder)
    return verification_jobs.verification_factor_sweep(t.files, t.drives, t.drive_scores,
                                                       t.drive_models)


def selection_backtest_job(spark, folder):
    t = _t(spark, folder)
    return verification_jobs.selection_backtest(t.files, t.drives, t.drive_scores, t.drive_models)


def drive_read_queues_job(spark, folder):
    t = _t(spark, folder)
    return verification_jobs.drive_read_queues(t.files, t.drives, t.drive_scores, t.drive_models)


def verification_intervals(spark, folder):
    t = _t(spark, folder)
    return verification_jobs.verification_intervals(t.files, t.drives, t.drive_scores, t.drive_models)


def verification_changes_job(spark, folder):
    t = _t(spark, folder)
    return verification_jobs.verification_changes(t.files, t.drives, t.drive_scores, t.drive_models,
                                                  run_dir(spark, "kept-selection"))


def read_budget_job(spark, folder, budget=0.05):
    t = _t(spark, folder)
    return read_budget.files_within_budget(t.files, t.drives, t.drive_scores, t.drive_models, budget)


def calibration_refit_job(spark, folder):
    return calibration_jobs.calibration_refit(*_fleet(spark, folder), run_dir(spark, "calibration"))


# --- more on samples and forests ---------------------------------------------------

def leak_free_split(spark, folder):
    return (splits.leak_free_split(samples.graded_samples(_t(spark, folder).wine_samples))
            .select("sample_id", "group_id", "split"))


def forest_rules_job(spark, folder):
    return forest_jobs.forest_rules_job(spark, _t(spark, folder).wine_samples, run_dir(spark, "forest-rules"))


def monthly_refit_job(spark, folder):
    return linear_jobs.monthly_refit_job(spark, _t(spark, folder).wine_samples)


def lasso_path(spark, folder):
    return linear_jobs.lasso_path(spark, _t(spark, folder).wine_samples)


def permutation_importances(spark, folder):
    return importance_jobs.permutation_importances(_t(spark, folder).wine_samples)


# --- streams ----------------------------------------------------------------------

def stream_grade_counts(spark, folder):
    return streaming_jobs.stream_grade_counts(spark, folder, run_dir(spark, "grade-counts"))


def stream_batch_totals(spark, folder):
    return streaming_jobs.stream_batch_totals(spark, folder, run_dir(spark, "batch-totals"))


def stream_current_scores(spark, folder):
    return streaming_jobs.stream_current_scores(spark, folder, run_dir(spark, "current-scores"))


def stream_quality_scoring(spark, folder):
    return streaming_jobs.stream_quality_scoring(spark, folder, run_dir(spark, "quality-scoring"))


def stream_orphan_files(spark, folder):
    return streaming_jobs.stream_orphan_files(spark, folder, run_dir(spark, "orphan-files"))


def stream_batch_selection(spark, folder):
    return streaming_jobs.stream_batch_selection(spark, folder, run_dir(spark, "batch-selection"))
