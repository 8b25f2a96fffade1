"""Results that must not depend on the session, the file layout or earlier runs."""

import numpy as np
import pytest

from compare import mismatches
from vintra import catalog
from vintra.operators.samples import graded_samples
from vintra.sources.tables import read_table


@pytest.fixture(scope="module")
def foldered(spark, small_folder):
    """The tables written by Spark, as folders of part files."""
    from vintra.session import run_dir
    folder = run_dir(spark, "foldered")
    for name in ("wine_samples", "files", "drives", "drive_scores", "drive_models"):
        read_table(spark, small_folder, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name, key", [
    ("stream_grade_counts", ["quality"]), ("stream_batch_totals", ["batch_id"]),
    ("stream_current_scores", ["drive_id"]), ("stream_quality_scoring", ["sample_id"]),
    ("stream_orphan_files", ["file_id"]), ("stream_batch_selection", ["batch_id"])])
def test_streams_read_folders_like_files(spark, small_folder, foldered, name, key):
    one, many = (getattr(catalog, name)(spark, folder).toPandas() for folder in (small_folder, foldered))
    assert len(one) > 0
    assert mismatches(many, one, key) == []


def test_results_log_over_runs(spark, small_folder, scratch):
    for factor in (2, 10, 2):
        catalog.selective_verification_job(spark, small_folder, factor, scratch)
    log = spark.read.parquet(f"{scratch}/results").toPandas()
    assert not log.duplicated(["factor", "batch_id"]).any()
    assert log.groupby("factor").batch_id.apply(frozenset).nunique() == 1
    wide = log.pivot(index="batch_id", columns="factor", values="capture_rate").dropna()
    assert (wide[10] >= wide[2] - 1e-12).all()
    selected = spark.read.parquet(f"{scratch}/selected")
    assert {r["factor"] for r in selected.select("factor").distinct().collect()} == {2, 10}
    with pytest.raises(ValueError):
        catalog.selective_verification_job(spark, small_folder, 0.5, scratch)


def test_cross_validation_summary(spark, small_folder):
    folds = catalog.cv_scores(spark, small_folder).toPandas()
    summary = catalog.cv_summary(spark, small_folder).toPandas()
    ols = summary[summary.iloc[:, 0].astype(str).str.contains("ols|least", case=False)].iloc[0]
    numbers = [v for v in ols if isinstance(v, float)]
    r2 = folds["r2"].to_numpy()
    assert np.isclose(numbers, r2.mean(), atol=1e-9).any()
    assert np.isclose(numbers, r2.std(), atol=1e-9).any()


def test_prediction_preview(spark, small_folder):
    rows = catalog.prediction_preview(spark, small_folder).toPandas()
    assert len(rows) == 10 and rows.sample_id.is_monotonic_increasing
