"""Model choice, score ranking, read queues and the backtest against plain recomputations."""

import numpy as np
import pytest

from vintra import catalog
from vintra.operators import risk
from vintra.operators.samples import graded_samples
from vintra.operators.tuning import lasso_grid_search
from vintra.plans import model_selection
from vintra.sources.tables import MEASUREMENTS, read_table


@pytest.fixture(params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_predictions_give_the_jobs_r2(spark, small_folder):
    got = catalog.elastic_net_predictions(spark, small_folder).toPandas()
    job = catalog.elastic_net_quality_job(spark, small_folder).first()
    sse = ((got.quality - got.prediction) ** 2).sum()
    assert len(got) == job["n_test"] and got.sample_id.is_unique
    assert 1 - sse / ((got.quality - got.quality.mean()) ** 2).sum() == pytest.approx(job["r2"], rel=1e-9)
    preview = catalog.prediction_preview(spark, small_folder).toPandas()
    assert list(preview.sample_id) == sorted(got.sample_id)[:10]


def test_auc_counts_pairs(spark, folder):
    scores = read_table(spark, folder, "drive_scores").toPandas()
    drives = read_table(spark, folder, "drives").toPandas().dropna(subset=["model"])
    drives["model"] = drives.model.str.strip().str.upper()
    failed = scores[scores.failed == 1].groupby(["drive_id", "score_date"]).size()
    days = (scores.dropna(subset=["score"]).sort_values(["loaded_at", "score"])
            .groupby(["drive_id", "score_date"]).tail(1).merge(drives[["drive_id", "model"]], on="drive_id"))
    days["bad"] = [(d, s) in failed.index for d, s in zip(days.drive_id, days.score_date)]
    got = {r["model"]: r for r in catalog.failure_score_auc(spark, folder).collect()}
    assert set(got) == set(days.model)
    for model, part in days.groupby("model"):
        bad, good = part[part.bad].score.tolist(), part[~part.bad].score.tolist()
        won = sum((b > g) + (b == g) / 2 for b in bad for g in good)
        assert (got[model]["n_days"], got[model]["failed_days"]) == (len(part), len(bad))
        assert got[model]["auc"] == (pytest.approx(won / len(bad) / len(good)) if bad and good else None)


def test_read_queues_hold_every_selected_file_once(spark, folder):
    got = catalog.drive_read_queues_job(spark, folder).toPandas()
    selected = catalog.select_for_verification(spark, folder).toPandas()
    assert sorted(got.file_id) == sorted(selected.file_id)
    files = read_table(spark, folder, "files").toPandas().drop_duplicates("file_id").set_index("file_id")
    for drive, queue in got.sort_values("position").groupby("drive_id"):
        of = files.loc[queue.file_id]
        assert (of.drive_id == drive).all()
        assert list(queue.position) == list(range(1, len(queue) + 1))
        order = list(zip(-of.size_blocks, of.index))
        assert order == sorted(order)
        assert list(queue.bytes) == list((of.size_blocks * of.block_bytes).astype("int64"))
        assert list(queue.bytes_before) == list(queue.bytes.cumsum() - queue.bytes)


def test_backtest_uses_only_scores_known_at_creation(spark, folder):
    t = lambda name: read_table(spark, folder, name)
    tables = [t(n) for n in ("files", "drives", "drive_scores", "drive_models")]
    got = risk.eligible_when_written(*tables).toPandas()
    assert got.file_id.is_unique
    got = got.set_index("file_id")
    scores = {d: g for d, g in tables[2].toPandas().groupby("drive_id")}
    priors = {r["drive_id"]: r for r in catalog.attach_priors(spark, folder).where("known").collect()}
    expected = {}
    # without nulls the ids stay integers in pandas
    whole = tables[0].where("drive_id IS NOT NULL AND size_blocks IS NOT NULL").toPandas()
    for f in whole.drop_duplicates("file_id").itertuples():
        rows = scores.get(f.drive_id)
        if rows is None or f.drive_id not in priors:
            continue
        known = rows[rows.score.notna() & (rows.loaded_at <= f.created_at)]
        if len(known):
            score = known.sort_values(["score_date", "loaded_at", "score"]).score.iloc[-1]
            p = priors[f.drive_id]
            up, down = score * p["pi"] / p["rho"], (1 - score) * (1 - p["pi"]) / (1 - p["rho"])
            hit = any(d >= f.created_at.date() for d in rows[rows.failed == 1].score_date)
            expected[f.file_id] = (up / (up + down) * f.size_blocks / 2e10, int(hit))
    assert set(expected) == set(got.index)
    for file_id, (r, hit) in expected.items():
        assert got.risk[file_id] == pytest.approx(r, rel=1e-9) and got.outcome[file_id] == hit
    per_batch = catalog.selection_backtest_job(spark, folder).toPandas().set_index("batch_id")
    assert per_batch.n_files.to_dict() == got.groupby("batch_id").size().to_dict()
    assert per_batch.hits.to_dict() == got.groupby("batch_id").outcome.sum().to_dict()
    assert (per_batch.captured <= per_batch[["hits", "n_selected"]].min(axis=1)).all()


def test_best_model_grades_every_ungraded_sample(spark, small_folder, scratch):
    wine = read_table(spark, small_folder, "wine_samples")
    got = model_selection.quality_model_selection_job(spark, wine, scratch).toPandas()
    assert list(got.model) == ["ols", "ridge", "elastic_net", "lasso", "forest"]
    assert got[got.best].rmse.tolist() == [got.rmse.min()] and (got.mae <= got.rmse).all()
    job = catalog.elastic_net_quality_job(spark, small_folder).first()
    net = got[got.model == "elastic_net"].iloc[0]
    assert (net.n_test, net.weighted_f1) == (job["n_test"], pytest.approx(job["weighted_f1"]))
    assert net.r2 == pytest.approx(job["r2"], rel=1e-9)
    grades = spark.read.parquet(f"{scratch}/grades")
    unlabelled = catalog.score_unlabelled_samples(spark, small_folder)
    assert sorted(r[0] for r in grades.select("sample_id").collect()) == sorted(
        r[0] for r in unlabelled.select("sample_id").collect())


def test_written_lasso_is_the_optimum_for_the_chosen_alpha(spark, small_folder, scratch):
    wine = read_table(spark, small_folder, "wine_samples")
    grid = lasso_grid_search(spark, wine, coefficients_path=f"{scratch}/terms").where("best").collect()
    terms = {r[0]: r[1] for r in spark.read.parquet(f"{scratch}/terms").collect()}
    rows = graded_samples(wine).toPandas()
    x, slopes = rows[list(MEASUREMENTS)].to_numpy(), np.array([terms[m] for m in MEASUREMENTS])
    fitted = x @ slopes
    left = rows.quality - rows.quality.mean() - (fitted - fitted.mean())
    pull = (x - x.mean(axis=0)).T @ left.to_numpy() / len(rows)
    alpha = grid[0]["alpha"]
    # A slope in use is pulled by exactly alpha towards its sign, an unused one by no more.
    assert len(grid) == 1 and np.allclose(pull[slopes != 0], alpha * np.sign(slopes[slopes != 0]), rtol=1e-6)
    assert (np.abs(pull[slopes == 0]) <= alpha * (1 + 1e-6)).all()
