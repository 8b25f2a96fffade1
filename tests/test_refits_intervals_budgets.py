"""Refits by month, the lasso path, scrambled measurements, learned calibration, read budgets and
intervals against plain recomputations on small data; kept selections."""

import hashlib
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vintra import catalog
from vintra.operators.isotonic import apply_function, learned_function
from vintra.operators.lasso_path import lasso_knots
from vintra.operators.linear import Moments, Penalty, fit_from_moments, fit_linear, moments
from vintra.operators.read_budget import files_within_budget
from vintra.operators.samples import graded_samples
from vintra.plans import importance_jobs, verification_jobs
from vintra.plans.calibration_jobs import calibration_refit
from vintra.plans.linear_jobs import ELASTIC_NET
from vintra.sources import versions
from vintra.sources.tables import LABEL, MEASUREMENTS, read_table


def fleet(spark, folder):
    return [read_table(spark, folder, name) for name in ("drives", "drive_scores", "drive_models")]


def test_monthly_refits_equal_separate_fits(spark, odd_folder):
    rows = graded_samples(read_table(spark, odd_folder, "wine_samples")).where("received_at IS NOT NULL").cache()
    got = {r["month"]: r for r in catalog.monthly_refit_job(spark, odd_folder).collect()}
    months = sorted({r[0] for r in rows.select(F.trunc("received_at", "month")).distinct().collect()})
    assert sorted(got) == months[1:]
    for month in months[1:]:
        earlier = rows.where(F.col("received_at") < F.lit(month))
        now = rows.where(F.trunc("received_at", "month") == F.lit(month))
        errors = now.select((fit_linear(earlier, ELASTIC_NET).prediction() - F.col(LABEL)).alias("e"), LABEL).toPandas()
        row = got[month]
        assert (row["n_train"], row["n_test"]) == (earlier.count(), len(errors))
        assert row["rmse"] == pytest.approx(math.sqrt((errors.e ** 2).mean()), rel=1e-6)
        assert row["mae"] == pytest.approx(errors.e.abs().mean(), rel=1e-6)
        assert row["bias"] == pytest.approx(errors.e.mean(), abs=1e-6)
        spread = ((errors.quality - errors.quality.mean()) ** 2).sum()
        assert row["r2"] == (pytest.approx(1 - (errors.e ** 2).sum() / spread, abs=1e-6) if spread else None)


def check_path(m, features):
    knots = lasso_knots(m)
    assert not knots[0].slopes.any() and knots[-1].alpha == 0
    for a, b in zip(knots, knots[1:]):
        assert a.alpha > b.alpha
        for share in (0.001, 0.5, 0.999):
            fit = fit_from_moments(m, Penalty.lasso(a.alpha + share * (b.alpha - a.alpha)), features)
            slopes = a.slopes + share * (b.slopes - a.slopes)
            scale = np.sqrt(np.diag(m.cov)[:-1])
            assert np.abs((slopes - fit.coefficients) * scale).max() < 1e-7
    inside = [frozenset(np.flatnonzero(a.slopes + b.slopes)) for a, b in zip(knots, knots[1:])]
    assert all(a != b for a, b in zip(inside, inside[1:]))
    return knots


def test_lasso_path_of_samples(spark, small_folder):
    m = moments(graded_samples(read_table(spark, small_folder, "wine_samples")))[None]
    knots = check_path(m, MEASUREMENTS)
    table = catalog.lasso_path(spark, small_folder).toPandas()
    assert len(table) == len(knots) * 12 and table.step.max() == len(knots) - 1
    assert table[(table.step == 0) & (table.term == "intercept")].estimate.item() == pytest.approx(m.mean[-1])


@pytest.mark.parametrize("seed", range(12))
def test_lasso_path_with_slopes_that_leave(seed):
    random = np.random.default_rng(seed)
    x = random.normal(size=(60, 6)) @ random.normal(size=(6, 6))
    if seed % 3 == 0:
        x[:, 5] = 2.5  # never varies
    rows = np.column_stack([x, x @ random.normal(size=6) + random.normal(size=60)])
    centred = rows - rows.mean(axis=0)
    check_path(Moments(60, rows.mean(axis=0), centred.T @ centred), tuple("abcdef"))


def test_lasso_path_of_equal_grades():
    knots = lasso_knots(Moments(3, np.array([1.0, 5.0]), np.array([[2.0, 0.0], [0.0, 0.0]])))
    assert [(k.alpha, k.intercept, list(k.slopes)) for k in knots] == [(0.0, 5.0, [0.0])]


def best_steps(shares, weights):
    """The isotonic fit by its max-min formula."""
    n, w = len(shares), np.array(weights, dtype=float)
    mean = lambda a, b: np.dot(shares[a:b + 1], w[a:b + 1]) / w[a:b + 1].sum()
    return [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_learned_function_is_the_isotonic_fit(spark):
    random = np.random.default_rng(5)
    rows = pd.DataFrame({"g": np.where(np.arange(120) % 4 == 0, "b", "a"), "score": np.arange(120) / 120, "n": random.integers(1, 5, 120)})
    rows["failures"] = random.binomial(rows.n, rows.score)
    points = learned_function(spark.createDataFrame(rows), "g").cache()
    own = apply_function(spark.createDataFrame(rows), points, "g").toPandas()
    between = points.toPandas()
    for name, part in rows.groupby("g"):
        want = best_steps((part.failures / part.n).to_numpy(), part.n.to_numpy())
        got = own[own.g == name].sort_values("score")
        assert np.allclose(got.learned, want)
        assert (got.learned * got.n).sum() == pytest.approx(part.failures.sum())
        probes = spark.createDataFrame([(name, float(x)) for x in np.linspace(-0.5, 1.5, 41)], "g string, score double")
        at = apply_function(probes, points, "g").toPandas()
        line = between[between.g == name].sort_values("score")
        assert len(at) == 41 and np.allclose(at.learned, np.interp(at.score, line.score, line.probability))


def test_calibration_refit(spark, small_folder, scratch):
    got = calibration_refit(*fleet(spark, small_folder), f"{scratch}/a").toPandas().set_index("model")
    auc = catalog.failure_score_auc(spark, small_folder).toPandas().set_index("model")
    assert (got.n_train + got.n_test).equals(auc.n_days.reindex(got.index))
    assert (got.train_failures + got.test_failures).equals(auc.failed_days.reindex(got.index))
    for errors in (got.brier_learned, got.brier_prior):
        assert errors.dropna().between(0, 1).all()
    # without training days nothing is learned, without test days nothing is measured
    untrained = calibration_refit(*fleet(spark, small_folder), f"{scratch}/b", date(2000, 1, 1)).toPandas()
    assert (untrained.n_train == 0).all() and untrained.brier_learned.isna().all() and untrained.brier_prior.notna().all()
    untested = calibration_refit(*fleet(spark, small_folder), f"{scratch}/c", date(2100, 1, 1)).toPandas()
    assert untested[["brier_learned", "brier_prior", "learned_better"]].isna().all(axis=None)


@pytest.mark.parametrize("budget", [0, 0.05, 0.6, 1])
def test_read_budget(spark, odd_folder, budget):
    files = read_table(spark, odd_folder, "files")
    got = files_within_budget(files, *fleet(spark, odd_folder), budget).toPandas().sort_values("rank")
    sizes = files.select("file_id", (F.col("size_blocks") * F.col("block_bytes")).alias("bytes")).distinct()
    want = (catalog.item_risk(spark, odd_folder).join(sizes, "file_id").toPandas()
            .sort_values(["calibrated", "file_id"], ascending=[False, True]))
    so_far = want.bytes.cumsum()
    want = want[so_far <= budget * want.bytes.sum()]
    assert got.file_id.tolist() == want.file_id.tolist() and got["rank"].tolist() == list(range(1, len(want) + 1))
    assert got.bytes_so_far.tolist() == want.bytes.cumsum().tolist()


def test_read_budget_outside_its_range(spark, small_folder):
    with pytest.raises(ValueError):
        catalog.read_budget_job(spark, small_folder, 1.5)


def test_verification_intervals(spark, odd_folder):
    got = catalog.verification_intervals(spark, odd_folder).toPandas()
    t = [read_table(spark, odd_folder, "files"), *fleet(spark, odd_folder)]
    walk = verification_jobs.risk_walk(verification_jobs.eligible_files(*t))
    batches = verification_jobs.batch_selection_summary(walk, verification_jobs.SWEEP_FACTORS).toPandas()

    def weight(replicate, batch):
        draw = int(hashlib.md5(f"{replicate}:{batch}".encode()).hexdigest()[:8], 16) / 2 ** 32
        k, total = 0, math.exp(-1)
        while total <= draw:
            k += 1
            total += math.exp(-1) / math.factorial(k)
        return k

    weights = {b: np.array([weight(r, b) for r in range(1000)]) for b in batches.batch_id.unique()}
    assert len(got) == len(batches.groupby(["factor", "workload"]))
    for row in got.itertuples():
        own = batches[(batches.factor == row.factor) & (batches.workload == row.workload)]
        w = np.array([weights[b] for b in own.batch_id])
        kept = w.sum(axis=0) > 0
        place = math.ceil(kept.sum() / 40)
        assert row.n_batches == len(own)
        for rates, mean, low, high in ((own.overhead, row.mean_overhead, row.overhead_low, row.overhead_high),
                                       (own.capture_rate, row.mean_capture_rate, row.capture_low, row.capture_high)):
            means = np.sort(rates.to_numpy() @ w[:, kept] / w[:, kept].sum(axis=0))
            assert (mean, low, high) == pytest.approx((rates.mean(), means[place - 1], means[-place]), rel=1e-9)


def test_changes_lead_from_one_selection_to_the_next(spark, odd_folder, scratch):
    t = [read_table(spark, odd_folder, "files"), *fleet(spark, odd_folder)]
    ids = lambda df: {r["file_id"] for r in df.collect()}
    now = ids(catalog.select_for_verification(spark, odd_folder))
    changes = verification_jobs.verification_changes(*t, f"{scratch}/a").cache()
    cutoff = F.lit("2026-06-01T00:00:00Z").cast("timestamp")
    earlier = ids(verification_jobs.flagged_files(t[0].where(F.col("registered_at") < cutoff), t[1],
                                                  t[2].where(F.col("loaded_at") < cutoff), t[3]).where("selected"))
    added, dropped = (ids(changes.where(F.col("change") == c)) for c in ("added", "dropped"))
    assert (earlier | added) - dropped == now and not added & earlier and dropped <= earlier
    # the next run starts from the kept selection, so nothing has changed
    assert verification_jobs.verification_changes(*t, f"{scratch}/a").count() == 0
    assert ids(verification_jobs.verification_changes(*t, f"{scratch}/b", "2000-01-01T00:00:00Z").where("change = 'added'")) == now


def test_readers_see_whole_versions(spark, scratch):
    assert versions.read_current(spark, scratch) is None
    versions.publish(spark.range(5), scratch)
    reader = versions.read_current(spark, scratch)
    spark.range(100).write.parquet(f"{scratch}/table-unfinished")  # a writer that stopped before the end
    assert versions.read_current(spark, scratch).count() == 5
    versions.publish(spark.range(7), scratch)
    assert (reader.count(), versions.read_current(spark, scratch).count()) == (5, 7)


def test_scrambled_measurements(spark, small_folder):
    rows = graded_samples(read_table(spark, small_folder, "wine_samples")).select("sample_id", *MEASUREMENTS, LABEL)
    got = importance_jobs.scrambled(rows).toPandas()
    plain = rows.toPandas().sort_values("sample_id")
    for name in MEASUREMENTS:
        order = sorted(plain.sample_id, key=lambda i: (hashlib.md5(f"{name}:{i}".encode()).hexdigest(), i))
        want = plain.assign(**{name: plain.set_index("sample_id")[name].loc[order].to_numpy()})
        own = got[got.measurement == name].drop(columns="measurement").sort_values("sample_id")
        pd.testing.assert_frame_equal(own.reset_index(drop=True), want.reset_index(drop=True))
