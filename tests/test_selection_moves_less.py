"""What selection over many files keeps, repeats and hands to one task."""

from pyspark.sql import functions as F

from vintra import catalog
from vintra.operators import risk, selection
from vintra.plans import verification_jobs
from vintra.sources.tables import Tables


def test_copies_of_files_are_looked_for_after_they_are_dealt_out(spark, small_folder):
    plan = risk.unique_files(Tables(spark, small_folder).files, ["file_id", "batch_id"])
    lines = plan._jdf.queryExecution().sparkPlan().toString() + plan._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in lines.splitlines() if "Exchange" in line or "HashAggregate" in line]
    assert "Exchange" in steps[-1]


def test_stored_ranges_hold_only_what_selection_needs(spark, small_folder, monkeypatch):
    columns, in_ranges = [], selection._in_ranges
    monkeypatch.setattr(selection, "_in_ranges", lambda rows, *more: columns.extend(rows.columns) or in_ranges(rows, *more))
    t = Tables(spark, small_folder)
    verification_jobs.selective_verification_job(t.files, t.drives, t.drive_scores, t.drive_models, chunk_rows=100)
    assert sorted(columns) == ["batch_id", "file_id", "outcome", "risk", "size_blocks", "workload"]


def test_runs_of_several_factors_share_one_order_of_files(spark, small_folder, monkeypatch):
    walks, risk_walk = [], verification_jobs.risk_walk
    monkeypatch.setattr(verification_jobs, "risk_walk", lambda *a, **k: walks.append(1) or risk_walk(*a, **k))
    log = catalog.verification_run_log(spark, small_folder)
    assert len(walks) == 1
    assert log.count() == log.select("factor", "batch_id").distinct().count()
    assert {r["factor"] for r in log.select("factor").distinct().collect()} == {2, 10, 100}


def test_changes_keep_only_what_selection_needs(spark, small_folder, monkeypatch):
    columns, in_ranges = [], selection._in_ranges
    monkeypatch.setattr(selection, "_in_ranges", lambda rows, *more: columns.append(set(rows.columns)) or in_ranges(rows, *more))
    t = Tables(spark, small_folder)
    verification_jobs.flagged_files(t.files, t.drives, t.drive_scores, t.drive_models, chunk_rows=100)
    assert columns == [{"batch_id", "file_id", "outcome", "risk", "size_blocks", "workload"}]


def test_read_queues_keep_only_what_they_need(spark, small_folder, monkeypatch):
    columns, in_ranges = [], selection._in_ranges
    monkeypatch.setattr(selection, "_in_ranges", lambda rows, *more: columns.append(set(rows.columns)) or in_ranges(rows, *more))
    t = Tables(spark, small_folder)
    verification_jobs.drive_read_queues(t.files, t.drives, t.drive_scores, t.drive_models, chunk_rows=100)
    assert columns == [{"batch_id", "block_bytes", "drive_id", "file_id", "outcome", "risk", "size_blocks", "workload"}]


def test_weights_of_draws_follow_the_poisson_limits(spark):
    # e^-1 and 2e^-1 times 2^32 are 5e2d58d8.9 and bc5ab1b1.1 in hex.
    digests = {"00000000": 0, "5e2d58d8": 0, "5e2d58d9": 1, "bc5ab1b1": 1, "bc5ab1b2": 2, "ffffffff": 12}
    rows = spark.createDataFrame([(d + "0" * 24,) for d in digests], "digest string")
    got = {r[0][:8]: r[1] for r in rows.select("digest", verification_jobs.poisson_weight(F.col("digest"))).collect()}
    assert got == digests
