"""Risk walk and greedy selection against an exhaustive search over k."""

import math
import random

import pytest
from pyspark.sql import functions as F

from vintra.operators import selection
from vintra.operators.risk import error_bound

SCHEMA = ("batch_id string, file_id bigint, workload string, model string, risk double, "
          "size_blocks bigint, outcome int")


def exactly_one(risks):
    if not risks:
        return 0.0
    certain = [r for r in risks if r >= 1]
    rest = [r for r in risks if r < 1]
    keep = math.prod(1 - r for r in rest)
    if len(certain) >= 2:
        return 0.0
    if len(certain) == 1:
        return keep
    return keep * sum(r / (1 - r) for r in rest)


def brute_force(rows, factor):
    """Selected file ids per batch straight from the definition (smallest passing k)."""
    out = {}
    for batch in {r[0] for r in rows}:
        files = sorted((r for r in rows if r[0] == batch), key=lambda r: (-r[4], r[1]))
        total = sum(r[5] for r in files)
        if factor == 0 or total == 0:
            out[batch] = []
            continue
        bound = error_bound(factor)
        for k in range(len(files) + 1):
            rest = [r[4] for r in files[k:]]
            if exactly_one(rest) / (8 * total) <= bound:
                out[batch] = [r[1] for r in files[:k]]
                break
    return out


def selected(spark, rows, factor, chunk_rows=selection.DEFAULT_CHUNK_ROWS):
    df = spark.createDataFrame(rows, SCHEMA)
    walked = selection.risk_walk(df, chunk_rows=chunk_rows)
    got = {}
    for r in selection.selected_files(walked, factor).orderBy("rank").collect():
        got.setdefault(r["batch_id"], []).append(r["file_id"])
    return got


def factor_for_cap(cap, total):
    """Factor whose residual bound, times 8 T, equals ``cap`` (so E <= cap passes)."""
    return 8 * total * 1.1e-15 / cap


@pytest.mark.parametrize("cap,expected", [(0.5, []), (0.4, [1]), (0.2, [1, 2]),
                                          (0.01, [1, 2, 0, 3])])
def test_worked_example(spark, cap, expected):
    risks = [0.1, 0.3, 0.3, 0.05]
    rows = [("b", i, "small", "M", r, 1, 0) for i, r in enumerate(risks)]
    got = selected(spark, rows, factor_for_cap(cap, 4))
    assert got.get("b", []) == expected


def test_non_monotone_residual(spark):
    # residuals after k = 0..3 are 0.027, 0.18, 0.9, 0: the bound 0.05 holds at once
    rows = [("b", i, "small", "M", 0.9, 1, 0) for i in range(3)]
    assert selected(spark, rows, factor_for_cap(0.05, 3)).get("b", []) == []


def test_factor_zero_selects_nothing(spark):
    rows = [("b", i, "small", "M", 0.5, 1, 1) for i in range(3)]
    assert selected(spark, rows, 0) == {}


def test_negative_factor_rejected():
    with pytest.raises(ValueError):
        error_bound(-1)


def random_rows(seed, batches=6, max_files=30):
    rnd = random.Random(seed)
    rows, fid = [], 0
    for b in range(batches):
        for _ in range(rnd.randint(1, max_files)):
            # coarse values so that equal risks (ties) are common; a few certain files
            risk = rnd.choice([0.0, 1e-13, 2e-13, 5e-12, 1e-3, 0.2, 0.5, 0.9, 1.0])
            rows.append((f"b{b}", fid, "small", "M", risk, rnd.randint(0, 4), rnd.randint(0, 1)))
            fid += 1
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("chunk_rows", [selection.DEFAULT_CHUNK_ROWS, 7])
def test_matches_exhaustive_search(spark, seed, chunk_rows):
    rows = random_rows(seed)
    for factor in (1e-12, 1.0, 2.0, 1e6):
        want = {b: ids for b, ids in brute_force(rows, factor).items() if ids}
        assert selected(spark, rows, factor, chunk_rows=chunk_rows) == want


def test_chunked_walk_equals_single_task_walk(spark):
    rows = random_rows(11, batches=3, max_files=60)
    df = spark.createDataFrame(rows, SCHEMA)
    cols = ["file_id", "pos", "rank", "n", "T", "e_walk", "walk_blocks", "walk_failed"]
    whole_walk = selection.risk_walk(df)
    split_walk = selection.risk_walk(df, chunk_rows=5)
    assert not whole_walk.chunked and split_walk.chunked
    whole = whole_walk.rows.select(*cols).orderBy("file_id").collect()
    split = split_walk.rows.select(*cols).orderBy("file_id").collect()
    for a, b in zip(whole, split):
        assert a[:5] == b[:5] and a[6:] == b[6:]
        assert math.isclose(a["e_walk"], b["e_walk"], rel_tol=1e-12, abs_tol=1e-300)


def test_larger_factor_never_selects_fewer(spark):
    rows = random_rows(5)
    df = spark.createDataFrame(rows, SCHEMA)
    summary = selection.batch_selection_summary(selection.risk_walk(df), (1, 2, 10, 100))
    per_batch = {}
    for r in summary.collect():
        per_batch.setdefault(r["batch_id"], {})[r["factor"]] = r["n_selected"]
    for counts in per_batch.values():
        assert counts[1] <= counts[2] <= counts[10] <= counts[100]


def test_summary_matches_selected_files(spark):
    rows = random_rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    walked = selection.risk_walk(df)
    summary = {r["batch_id"]: r for r in selection.batch_selection_summary(walked, (2,)).collect()}
    chosen = selection.selected_files(walked, 2).groupBy("batch_id").agg(
        F.count("*").alias("n"), F.sum("size_blocks").alias("blocks")).collect()
    for r in chosen:
        assert summary[r["batch_id"]]["n_selected"] == r["n"]
        assert summary[r["batch_id"]]["selected_blocks"] == r["blocks"]
    # capture rate is 1 for batches without failures
    for r in summary.values():
        if r["failures"] == 0:
            assert r["capture_rate"] == 1.0


def test_rerun_appends_no_batch_twice(spark, small_folder, scratch):
    from vintra.plans import verification_jobs
    from vintra.sources.tables import read_table

    t = lambda name: read_table(spark, small_folder, name)
    args = (t("files"), t("drives"), t("drive_scores"), t("drive_models"))
    first = verification_jobs.selective_verification_job(*args, output_dir=scratch).count()
    verification_jobs.selective_verification_job(*args, output_dir=scratch)
    verification_jobs.selective_verification_job(*args, factor=10, output_dir=scratch)
    log = verification_jobs.read_log(spark, scratch)
    assert log.where(F.col("factor") == 2).count() == first
    assert log.groupBy("factor", "batch_id").count().where(F.col("count") > 1).count() == 0
    assert {r["factor"] for r in log.select("factor").distinct().collect()} == {2, 10}
    with pytest.raises(ValueError):
        verification_jobs.selective_verification_job(*args, factor=-1, output_dir=scratch)
    selected = spark.read.parquet(f"{scratch}/selected")
    assert selected.count() > 0


def test_chunks_stay_balanced_when_all_risks_tie(spark):
    rows = [("hot", i, "small", "M", 1e-12, 1, 0) for i in range(4000)]
    rows += [("cold", 10_000 + i, "small", "M", 1e-12 * i, 1, 0) for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    sizes = [r["count"] for r in selection._in_ranges(df, "batch_id", 8).groupBy("_chunk").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2.5 * len(rows) / 8
