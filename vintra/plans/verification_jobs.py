"""Selective verification jobs over batches of stored files.

The plan for one run is a single lazy pipeline:
files -> eligible files (join drives, scores, priors) -> calibrated risk ->
per-batch walk (risk order, chunked for hot batches) -> one aggregation that
yields every factor's selection -> overhead and capture rate per batch.
Where the walk feeds several outputs (selected files and results of each
factor), it is stored in the shared folder once; that also cuts the lineage,
so a lost executor does not replay the joins.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil, exp, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintra.operators.risk import (FILE_COLUMNS, check_factors, eligible_files, eligible_when_written,
                                   orphan_files)
from vintra.operators.running import sums_before
from vintra.operators.selection import (DEFAULT_CHUNK_ROWS, RiskWalk, batch_selection_summary,
                                       group_sizes, risk_walk, selected_files, selection_flags, stored_walk)
from vintra.sources.sinks import append_once
from vintra.sources.versions import publish, read_current

# Factors compared by the sweep: how much lower than the base target the
# residual error rate must be.
SWEEP_FACTORS = (1, 2, 10, 100)
#: What came from then on is new to the first run that lists changes.
FIRST_CHANGE = "2026-06-01T00:00:00Z"
#: Times that one task draws a batch again for intervals.
TASK_DRAWS = 1_000_000


def selective_verification_job(files: DataFrame, drives: DataFrame, scores: DataFrame,
                               models: DataFrame, factor: float = 2,
                               output_dir: str | None = None,
                               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Pick, per batch, the fewest riskiest files to re-read and report overhead and capture.

    One row per batch with an eligible file.  With ``output_dir`` the run also
    writes ``quarantine/`` (ineligible files and why), ``selected/`` (chosen
    files per batch in rank order, by factor) and appends to ``results/`` (partitioned
    by factor and workload); a batch already logged for this factor is not
    appended again, so a restarted run adds no duplicates.
    """
    return selective_verification_runs(files, drives, scores, models, [factor], output_dir, chunk_rows)[0]


def selective_verification_runs(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame, factors,
                                output_dir: str | None = None,
                                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> list[DataFrame]:
    """:func:`selective_verification_job` once for each of ``factors``, in this order.

    The runs see the same files, so the files are put in order of their risk and
    the ineligible ones are listed once for all of them.
    """
    check_factors(factors)
    walk = risk_walk(without_drives(eligible_files(files, drives, scores, models)), chunk_rows=chunk_rows,
                     sizes=group_sizes(files))
    if output_dir:
        walk = stored_walk(walk)
        orphan_files(files, drives, scores, models).write.mode("overwrite").parquet(
            f"{output_dir}/quarantine")
    return [selection_run(walk, factor, output_dir) for factor in factors]


def selection_run(walk: RiskWalk, factor: float, output_dir: str | None) -> DataFrame:
    """Results of one factor; with ``output_dir``, its selected files are written and its results logged."""
    results = batch_selection_summary(walk, [factor])
    if output_dir:
        results = results.checkpoint()  # one row per batch, for the log and the caller
        # By range, so that a large batch is spread over several files.
        (selected_files(walk, factor).withColumn("factor", F.lit(int(factor)))
         .repartitionByRange("batch_id", "rank").sortWithinPartitions("batch_id", "rank")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("factor").parquet(f"{output_dir}/selected"))
        append_once(results, f"{output_dir}/results", keys=["factor", "batch_id"],
                    partition_by=["factor", "workload"])
    return results


def without_drives(eligible: DataFrame) -> DataFrame:
    """Eligible files without what only their drives are told by, which selection need not move."""
    return eligible.drop("drive_id", "model", "calibrated")


def verification_factor_sweep(files: DataFrame, drives: DataFrame, scores: DataFrame,
                              models: DataFrame, factors=SWEEP_FACTORS,
                              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Mean overhead and capture rate over batches, per factor and workload.

    All factors come out of one walk and one aggregation: each factor's
    selection is the walk prefix above its own largest passing position.
    """
    check_factors(factors)
    eligible = without_drives(eligible_files(files, drives, scores, models))
    walk = risk_walk(eligible, chunk_rows=chunk_rows, sizes=group_sizes(files))
    per_batch = batch_selection_summary(walk, factors)
    return (per_batch.groupBy("factor", "workload")
            .agg(F.count(F.lit(1)).alias("n_batches"),
                 F.avg("overhead").alias("mean_overhead"),
                 F.avg("capture_rate").alias("mean_capture_rate")))


def selection_backtest(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame,
                       factor: int = 2, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Select with the scores known when each file was written; count later failures caught.

    One row per batch: ``hits`` files lie on drives that failed on or after the
    day the file was written, and ``captured`` of them were selected.
    """
    eligible = eligible_when_written(files, drives, scores, models)
    walk = risk_walk(eligible, chunk_rows=chunk_rows, sizes=group_sizes(files))
    return batch_selection_summary(walk, [factor]).select(
        "batch_id", "n_files", "n_selected", F.col("failures").alias("hits"), "captured", "overhead",
        "capture_rate")


def drive_read_queues(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame,
                      factor: int = 2, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The selected files of all batches as one read queue per drive, largest file first.

    On one drive the larger file is the riskier one.  ``bytes_before`` is what
    the drive reads before it reaches the file, for timing the run.
    """
    eligible = eligible_files(files, drives, scores, models, columns=[*FILE_COLUMNS, "block_bytes"]).drop("model", "calibrated")
    walk = risk_walk(eligible, chunk_rows=chunk_rows, sizes=group_sizes(files))
    selected = selection_flags(walk, factor).where("selected").select(
        "drive_id", "file_id", "batch_id", "size_blocks",
        (F.col("size_blocks") * F.col("block_bytes")).alias("bytes"), F.lit(1).alias("files"))
    queued = sums_before(selected, "drive_id", [F.desc("size_blocks"), F.asc("file_id")], ["bytes", "files"])
    return queued.join(drives.select("drive_id", "datacenter"), "drive_id").select(
        "datacenter", "drive_id", (F.col("files_before") + 1).alias("position"), "file_id", "batch_id",
        "bytes", "bytes_before")


def poisson_weight(digest: Column) -> Column:
    """How often a row is in a sample that has each row once on average.

    The first 8 hex digits of ``digest``, as a share of 2^32, are the draw; they are
    compared as text with the limits, and most draws are below the first two.
    """
    totals = accumulate(exp(-1) / factorial(k) for k in range(20))
    limits = [f"{ceil(total * 2 ** 32):08x}" for total in totals if total * 2 ** 32 <= 2 ** 32 - 1]
    weight = F.lit(len(limits))
    for k, limit in reversed(list(enumerate(limits))):
        weight = F.when(digest < limit, k).otherwise(weight)
    return weight


def verification_intervals(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame,
                           factors=SWEEP_FACTORS, replicates: int = 1000,
                           chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Mean overhead and capture rate per factor and workload, with 95% intervals.

    The batches are drawn again ``replicates`` times: a hash of replicate and
    batch tells how often a batch counts, so all replicates are summed in one pass
    and reruns agree.
    """
    check_factors(factors)
    eligible = without_drives(eligible_files(files, drives, scores, models))
    walk = risk_walk(eligible, chunk_rows=chunk_rows, sizes=group_sizes(files))
    rates = ("overhead", "capture_rate")
    per_batch = batch_selection_summary(walk, factors).select("factor", "workload", "batch_id", *rates).checkpoint()
    # The weight of a batch is the same for all factors, so it has one row with the rates of all.
    names = {(f, r): f"{r}_{i}" for i, f in enumerate(dict.fromkeys(int(f) for f in factors)) for r in rates}
    batches = per_batch.groupBy("workload", "batch_id").agg(*[
        F.max(F.when(F.col("factor") == f, F.col(r))).alias(name) for (f, r), name in names.items()])
    digest = F.md5(F.concat_ws(":", F.col("replicate").cast("string"), "batch_id"))
    by_factor = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), *[F.col(names[f, r]).alias(r) for r in rates])
                                   for f in dict.fromkeys(f for f, _ in names)]))
    # Few small rows become many, so they are dealt to as many tasks as the draws ask for.
    tasks = per_batch.count() * replicates // TASK_DRAWS + 1
    means = (batches.repartition(tasks, "batch_id")
             .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
             .withColumn("weight", poisson_weight(digest))
             .groupBy("workload", "replicate")
             .agg(F.sum("weight").alias("_all"), *[F.sum(F.col("weight") * F.col(c)).alias(c) for c in names.values()])
             .where("_all > 0")
             .select("workload", "replicate", *[(F.col(c) / F.col("_all")).alias(c) for c in names.values()])
             .select("workload", "replicate", by_factor))
    place = F.ceil(F.count("*") / 40).cast("int")
    limits = means.groupBy("factor", "workload").agg(*[
        F.element_at(F.array_sort(F.collect_list(r)), sign * place).alias(f"{r}_{end}")
        for r in rates for end, sign in (("low", 1), ("high", -1))])
    return (per_batch.groupBy("factor", "workload")
            .agg(F.count("*").alias("n_batches"), *[F.avg(r).alias(f"mean_{r}") for r in rates])
            .join(limits, ["factor", "workload"], "left")
            .select("factor", "workload", "n_batches", "mean_overhead", "overhead_low", "overhead_high",
                    "mean_capture_rate", F.col("capture_rate_low").alias("capture_low"),
                    F.col("capture_rate_high").alias("capture_high")))


def flagged_files(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame,
                  factor: float = 2, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every eligible file with its risk and whether it is selected."""
    walk = risk_walk(without_drives(eligible_files(files, drives, scores, models)), chunk_rows=chunk_rows,
                     sizes=group_sizes(files))
    return selection_flags(walk, factor).select("file_id", "batch_id", "risk", "selected")


def verification_changes(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame, root: str,
                         cutoff: str = FIRST_CHANGE, factor: float = 2) -> DataFrame:
    """Files that now have to be read again and did not before, and the other way round.

    The selection is kept below ``root`` and the next run compares with it.  The
    first run compares with what was known before ``cutoff``.  Readers of the kept
    selection (``versions.read_current``) always see a whole one.
    """
    spark, then = files.sparkSession, F.lit(cutoff).cast("timestamp")
    before = read_current(spark, root)
    if before is None:
        before = flagged_files(files.where(F.col("registered_at") < then), drives,
                               scores.where(F.col("loaded_at") < then), models, factor)
    after = publish(flagged_files(files, drives, scores, models, factor), root)
    old, new = (df.select("file_id", *[F.col(c).alias(f"{c}_{time}") for c in ("batch_id", "risk", "selected")])
                for df, time in ((before, "before"), (after, "after")))
    was, is_now = (F.coalesce(f"selected_{time}", F.lit(False)) for time in ("before", "after"))
    return (old.join(new, "file_id", "full").where(was != is_now)
            .select("file_id", F.coalesce("batch_id_after", "batch_id_before").alias("batch_id"),
                    F.when(is_now, "added").otherwise("dropped").alias("change"), "risk_before", "risk_after"))


def read_log(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/results")
