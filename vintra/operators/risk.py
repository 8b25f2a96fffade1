"""Per-file error risk and the batch-level aggregates built on it.

A file is *eligible* for risk selection when it has a size, its drive is in
the fleet table with a current score, and the drive's model has priors.  Its
risk is the drive's calibrated failure probability scaled by the file's size:
``r = c * size_blocks / 2e10``.

The probability that exactly one file of a set is in error, from independent
risks, is ``E(S) = prod(1 - r) * sum(r / (1 - r))``.  Both factors are sums
(the product as a sum of ``log1p(-r)``), so E merges across partitions like
any other aggregate; certain files (r = 1) are counted apart: one certain
file leaves the product of the others, two or more make E zero.

Files are joined to drives on drive_id.  A few drives hold a large share of
files; adaptive execution splits those hot partitions of the join (skew
join), and the per-drive side is broadcast when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintra.functions.columns import calibrated_probability
from vintra.operators.drives import attach_priors, current_scores, drive_table, score_history
from vintra.operators.running import latest_before

# Divisor turning calibrated probability times size into a per-file risk.
RISK_DIVISOR = 2e10


def unique_files(files: DataFrame, columns=None) -> DataFrame:
    """One row per file_id, keeping ``columns`` (default: all).

    Repeated registrations are identical copies, so ``distinct`` over the
    kept columns is one row per file; it plans as a hash aggregate on the
    projected columns only.  Few rows repeat, so they are dealt out by file first:
    looking for copies before that would hold nearly all rows of a task in memory.
    """
    return (files.select(*columns) if columns else files).repartition("file_id").distinct()


#: What selection needs to know of a file.
FILE_COLUMNS = ("file_id", "batch_id", "workload", "drive_id", "size_blocks")


def sized_files(files: DataFrame, columns=FILE_COLUMNS) -> DataFrame:
    """One row per file that has a size and a drive."""
    return (unique_files(files, columns)
            .where(F.col("size_blocks").isNotNull() & F.col("drive_id").isNotNull()))


def calibrated_drives(drives: DataFrame, scores: DataFrame, models: DataFrame) -> DataFrame:
    """Drives with a current score and priors: model, outcome and calibrated probability."""
    return (drive_table(drives, scores, models)
            .where(F.col("known") & F.col("score").isNotNull())
            .select("drive_id", "model", "outcome", "calibrated"))


def eligible_files(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame,
                   divisor: float = RISK_DIVISOR, columns=FILE_COLUMNS) -> DataFrame:
    """Files that can enter risk selection, with their drive's outcome, calibration and risk."""
    return (sized_files(files, columns)
            .join(calibrated_drives(drives, scores, models), "drive_id")
            .withColumn("risk", F.col("calibrated") * F.col("size_blocks") / F.lit(divisor)))


def eligible_when_written(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame,
                          divisor: float = RISK_DIVISOR) -> DataFrame:
    """Eligible files by the scores loaded when each was written; outcome is what came later.

    ``outcome`` is 1 when the drive failed on or after the (UTC) day of the
    file's creation.  Files and score versions are merged in one ordered pass.
    """
    failures = (scores.where(F.col("failed") == 1).groupBy("drive_id")
                .agg(F.max("score_date").alias("last_failure")))
    history = (score_history(scores)
               .join(attach_priors(drives, models).where("known"), "drive_id")
               .join(failures, "drive_id", "left")
               .select("drive_id", "model", F.col("known_from").alias("created_at"), "last_failure",
                       calibrated_probability("score", "pi", "rho").alias("calibrated")))
    written = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    return (latest_before(sized_files(files, [*FILE_COLUMNS, "created_at"]), history, "drive_id", "created_at",
                          ["model", "last_failure", "calibrated"])
            .withColumn("outcome", F.coalesce((F.col("last_failure") >= written).cast("int"), F.lit(0)))
            .withColumn("risk", F.col("calibrated") * F.col("size_blocks") / F.lit(divisor))
            .drop("last_failure", "created_at"))


def item_risk(files: DataFrame, drives: DataFrame, scores: DataFrame,
              models: DataFrame) -> DataFrame:
    return eligible_files(files, drives, scores, models).select(
        "file_id", "batch_id", "drive_id", "size_blocks", "outcome", "calibrated", "risk")


def orphan_files(files: DataFrame, drives: DataFrame, scores: DataFrame,
                 models: DataFrame) -> DataFrame:
    """Files that cannot enter risk selection, with the first check they fail.

    Checks in order: no_size, no_drive, unknown_drive, no_score, unknown_model.
    """
    per_drive = drive_table(drives, scores, models).select(
        "drive_id", F.lit(True).alias("_in_fleet"),
        F.col("score").isNotNull().alias("_scored"), F.col("known").alias("_known"))
    reason = (F.when(F.col("size_blocks").isNull(), "no_size")
              .when(F.col("drive_id").isNull(), "no_drive")
              .when(F.col("_in_fleet").isNull(), "unknown_drive")
              .when(~F.col("_scored"), "no_score")
              .when(~F.col("_known"), "unknown_model"))
    return (unique_files(files, ["file_id", "batch_id", "drive_id", "size_blocks"])
            .join(per_drive, "drive_id", "left")
            .select("file_id", "batch_id", "drive_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def attach_scores(files: DataFrame, scores: DataFrame) -> DataFrame:
    """Each file with its drive's current score, its date and the drive's outcome."""
    scored = current_scores(scores).where(F.col("score").isNotNull())
    return (unique_files(files, ["file_id", "batch_id", "drive_id"])
            .join(scored.select("drive_id", "score", "score_date", "outcome"), "drive_id", "left")
            .select("file_id", "batch_id", "drive_id", "score", "score_date", "outcome",
                    F.col("score").isNotNull().alias("matched")))


def batch_totals(files: DataFrame, scores: DataFrame) -> DataFrame:
    """Size, file count and failed-file count of each batch, late registrations included."""
    failed = current_scores(scores).where(F.col("outcome") == 1).select(
        "drive_id", F.lit(1).alias("_failed"))
    columns = ["file_id", "batch_id", "workload", "drive_id", "size_blocks", "block_bytes"]
    return (unique_files(files, columns).join(failed, "drive_id", "left")
            .groupBy("batch_id")
            .agg(F.min("workload").alias("workload"),
                 F.count(F.lit(1)).alias("n_files"),
                 F.count("size_blocks").alias("n_sized"),
                 F.coalesce(F.sum("size_blocks"), F.lit(0)).cast("long").alias("total_blocks"),
                 F.coalesce(F.sum(F.col("size_blocks") * F.col("block_bytes")), F.lit(0))
                 .cast("long").alias("total_bytes"),
                 F.count("_failed").alias("failed_files")))


# --- exactly-one error probability -----------------------------------------

def error_terms(risk: str = "risk") -> dict[str, Column]:
    """Per-file summands of E: log(1 - r) and r/(1 - r) for uncertain files, 1 for certain ones."""
    r = F.col(risk)
    uncertain = r < 1
    return {"_log_keep": F.when(uncertain, F.log1p(-r)).otherwise(F.lit(0.0)),
            "_odds": F.when(uncertain, r / (F.lit(1.0) - r)).otherwise(F.lit(0.0)),
            "_certain": F.when(uncertain, F.lit(0)).otherwise(F.lit(1)).cast("long")}


def exactly_one(log_keep: Column, odds: Column, certain: Column) -> Column:
    """E from the summed terms of :func:`error_terms`."""
    return (F.when(certain == 0, F.exp(log_keep) * odds)
            .when(certain == 1, F.exp(log_keep))
            .otherwise(F.lit(0.0)))


def batch_error(eligible: DataFrame, group: str = "batch_id") -> DataFrame:
    """Per group: file count, total size and E over all its files (one aggregation)."""
    terms = error_terms()
    return (eligible.select(group, "size_blocks", *[v.alias(k) for k, v in terms.items()])
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.sum("size_blocks").cast("long").alias("total_blocks"),
                 F.sum("_log_keep").alias("_log_keep"), F.sum("_odds").alias("_odds"),
                 F.sum("_certain").alias("_certain"))
            .withColumn("exactly_one", exactly_one(F.col("_log_keep"), F.col("_odds"),
                                                   F.col("_certain")))
            .drop("_log_keep", "_odds", "_certain"))


def exactly_one_probability(eligible: DataFrame) -> DataFrame:
    return batch_error(eligible).select("batch_id", "n_files", "exactly_one")


def error_bound(factor: float, target: float = 1e-15, slack: float = 0.1) -> float:
    """Per-bit error rate a batch may keep: target/factor with a relative slack."""
    if factor < 0:
        raise ValueError(f"factor must be >= 0, got {factor}")
    if factor == 0:
        return float("inf")
    return (1.0 + slack) * target / factor


def check_factors(factors) -> None:
    """Reject factors that results can't be kept by: negative ones, and 0.5, which would be filed as 0."""
    for factor in factors:
        error_bound(factor)
        if factor != int(factor):
            raise ValueError(f"factor must be a whole number, got {factor}")


def batches_within_budget(eligible: DataFrame, factors=(1, 2, 10, 100),
                          bits_per_unit: int = 8) -> DataFrame:
    """Per batch and factor: whether the unverified per-bit error rate already meets the target."""
    check_factors(factors)
    per_batch = batch_error(eligible).withColumn(
        "rate", F.try_divide(F.col("exactly_one"), F.col("total_blocks") * bits_per_unit))
    flags = F.array(*[F.struct(F.lit(int(f)).alias("factor"),
                               ((F.col("total_blocks") == 0)
                                | (F.col("rate") <= F.lit(error_bound(f)))).alias("within_budget"))
                      for f in factors])
    return (per_batch.select("batch_id", "rate", F.inline(flags))
            .select("batch_id", "factor", "rate", "within_budget"))


def drive_risk_exposure(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame,
                        divisor: float = RISK_DIVISOR) -> DataFrame:
    """Files, batches, blocks and summed risk held on each drive.

    Files are summed per drive before the join, so a drive holding many of them
    meets its score as one row.
    """
    held = (sized_files(files).groupBy("drive_id")
            .agg(F.count(F.lit(1)).alias("n_files"), F.countDistinct("batch_id").alias("n_batches"),
                 F.sum("size_blocks").cast("long").alias("total_blocks")))
    return (held.join(calibrated_drives(drives, scores, models), "drive_id")
            .select("drive_id", "n_files", "n_batches", "total_blocks",
                    (F.col("calibrated") * F.col("total_blocks") / F.lit(divisor)).alias("total_risk"),
                    "outcome"))


def approx_risk_quantiles(eligible: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of file risk per batch (bounded sketches)."""
    q = F.percentile_approx("risk", [0.5, 0.99], accuracy)
    return (eligible.groupBy("batch_id").agg(q.alias("_q"))
            .select("batch_id", F.col("_q")[0].alias("p50_risk"), F.col("_q")[1].alias("p99_risk")))


def approx_distinct_drives(files: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate count of distinct drives per batch (HyperLogLog++; repeats do not matter)."""
    return (files.groupBy("batch_id")
            .agg(F.approx_count_distinct("drive_id", relative_sd).cast("double")
                 .alias("approx_drives")))
