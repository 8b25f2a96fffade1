"""Risk ranking and greedy selection of files to verify, without one-task batches.

Selection works on each batch's files ordered by falling risk (ties to the
lower file_id).  Verifying the top k files leaves the others unverified, and
the batch's residual per-bit error is E(those others) / (8 T), T being the
batch's total size.  The smallest k whose residual meets the bound is wanted.

Set-based form: walk the batch in the *reverse* order (risk ascending, file_id
descending) and call the 1-based position ``pos``.  The first ``pos`` files of
that walk are exactly the files left unverified when k = n - pos, so running
sums of E's terms along the walk give every residual in one pass (growing
frames only; no suffix is formed as total minus prefix, which would cancel).
Then ``keep = max(pos whose residual passes)`` (0 when none does) and the
files with ``pos > keep`` are the selection.  Because E is not monotone for
large risks, filtering rows on the predicate would be wrong; the maximum is.

A window over a whole batch would hand a hot batch (one may hold a third of
all files) to a single task.  Where a batch has more than ``chunk_rows`` files,
:func:`risk_walk` therefore range-partitions all files once by batch and walk
order, so that a batch lies in as many partitions as its size asks for, and
stores them.  The window runs per batch and partition, and the totals of the
partitions before come from a small table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintra.operators.risk import error_bound, error_terms, exactly_one
from vintra.session import stored

# Largest batch walked by a single window task; bigger ones are cut in chunks.
DEFAULT_CHUNK_ROWS = 2_000_000

_SUMS = ("_log_keep", "_odds", "_certain", "size_blocks", "_failed")


def group_sizes(rows: DataFrame, group: str = "batch_id") -> DataFrame:
    """(group, _rows): row counts per group, or an upper bound on them when ``rows``
    is a superset (e.g. the raw registrations of the eligible files)."""
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))


@dataclass(frozen=True)
class RiskWalk:
    """Walked files of every batch, and whether hot batches were cut into chunks.

    On the single-window path each batch sits in one partition after the walk,
    so per-batch values (the kept prefix of a factor) are windows over that
    same partitioning: no further shuffle, and the walk is computed once.
    On the chunked path they come from a per-batch aggregate joined back.
    """

    rows: DataFrame
    chunked: bool
    group: str = "batch_id"


def risk_walk(eligible: DataFrame, group: str = "batch_id", chunk_rows: int = DEFAULT_CHUNK_ROWS,
              sizes: DataFrame | None = None) -> RiskWalk:
    """Each eligible file with its walk position and running sums within its batch.

    Adds: pos (1-based, risk ascending then file_id descending), n and T (the
    batch's file count and total size), rank = n - pos + 1 (1 = riskiest), the
    running exactly-one probability ``e_walk`` of the first pos files, and the
    running size ``walk_blocks`` and failed-file count ``walk_failed``.

    When no batch has more than ``chunk_rows`` files this is one window pass
    (one shuffle on the batch key).  Otherwise all batches are walked range by
    range, see the module notes; the results are the same.  ``sizes`` (see :func:`group_sizes`) may give upper bounds
    on the batch sizes from a cheaper source, such as the raw registrations,
    so that finding hot batches does not run the eligibility joins twice.
    """
    if sizes is None:
        sizes = group_sizes(eligible, group)
    largest, total = sizes.agg(F.max("_rows"), F.sum("_rows")).first()
    if (largest or 0) <= chunk_rows:
        return RiskWalk(_walk_whole(eligible, group), False, group)
    # Ranges come from a sample, so they are planned at half the size that they may have.
    return RiskWalk(_walk_chunked(eligible, group, 2 * total // chunk_rows + 1), True, group)


def stored_walk(walk: RiskWalk) -> RiskWalk:
    """``walk`` written once, for several selections from it."""
    columns = [walk.group, "file_id", "workload", "outcome", "risk", "size_blocks", "pos", "n", "T", "rank", "e_walk",
               "walk_blocks", "walk_failed"]
    # Its files are no longer dealt out by batch, so values of a batch are joined as for chunks.
    return RiskWalk(stored(walk.rows.select(*columns), "risk-walk"), True, walk.group)


def _with_terms(rows: DataFrame) -> DataFrame:
    """``rows`` with what the walk sums up.  Called after rows are dealt out, so that this isn't moved."""
    return rows.select("*", *[v.alias(k) for k, v in error_terms().items()],
                       F.when(F.col("outcome") == 1, 1).otherwise(0).cast("long").alias("_failed"))


def _finish(walked: DataFrame, total: dict) -> DataFrame:
    return (walked
            .withColumn("rank", F.col("n") - F.col("pos") + 1)
            .withColumn("e_walk", exactly_one(total["_log_keep"], total["_odds"],
                                              total["_certain"]))
            .withColumn("walk_blocks", total["size_blocks"])
            .withColumn("walk_failed", total["_failed"]))


def _walk_whole(rows: DataFrame, group: str) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.asc("risk"), F.desc("file_id"))
    walk = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    walked = _with_terms(rows.repartition(group)).select(
                         "*", F.row_number().over(order).alias("pos"),
                         F.count(F.lit(1)).over(whole).alias("n"),
                         F.sum("size_blocks").over(whole).alias("T"),
                         *[F.sum(c).over(walk).alias(f"_r{c}") for c in _SUMS])
    total = {c: F.col(f"_r{c}") for c in _SUMS}
    return (_finish(walked, total)
            .drop(*error_terms(), "_failed", *[f"_r{c}" for c in _SUMS]))


def _in_ranges(rows: DataFrame, group: str, n_ranges: int) -> DataFrame:
    """``rows`` in ``n_ranges`` stored ranges of the walk order, numbered by ``_chunk``."""
    return stored(rows.repartitionByRange(n_ranges, F.col(group), F.asc("risk"), F.desc("file_id"))
                  .withColumn("_chunk", F.spark_partition_id()), "risk-ranges")


def _walk_chunked(rows: DataFrame, group: str, n_ranges: int) -> DataFrame:
    tagged = _in_ranges(rows, group, n_ranges)
    stats = _with_terms(tagged).groupBy(group, "_chunk").agg(
        F.count(F.lit(1)).alias("_c_n"), *[F.sum(c).alias(f"_c{c}") for c in _SUMS])
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    batch = Window.partitionBy(group)
    offsets = stats.select(
        group, "_chunk",
        F.coalesce(F.sum("_c_n").over(before), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_c{c}").over(before), F.lit(0)).alias(f"_o{c}") for c in _SUMS],
        F.sum("_c_n").over(batch).alias("n"),
        F.sum("_csize_blocks").over(batch).alias("T"))

    order = Window.partitionBy(group, "_chunk").orderBy(F.asc("risk"), F.desc("file_id"))
    walk = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = _with_terms(tagged.repartition(group, "_chunk")).select(
                           "*", F.row_number().over(order).alias("_r_n"),
                           *[F.sum(c).over(walk).alias(f"_r{c}") for c in _SUMS])
    joined = (walked.join(offsets, [group, "_chunk"])
              .withColumn("pos", F.col("_o_n") + F.col("_r_n")))
    total = {c: F.col(f"_o{c}") + F.col(f"_r{c}") for c in _SUMS}
    return (_finish(joined, total)
            .drop("_chunk", "_r_n", "_o_n", *error_terms(), "_failed",
                  *[f"_r{c}" for c in _SUMS], *[f"_o{c}" for c in _SUMS]))


def residual_rate(bits_per_unit: int = 8):
    """Residual per-bit error when the walk's first pos files stay unverified."""
    return F.try_divide(F.col("e_walk"), F.col("T") * bits_per_unit)


def passes(factor: float, bits_per_unit: int = 8):
    """The walk position meets the bound of ``factor`` (always, when T = 0 or factor = 0)."""
    bound = error_bound(factor)
    if bound == float("inf"):
        return F.lit(True)
    return (F.col("T") == 0) | (residual_rate(bits_per_unit) <= F.lit(bound))


def rank_by_risk(walk: RiskWalk) -> DataFrame:
    return walk.rows.select("batch_id", "file_id", "risk", "rank")


def residual_risk(walk: RiskWalk) -> DataFrame:
    """Residual per-bit error after verifying the top k files, for every k = 0..n.

    Each walked file gives k = n - pos; the first file of the walk also gives
    the extra row k = n (everything verified), in the same pass.
    """
    group = walk.group
    own = F.struct((F.col("n") - F.col("pos")).alias("k"), residual_rate().alias("residual"))
    everything = F.struct(F.col("n").alias("k"),
                          F.when(F.col("T") != 0, F.lit(0.0)).alias("residual"))
    rows = F.when(F.col("pos") == 1, F.array(own, everything)).otherwise(F.array(own))
    return walk.rows.select(group, F.inline(rows))


def _keep_at(factor) -> "F.Column":
    return F.when(passes(factor), F.col("pos"))


def keep_counts(walk: RiskWalk, factors) -> DataFrame:
    """Per batch and factor: how many low-risk files may stay unverified, and their totals.

    One aggregation for all factors: ``keep`` is the largest passing walk
    position (0 if none), ``kept_blocks`` / ``kept_failed`` the running size
    and failed count at that position.
    """
    group = walk.group
    aggs = [F.first("n").alias("n"), F.first("T").alias("T"),
            F.sum("_failed_row").alias("failures"), F.min("workload").alias("workload")]
    for i, f in enumerate(factors):
        at = _keep_at(f)
        aggs += [F.coalesce(F.max(at), F.lit(0)).alias(f"_keep{i}"),
                 F.coalesce(F.max_by("walk_blocks", at), F.lit(0)).alias(f"_kb{i}"),
                 F.coalesce(F.max_by("walk_failed", at), F.lit(0)).alias(f"_kf{i}")]
    per_batch = (walk.rows.withColumn("_failed_row", F.when(F.col("outcome") == 1, 1).otherwise(0))
                 .groupBy(group).agg(*aggs))
    rows = F.array(*[F.struct(F.lit(int(f) if float(f).is_integer() else f).alias("factor"),
                              F.col(f"_keep{i}").alias("keep"),
                              F.col(f"_kb{i}").alias("kept_blocks"),
                              F.col(f"_kf{i}").alias("kept_failed"))
                     for i, f in enumerate(factors)])
    return per_batch.select(group, "workload", "n", "T", "failures", F.inline(rows))


def batch_selection_summary(walk: RiskWalk, factors=(2,)) -> DataFrame:
    """Per batch and factor: files and blocks selected, captured failures, overhead, capture rate."""
    kept = keep_counts(walk, factors)
    n_sel = F.col("n") - F.col("keep")
    sel_blocks = F.col("T") - F.col("kept_blocks")
    captured = F.col("failures") - F.col("kept_failed")
    return kept.select(
        F.col("factor").cast("int").alias("factor"), "workload", walk.group,
        F.col("n").cast("long").alias("n_files"), F.col("T").cast("long").alias("total_blocks"),
        n_sel.cast("long").alias("n_selected"), sel_blocks.cast("long").alias("selected_blocks"),
        F.col("failures").cast("long").alias("failures"), captured.cast("long").alias("captured"),
        F.when(F.col("T") == 0, F.lit(0.0)).otherwise(sel_blocks / F.col("T")).alias("overhead"),
        F.when(F.col("failures") == 0, F.lit(1.0)).otherwise(captured / F.col("failures"))
        .alias("capture_rate"))


def selection_flags(walk: RiskWalk, factor: float = 2) -> DataFrame:
    """Every walked file with a boolean ``selected`` for ``factor``."""
    group = walk.group
    if walk.chunked:
        keep = keep_counts(walk, [factor]).select(group, "keep")
        flagged = walk.rows.join(keep, group)
    else:
        batch = Window.partitionBy(group)
        flagged = walk.rows.withColumn("keep", F.coalesce(F.max(_keep_at(factor)).over(batch),
                                                          F.lit(0)))
    return flagged.withColumn("selected", F.col("pos") > F.col("keep"))


def selected_files(walk: RiskWalk, factor: float = 2) -> DataFrame:
    """The files to verify: per batch, the top-risk files above the kept walk prefix."""
    return (selection_flags(walk, factor).where("selected")
            .select(walk.group, "file_id", "rank", "risk", "size_blocks"))


def capture_rate_by_model(walk: RiskWalk, factor: float = 2) -> DataFrame:
    """Per drive model: eligible, selected and failed files, and the failures captured."""
    flagged = selection_flags(walk, factor)
    failed = F.col("outcome") == 1
    return (flagged.groupBy("model")
            .agg(F.count(F.lit(1)).alias("eligible_files"),
                 F.count_if("selected").alias("selected_files"),
                 F.count_if(failed).alias("failed_files"),
                 F.count_if(failed & F.col("selected")).alias("captured"))
            .withColumn("capture_rate", F.when(F.col("failed_files") == 0, F.lit(1.0))
                        .otherwise(F.col("captured") / F.col("failed_files"))))
