"""Verification lists of all batches, kept current while files are registered.

Along the walk of a batch by rising risk, the probability of exactly one error
first rises and then only falls.  So unless the whole batch is within its
bound, the files that may stay unverified are a prefix that ends where the bound
is first crossed.  The sums behind that probability merge: for every batch and
risk range (one for each doubling of the risk) the sink stores the sums of its
files.  A trigger adds the sums of its new files, finds the range in which a
batch crosses its bound, and reads the files of that range only.

Everything is stored by epoch, and a replayed epoch overwrites its own folder,
so a restart loses and repeats nothing.  Drive scores, models and the factor
decide a file's range and have to stay as they are while the same root is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintra.operators.risk import (RISK_DIVISOR, calibrated_drives, error_bound, error_terms, exactly_one,
                                   sized_files)
from vintra.operators.running import sums_before
from vintra.sources.sinks import read_if_exists

SUMS = ("files", "size_blocks", "_log_keep", "_odds", "_certain")
FILES = ("file_id bigint, batch_id string, size_blocks bigint, risk double, files bigint, "
         "_log_keep double, _odds double, _certain bigint, epoch int, risk_range int")
RANGE_SUMS = ("batch_id string, risk_range int, files bigint, size_blocks bigint, _log_keep double, _odds double, "
              "_certain bigint, epoch int")
#: Range of the files without risk; the smallest double is 2 ** -1074.
NO_RISK = -1100


def risk_range() -> Column:
    return F.when(F.col("risk") > 0, F.floor(F.log2("risk"))).otherwise(NO_RISK).cast("int")


class BatchSelectionSink:
    """``foreachBatch`` sink: stores new files and sums, then re-selects the batches that they belong to."""

    def __init__(self, root: str, drives: DataFrame, scores: DataFrame, models: DataFrame,
                 factor: float = 2, bits_per_unit: int = 8):
        self.root, self.bound, self.bits = root, error_bound(factor), bits_per_unit
        # Kept, so that triggers don't work it out again.
        self.drives = calibrated_drives(drives, scores, models).select("drive_id", "calibrated").checkpoint()

    def within(self, log_keep: Column, odds: Column, certain: Column) -> Column:
        """Whether files with these sums may all stay unverified in a batch of ``T`` blocks."""
        if self.bound == float("inf"):
            return F.lit(True)
        rate = F.try_divide(exactly_one(log_keep, odds, certain), F.col("T") * self.bits)
        return (F.col("T") == 0) | (rate <= F.lit(self.bound))

    def store_new_files(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Files of ``batch`` that no earlier epoch has, as stored."""
        spark = batch.sparkSession
        rows = (sized_files(batch).join(self.drives, "drive_id")
                .withColumn("risk", F.col("calibrated") * F.col("size_blocks") / F.lit(RISK_DIVISOR))
                .select("file_id", "batch_id", "size_blocks", "risk", F.lit(1).cast("bigint").alias("files"),
                        *(term.alias(name) for name, term in error_terms().items()), risk_range().alias("risk_range"))
                .persist())
        new = rows
        if read_if_exists(spark, f"{self.root}/files", FILES) is not None:
            # Copies of a file have its risk, so they lie in the same range.
            ranges = [r[0] for r in rows.select("risk_range").distinct().collect()]
            before = self.files(spark, ranges).where(F.col("epoch") < epoch).select("file_id")
            new = rows.join(before, "file_id", "left_anti")
        new.write.mode("overwrite").partitionBy("risk_range").parquet(f"{self.root}/files/epoch={epoch}")
        rows.unpersist()
        return spark.read.schema(FILES).option("basePath", f"{self.root}/files").parquet(
            f"{self.root}/files/epoch={epoch}")

    def files(self, spark: SparkSession, ranges: list[int]) -> DataFrame:
        """Stored files of some risk ranges; folders of others are not read."""
        return spark.read.schema(FILES).parquet(f"{self.root}/files").where(F.col("risk_range").isin(ranges))

    def crossings(self, spark: SparkSession, touched: DataFrame, epoch: int) -> DataFrame:
        """Per batch of ``touched``: its totals, and the range where it crosses its bound with the sums before it."""
        sums = (spark.read.schema(RANGE_SUMS).parquet(f"{self.root}/sums").where(F.col("epoch") <= epoch)
                .join(touched, "batch_id", "left_semi")
                .groupBy("batch_id", "risk_range").agg(*(F.sum(c).alias(c) for c in SUMS)))
        batch = Window.partitionBy("batch_id")
        upto = batch.orderBy("risk_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = sums.select("batch_id", "risk_range", F.sum("files").over(batch).alias("n_files"),
                              F.sum("size_blocks").over(batch).alias("T"), *(F.sum(c).over(upto).alias(c) for c in SUMS))
        starts = [F.coalesce(F.lag(c).over(batch.orderBy("risk_range")), F.lit(0)).alias(f"start_{c}") for c in SUMS]
        ends = running.select("*", *starts).withColumn(
            "within", self.within(F.col("_log_keep"), F.col("_odds"), F.col("_certain")))
        first_over = F.min(F.when(~F.col("within"), F.struct("risk_range", *(f"start_{c}" for c in SUMS))))
        return (ends.groupBy("batch_id", "n_files", "T")
                .agg(F.max_by("within", "risk_range").alias("all_within"), first_over.alias("first_over"))
                .select("batch_id", "n_files", "T", F.when(~F.col("all_within"), F.col("first_over")).alias("cut")))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = self.store_new_files(batch, epoch)
        (new.groupBy("batch_id", "risk_range").agg(*(F.sum(c).alias(c) for c in SUMS))
         .write.mode("overwrite").parquet(f"{self.root}/sums/epoch={epoch}"))
        cuts = self.crossings(spark, new.select("batch_id").distinct(), epoch).persist()
        ranges = [r[0] for r in cuts.where("cut IS NOT NULL").select("cut.risk_range").distinct().collect()]
        near = (self.files(spark, ranges).where(F.col("epoch") <= epoch)
                .join(cuts.where("cut IS NOT NULL").select("batch_id", "T", "cut.*"), ["batch_id", "risk_range"]))
        walked = sums_before(near, "batch_id", [F.asc("risk"), F.desc("file_id")], SUMS)
        total = {c: F.col(f"start_{c}") + F.col(f"{c}_before") + F.col(c) for c in SUMS}
        kept = (walked.where(self.within(total["_log_keep"], total["_odds"], total["_certain"])).groupBy("batch_id")
                .agg(F.max(total["files"]).alias("kept_files"), F.max(total["size_blocks"]).alias("kept_blocks")))
        selected = {name: F.when(F.col("cut").isNull(), F.lit(0))
                    .otherwise(F.col(whole) - F.coalesce(F.col(kept_sum), F.col(f"cut.start_{c}"))).cast("bigint")
                    for name, whole, kept_sum, c in (("n_selected", "n_files", "kept_files", "files"),
                                                     ("selected_blocks", "T", "kept_blocks", "size_blocks"))}
        (cuts.join(kept, "batch_id", "left").select("batch_id", "n_files", "T", *(v.alias(k) for k, v in selected.items()))
         .withColumn("overhead", F.when(F.col("T") == 0, F.lit(0.0)).otherwise(F.col("selected_blocks") / F.col("T")))
         .drop("T").write.mode("overwrite").parquet(f"{self.root}/lists/epoch={epoch}"))
        cuts.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """Every batch's latest list: batch_id, n_files, n_selected, selected_blocks, overhead."""
        lists = spark.read.parquet(f"{self.root}/lists")
        latest = F.max_by(F.struct(*[c for c in lists.columns if c not in ("epoch", "batch_id")]), F.col("epoch"))
        return lists.groupBy("batch_id").agg(latest.alias("s")).select("batch_id", "s.*")
