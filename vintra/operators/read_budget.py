"""The most endangered files of all batches that fit into a number of bytes to read.

A file is as endangered per byte as its drive.  The bytes on each drive are summed
first, then those of all drives of about the same danger.  This small histogram
tells down to which danger the budget can reach, and only files on drives above
that are ranked.
"""

from __future__ import annotations

from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintra.operators.risk import calibrated_drives, sized_files
from vintra.operators.running import sums_before

#: Steps of the histogram for each doubling of the danger, and the step of drives without any.
STEPS, NO_DANGER = 16, -100_000


def danger_step(calibrated: str) -> Column:
    return F.coalesce(F.floor(F.log2(calibrated) * STEPS), F.lit(NO_DANGER))


def files_within_budget(files: DataFrame, drives: DataFrame, scores: DataFrame, models: DataFrame,
                        budget: float) -> DataFrame:
    """Files by falling danger (ties to the lower file_id), as far as ``budget`` reaches.

    ``budget`` is a share of the bytes of all eligible files, from 0 to 1.  The
    first file that doesn't fit ends the selection.
    """
    if not 0 <= budget <= 1:
        raise ValueError(f"the budget has to be from 0 to 1, not {budget}")
    sized = (sized_files(files, ["file_id", "batch_id", "drive_id", "size_blocks", "block_bytes"])
             .select("file_id", "batch_id", "drive_id", (F.col("size_blocks") * F.col("block_bytes")).alias("bytes")))
    fleet = (calibrated_drives(drives, scores, models).select("drive_id", "calibrated")
             .withColumn("_step", danger_step("calibrated")))
    steps = (sized.groupBy("drive_id").agg(F.sum("bytes").alias("bytes")).join(fleet, "drive_id")
             .groupBy("_step").agg(F.sum("bytes").alias("bytes")))
    higher = Window.orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_before", F.coalesce(F.sum("bytes").over(higher), F.lit(0))).checkpoint()
    limit = floor(Fraction(str(budget)) * (steps.agg(F.sum("bytes")).first()[0] or 0))
    lowest = steps.where(F.col("_before") <= limit).agg(F.min("_step")).first()[0]
    in_reach = sized.join(fleet.where(F.col("_step") >= F.lit(lowest)).drop("_step"), "drive_id")
    ranked = sums_before(in_reach.select("*", F.lit(0).alias("_all"), F.lit(1).alias("files")), "_all",
                         [F.desc("calibrated"), F.asc("file_id")], ["bytes", "files"])
    return (ranked.withColumn("bytes_so_far", F.col("bytes_before") + F.col("bytes"))
            .where(F.col("bytes_so_far") <= limit)
            .select((F.col("files_before") + 1).cast("bigint").alias("rank"), "file_id", "batch_id", "drive_id",
                    "calibrated", "bytes", "bytes_so_far"))
