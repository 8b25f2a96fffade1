"""File-registration table: one clean row per file, loaded in increments.

Registrations may repeat (identical copies) and arrive late.  Each increment
is reduced to one row per file_id, files already in the table are dropped
with an anti join on file_id, and the rest are appended partitioned by
workload, so loading the same increment twice adds nothing.  Rows without a
drive or a size cannot enter risk selection; they are kept, flagged
``usable = false``, and also written to a quarantine table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintra.sources.sinks import read_if_exists
from vintra.sources.tables import FILES

COLUMNS = FILES.fieldNames()


def clean_registrations(files: DataFrame) -> DataFrame:
    """One row per file_id with the ``usable`` flag (copies are identical, so ``distinct``)."""
    return (files.select(*COLUMNS).distinct()
            .withColumn("usable", F.col("drive_id").isNotNull() & F.col("size_blocks").isNotNull()))


def _append_new(rows: DataFrame, path: str, period: Column | None, partition_by=()) -> None:
    """Append the rows whose file_id is not yet stored at ``path`` (in ``period``, if given)."""
    existing = read_if_exists(rows, path)
    if existing is not None:
        if period is not None:
            existing = existing.where(period)
        rows = rows.join(existing.select("file_id"), "file_id", "left_anti")
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merge_registrations(increment: DataFrame, output_dir: str, period: Column | None = None) -> None:
    """Merge an increment into ``output_dir/files`` and its quarantine on file_id.

    Each of the two appends skips files its table already holds, so loading
    an increment again, or resuming after a stop between the two writes,
    adds no repeats.  ``period`` is a condition on registered_at that the whole
    increment meets.  Copies of a file are identical, so only stored files of
    that period can be the same ones, and scans skip the others.
    """
    fresh = clean_registrations(increment).select(*COLUMNS, "usable")
    _append_new(fresh, f"{output_dir}/files", period, partition_by=["workload"])
    _append_new(fresh.where(~F.col("usable")), f"{output_dir}/quarantine", period)


def in_month(column: str, start) -> F.Column:
    """Whether a timestamp is in the month that begins at ``start``, as a range that scans can skip by."""
    following = (start.replace(day=1) + timedelta(days=32)).replace(day=1)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(following))


def increment_bounds(files: DataFrame, column: str = "registered_at") -> list:
    """Calendar months of ``column``, the natural increments of a registration feed."""
    months = files.select(F.date_trunc("month", column).alias("m")).distinct().orderBy("m")
    return [r["m"] for r in months.collect()]


def load_file_registrations(spark: SparkSession, files: DataFrame, output_dir: str) -> DataFrame:
    """Load ``files`` month by month of registration, merging each month on file_id."""
    for month in increment_bounds(files):
        period = in_month("registered_at", month)
        merge_registrations(files.where(period), output_dir, period)
    return spark.read.parquet(f"{output_dir}/files").select(*COLUMNS, "usable")
