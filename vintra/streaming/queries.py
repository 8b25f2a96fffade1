"""Structured Streaming versions of the batch jobs.

Every query keeps its progress in a checkpoint folder, so a restart resumes
from the last committed micro-batch and applies no row twice:

* grade counts are a small stateful aggregation whose full result is written
  by ``foreachBatch`` on each trigger (the output table always equals the
  state; replaying a batch rewrites the same rows);
* per-drive current scores and per-batch totals are upserted: update mode
  hands each trigger only the keys it changed, stored per epoch, and the keyed
  table is each key's latest stored row;
* per-row outputs (scored samples, quarantined files) go to the Parquet file
  sink, which is exactly-once with a checkpoint;
* repeated rows are removed by ``dropDuplicates`` on the key.  No watermark
  is used, because late rows must never be dropped; the key state therefore
  grows with the number of keys, which is why the package defaults use the
  RocksDB state store (state on local disk, not on the heap).

``run_available`` processes everything available and stops
(``Trigger.AvailableNow``), which is how the batch-equivalent results are
produced; the same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintra.functions.columns import all_not_null, round_half_away
from vintra.operators.drives import drive_table
from vintra.operators.linear import LinearFit
from vintra.sources.sinks import read_if_exists
from vintra.sources.tables import LABEL, MEASUREMENTS, SCHEMAS
from vintra.streaming.selection_sink import BatchSelectionSink


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: one ``name.parquet`` file, or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def folder_stream(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file arriving in ``path``, read with table ``name``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer) -> None:
    """Start a configured ``DataStreamWriter``, process all available input, and wait."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def write_state(result: DataFrame, table: str, checkpoint: str, mode: str = "complete"):
    """Writer that replaces ``table`` with the aggregate's full result on every trigger."""
    def replace(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    return (result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(replace))


def write_changes(result: DataFrame, root: str, checkpoint: str):
    """Writer that upserts a keyed aggregate: each trigger stores only the changed keys.

    In update mode a micro-batch holds the full new value of every key it
    changed.  It is written to ``root/epoch=N`` (replaced if the epoch is
    replayed), so the cost of a trigger follows the number of changed keys,
    not the size of the table; :func:`latest_rows` reads the keyed table.
    """
    def store(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch={epoch}")
    return (result.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(store))


def _snapshot(spark: SparkSession, root: str):
    """The newest compacted snapshot of a change log and the epoch it covers, if any."""
    snapshots = read_if_exists(spark, f"{root}-compacted")
    if snapshots is None:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    return snapshots.where(F.col("upto") == upto).drop("upto"), int(upto)


def latest_rows(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The keyed table written by :func:`write_changes`: each key's row from its latest epoch.

    Reads the newest compacted snapshot (see :func:`compact_changes`) and only
    the epochs after it; older epoch folders are pruned by partition.
    """
    snapshot, upto = _snapshot(spark, root)
    changes = spark.read.parquet(root).where(F.col("epoch") > upto)
    if snapshot is not None:
        changes = snapshot.withColumn("epoch", F.lit(upto)).unionByName(changes)
    values = [c for c in changes.columns if c not in (key, "epoch")]
    latest = F.max_by(F.struct(*values), F.col("epoch"))
    return changes.groupBy(key).agg(latest.alias("_v")).select(key, "_v.*")


def compact_changes(spark: SparkSession, root: str, key: str) -> int:
    """Fold every stored epoch into one snapshot row per key; returns the epoch covered.

    The snapshot goes to ``<root>-compacted/upto=N``; later reads start from it.
    """
    upto = spark.read.parquet(root).agg(F.max("epoch")).first()[0]
    if upto is None:
        return -1
    rows = latest_rows(spark, root, key)
    rows.write.mode("overwrite").parquet(f"{root}-compacted/upto={upto}")
    return int(upto)


def write_rows(rows: DataFrame, table: str, checkpoint: str):
    """Exactly-once append of new rows to the Parquet table at ``table``."""
    return (rows.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint).option("path", table))


# --- queries ---------------------------------------------------------------

def grade_counts_stream(wine: DataFrame) -> DataFrame:
    """Running count of valid samples per grade (null grade included), each sample once."""
    return (wine.where(all_not_null(MEASUREMENTS)).dropDuplicates(["sample_id"])
            .groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")))


def batch_totals_stream(files: DataFrame) -> DataFrame:
    """Running per-batch file count, size, first creation and last registration."""
    return (files.dropDuplicates(["file_id"]).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.coalesce(F.sum("size_blocks"), F.lit(0)).cast("long").alias("total_blocks"),
                 F.min("created_at").alias("first_created_at"),
                 F.max("registered_at").alias("last_registered_at")))


def current_scores_stream(scores: DataFrame) -> DataFrame:
    """Running current score row and failure flag per drive.

    The current row is a max over (score_date, loaded_at, score), so late,
    rescored and repeated rows need no special handling.
    """
    current = F.max(F.when(F.col("score").isNotNull(),
                           F.struct("score_date", "loaded_at", "score")))
    return (scores.groupBy("drive_id")
            .agg(current.alias("current"),
                 F.max(F.when(F.col("failed") == 1, 1).otherwise(0)).alias("failed_ever")))


def current_scores_table(table: DataFrame) -> DataFrame:
    return (table.where(F.col("current").isNotNull())
            .select("drive_id", "current.score_date", "current.score", "current.loaded_at",
                    "failed_ever"))


def quality_scoring_stream(wine: DataFrame, fit: LinearFit) -> DataFrame:
    """Grade each arriving ungraded, complete sample once with a fixed linear model."""
    return (wine.where(all_not_null(MEASUREMENTS) & F.col(LABEL).isNull())
            .dropDuplicates(["sample_id"])
            .select("sample_id", fit.prediction().alias("prediction"))
            .withColumn("grade", round_half_away("prediction")))


def orphan_files_stream(files: DataFrame, drives: DataFrame, scores: DataFrame,
                        models: DataFrame) -> DataFrame:
    """Arriving files that cannot enter risk selection, each file once, with the first reason.

    The per-drive facts are a static table joined to the stream.
    """
    per_drive = drive_table(drives, scores, models).select(
        "drive_id", F.lit(True).alias("_in_fleet"),
        F.col("score").isNotNull().alias("_scored"), F.col("known").alias("_known"))
    reason = (F.when(F.col("size_blocks").isNull(), "no_size")
              .when(F.col("drive_id").isNull(), "no_drive")
              .when(F.col("_in_fleet").isNull(), "unknown_drive")
              .when(~F.col("_scored"), "no_score")
              .when(~F.col("_known"), "unknown_model"))
    return (files.dropDuplicates(["file_id"])
            .join(per_drive, "drive_id", "left")
            .select("file_id", "batch_id", "drive_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def batch_selection_stream(files: DataFrame, root: str, checkpoint: str, drives: DataFrame,
                           scores: DataFrame, models: DataFrame, factor: float = 2):
    """Writer that re-selects every batch touched by newly registered files."""
    sink = BatchSelectionSink(root, drives, scores, models, factor)
    writer = (files.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    return writer, sink
