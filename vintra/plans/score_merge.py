"""Incremental merge of drive score rows into a current-score table keyed by drive_id.

State under ``output_dir``:

* ``rows/increment=i``   the distinct score rows first seen in increment i;
* ``current/increment=i`` the per-drive table after merging increment i;
* ``commits``             one row per finished increment and its month, appended last.

Merging increment i drops rows already seen (null-safe anti join on the
whole row, against the earlier rows of the drives it touches), summarizes
the new rows per drive and combines that with the previous table: the
current row is the greatest (score_date, loaded_at, score) struct, the
failure flag the greater flag, the row count the sum.  A later run begins with
the last committed month, which may have got more rows since; those already
merged are dropped.  The outputs of an increment that was not committed are
overwritten, so nothing is counted twice.  Merging in any split by loaded_at
equals one full pass.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintra.sources.registrations import in_month, increment_bounds
from vintra.sources.sinks import read_if_exists
from vintra.sources.tables import DRIVE_SCORES

ROW_COLUMNS = DRIVE_SCORES.fieldNames()


def summarize_rows(rows: DataFrame) -> DataFrame:
    """Per drive: greatest current struct, failure flag and number of rows."""
    current = F.max(F.when(F.col("score").isNotNull(),
                           F.struct("score_date", "loaded_at", "score")))
    return rows.groupBy("drive_id").agg(
        current.alias("current"),
        F.max(F.when(F.col("failed") == 1, 1).otherwise(0)).alias("failed_ever"),
        F.count(F.lit(1)).alias("n_rows"))


def combine(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
    if previous is None:
        return delta
    p, d = previous.alias("p"), delta.alias("d")
    return (p.join(d, "drive_id", "full")
            .select("drive_id",
                    F.greatest(F.col("p.current"), F.col("d.current")).alias("current"),
                    F.greatest(F.col("p.failed_ever"), F.col("d.failed_ever")).alias("failed_ever"),
                    (F.coalesce(F.col("p.n_rows"), F.lit(0))
                     + F.coalesce(F.col("d.n_rows"), F.lit(0))).alias("n_rows")))


def committed(spark: SparkSession, output_dir: str) -> tuple[int, datetime | None]:
    """Number and month of the last finished increment, or (-1, None)."""
    log = read_if_exists(spark, f"{output_dir}/commits")
    last = None if log is None else log.agg(F.max(F.struct("increment", "month"))).first()[0]
    return (-1, None) if last is None else (last["increment"], last["month"])


def merge_increment(spark: SparkSession, increment: DataFrame, month: datetime, i: int,
                    output_dir: str) -> bool:
    """Merge the new rows of ``increment`` as number ``i``; False if there are none."""
    distinct = increment.select(*ROW_COLUMNS).dropDuplicates()
    previous = None
    if i > 0:
        seen = (spark.read.parquet(f"{output_dir}/rows")
                .where(F.col("increment") < i).select(*ROW_COLUMNS))
        touched = seen.join(distinct.select("drive_id").distinct(), "drive_id", "left_semi")
        same = reduce(lambda a, b: a & b,
                      [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ROW_COLUMNS])
        distinct = distinct.alias("n").join(touched.alias("s"), same, "left_anti").select("n.*")
        previous = (spark.read.parquet(f"{output_dir}/current")
                    .where(F.col("increment") == i - 1).drop("increment"))
    distinct.write.mode("overwrite").parquet(f"{output_dir}/rows/increment={i}")
    new_rows = spark.read.schema(DRIVE_SCORES).parquet(f"{output_dir}/rows/increment={i}")
    if new_rows.isEmpty():
        return False
    combine(previous, summarize_rows(new_rows)).write.mode("overwrite").parquet(
        f"{output_dir}/current/increment={i}")
    spark.createDataFrame([(i, month)], "increment int, month timestamp").write.mode("append").parquet(
        f"{output_dir}/commits")
    return True


def current_table(spark: SparkSession, output_dir: str) -> DataFrame:
    last, _ = committed(spark, output_dir)
    return (spark.read.parquet(f"{output_dir}/current")
            .where(F.col("increment") == last)
            .where(F.col("current").isNotNull())
            .select("drive_id", "current.score_date", "current.score", "current.loaded_at",
                    "failed_ever", "n_rows"))


def upsert_current_scores(spark: SparkSession, scores: DataFrame, output_dir: str) -> DataFrame:
    """Merge ``scores`` month by month of loaded_at, from the last committed month on."""
    done, since = committed(spark, output_dir)
    for month in increment_bounds(scores, "loaded_at"):
        if since is None or month >= since:
            done += merge_increment(spark, scores.where(in_month("loaded_at", month)), month, done + 1, output_dir)
    return current_table(spark, output_dir)
