"""Loader for headerless failure-score files, one folder per drive model.

Each line is ``score_date,drive_id,score,failed``; as in the exports this
replaces, fields are taken by position (position 2 is the score, 3 the
outcome) and the drive model comes from the name of the folder holding the
file (``MODEL`` or ``model=MODEL``).  Lines are typed with ``try_cast``;
lines whose score is empty, unparsable or outside [0, 1], or whose outcome is
not empty, 0 or 1, are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(4)])

SCORE_FILE = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("score_date", T.DateType()),
    T.StructField("drive_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("failed", T.IntegerType()),
])


def _decoded(name: F.Column) -> F.Column:
    """``name`` without %-escapes; a plus sign stays one."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_score_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw positional fields of every file under ``root/<model folder>/``, with the model."""
    folder = _decoded(F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]*$", 1))
    # Writers of ``model=`` folders escape special characters in the value once more.
    model = (F.when(folder.startswith("model="), _decoded(F.regexp_replace(folder, r"^model=", "")))
             .otherwise(folder))
    return (spark.read.csv(f"{root.rstrip('/')}/*/", schema=RAW, header=False, sep=",")
            .select(model.alias("model"), *RAW.fieldNames()))


def typed_scores(lines: DataFrame) -> DataFrame:
    """One row per distinct line of a folder, typed, with ``reason`` set on rejected lines."""
    distinct = lines.dropDuplicates(["model", *RAW.fieldNames()])
    score = F.col("_c2").try_cast("double")
    failed = F.col("_c3").try_cast("int")
    reason = (F.when(F.col("_c2").isNull(), "empty_score")
              .when(score.isNull(), "unparsable_score")
              .when((score < 0) | (score > 1), "score_out_of_range")
              .when(F.col("_c3").isNotNull() & ~F.coalesce(failed.isin(0, 1), F.lit(False)),
                    "bad_outcome")
              .when(F.col("_c0").try_cast("date").isNull(), "bad_date")
              .when(F.col("_c1").try_cast("bigint").isNull(), "bad_drive_id"))
    return distinct.select(
        "model", F.col("_c0").try_cast("date").alias("score_date"),
        F.col("_c1").try_cast("bigint").alias("drive_id"), score.alias("score"),
        failed.alias("failed"), reason.alias("reason"),
        F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in RAW.fieldNames()]).alias("line"))


def load_drive_scores(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """Load the score files under ``root`` into ``output_dir``.

    ``scores/`` is partitioned by model.  A rerun replaces all of it, so a model
    that is gone from the input is gone from the table too.  ``quarantine/``
    holds rejected lines and why.
    """
    typed = typed_scores(read_score_lines(spark, root))
    (typed.where(F.col("reason").isNull()).select(*SCORE_FILE.fieldNames())
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("model").parquet(f"{output_dir}/scores"))
    (typed.where(F.col("reason").isNotNull()).select("model", "line", "reason")
     .write.mode("overwrite").parquet(f"{output_dir}/quarantine"))
    return spark.read.schema(SCORE_FILE).parquet(f"{output_dir}/scores").select(*SCORE_FILE.fieldNames())
