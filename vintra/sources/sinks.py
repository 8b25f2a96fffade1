"""Writers that make reruns safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_if_exists(source: DataFrame | SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    With a ``schema`` no file has to be opened to learn it.

    A table that exists but can't be read is an error, not an empty table.
    """
    spark = source if isinstance(source, SparkSession) else source.sparkSession
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_once(rows: DataFrame, path: str, keys, partition_by=()) -> int:
    """Append ``rows`` to the Parquet log at ``path``, skipping keys it already holds.

    Used for run logs: a job restarted after a failure appends only what the
    first attempt did not.  Returns the number of rows appended.
    """
    existing = read_if_exists(rows, path)
    fresh = rows
    if existing is not None:
        fresh = rows.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    fresh = fresh.cache()
    n = fresh.count()
    if n:
        writer = fresh.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    fresh.unpersist()
    return n
