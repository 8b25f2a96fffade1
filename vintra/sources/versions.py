"""Tables that are replaced as a whole while others read them.

Each version lies in a folder of its own.  A row in ``versions/``, written when the
folder is complete, makes it the current one.  Old versions stay, so a reader can
finish with the one that it began with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintra.sources.sinks import read_if_exists

VERSIONS = "version bigint, folder string"


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder name of the last complete version below ``root``; (0, None) before the first."""
    versions = read_if_exists(spark, f"{root}/versions", VERSIONS)
    last = versions.agg(F.max(F.struct("version", "folder"))).first()[0] if versions is not None else None
    return (last["version"], last["folder"]) if last else (0, None)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The last complete version of the table below ``root``, or None before the first."""
    folder = current_version(spark, root)[1]
    return None if folder is None else spark.read.parquet(f"{root}/{folder}")


def publish(table: DataFrame, root: str) -> DataFrame:
    """Write ``table`` below ``root`` and make it the current version.  There may be one writer at a time."""
    spark = table.sparkSession
    number, folder = current_version(spark, root)[0] + 1, f"table-{uuid.uuid4().hex}"
    table.write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(number, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return spark.read.parquet(f"{root}/{folder}")
