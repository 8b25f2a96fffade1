"""Reading the text tables, and keeping intermediate tables where all executors see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintra.session import stored

__all__ = ["read_named", "stored"]


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` (one file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
