"""Declared schemas of the input tables and a reader that applies them.

Tables are read with an explicit schema rather than inferred ones, so a file
with a drifted type fails loudly and no inference pass is paid at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven lab measurements, in table column order.
MEASUREMENTS = (
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
)
LABEL = "quality"

WINE_SAMPLES = T.StructType(
    [T.StructField("sample_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
    + [T.StructField(name, T.DoubleType()) for name in MEASUREMENTS]
    + [T.StructField(LABEL, T.IntegerType())])

DRIVE_MODELS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("pop_total", T.LongType()),
    T.StructField("pop_pos", T.LongType()),
    T.StructField("sample_total", T.LongType()),
    T.StructField("sample_pos", T.LongType()),
])

DRIVES = T.StructType([
    T.StructField("drive_id", T.LongType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("capacity_bytes", T.LongType()),
    T.StructField("datacenter", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
])

DRIVE_SCORES = T.StructType([
    T.StructField("drive_id", T.LongType()),
    T.StructField("score_date", T.DateType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("failed", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("workload", T.StringType()),
    T.StructField("drive_id", T.LongType()),
    T.StructField("size_blocks", T.LongType()),
    T.StructField("block_bytes", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("registered_at", T.TimestampType()),
])

SCHEMAS = {
    "wine_samples": WINE_SAMPLES,
    "drive_models": DRIVE_MODELS,
    "drives": DRIVES,
    "drive_scores": DRIVE_SCORES,
    "files": FILES,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
