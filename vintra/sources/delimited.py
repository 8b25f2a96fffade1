"""Loader for delimited lab-sample files (one header line, ';' between fields).

Header names are matched to the table's columns ignoring case, spaces and
underscores ('fixed acidity' is ``fixed_acidity``), so files that name
columns the way the lab exports them load unchanged, in any column order.
Every field is read as text with a declared all-string schema and then
converted with ``try_cast``, so a bad value is caught per field: a row
missing a measurement or holding one that does not parse is quarantined
with the reason instead of failing the load or silently becoming null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintra.sources.tables import LABEL, MEASUREMENTS, WINE_SAMPLES

REQUIRED = ("sample_id", "received_at", *MEASUREMENTS)


def _key(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch not in " _\t")


def column_mapping(header: list[str], schema: T.StructType = WINE_SAMPLES) -> dict[int, str]:
    """Position in the file -> table column name, from the header line."""
    wanted = {_key(f.name): f.name for f in schema.fields}
    mapping = {}
    for i, name in enumerate(header):
        key = _key(name.strip().strip('"'))
        if key in wanted:
            mapping[i] = wanted[key]
    missing = sorted(set(wanted.values()) - set(mapping.values()))
    if missing:
        raise ValueError(f"header lacks columns {missing}: {header}")
    return mapping


def read_sample_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """All fields of the files at ``path`` as strings under the table's column names.

    Files are read together with those that have the same header line, so each
    may have its columns in its own order.
    """
    first_lines = (spark.read.text(path).where("_metadata.file_block_start = 0")
                   .select(F.col("_metadata.file_path").alias("file"), "value",
                           F.monotonically_increasing_id().alias("line"))
                   .groupBy("file").agg(F.min_by("value", "line").alias("header")))
    files = first_lines.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    if not files:
        raise ValueError(f"no header line in {path}")
    return reduce(DataFrame.unionByName, [
        _read_alike(spark, path if len(files) == 1 else row["files"], row["header"].split(sep), sep)
        for row in sorted(files)])


def _read_alike(spark: SparkSession, paths: str | list[str], header: list[str], sep: str) -> DataFrame:
    raw_schema = T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(len(header))])
    raw = spark.read.csv(paths, sep=sep, header=True, schema=raw_schema, enforceSchema=True,
                         mode="PERMISSIVE", encoding="UTF-8")
    return raw.select(*[F.col(f"_f{i}").alias(name) for i, name in column_mapping(header).items()])


def typed_samples(text: DataFrame) -> DataFrame:
    """Convert text fields to the declared types; add ``reason`` for rows that cannot load."""
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in WINE_SAMPLES.fields]
    problems = []
    for name in REQUIRED:
        problems.append(F.when(F.col(f"_raw_{name}").isNull(), F.lit(f"missing {name}"))
                        .when(F.col(name).isNull(), F.lit(f"unparsable {name}")))
    problems.append(F.when(F.col(f"_raw_{LABEL}").isNotNull() & F.col(LABEL).isNull(),
                           F.lit(f"unparsable {LABEL}")))
    raws = [F.col(f.name).alias(f"_raw_{f.name}") for f in WINE_SAMPLES.fields]
    return (text.select(*typed, *raws)
            .withColumn("reason", F.array_join(F.array_compact(F.array(*problems)), "; "))
            .withColumn("reason", F.when(F.col("reason") != "", F.col("reason")))
            .drop(*[f"_raw_{f.name}" for f in WINE_SAMPLES.fields]))


def clean_samples(typed: DataFrame) -> DataFrame:
    """Loadable rows, one per sample_id (repeated lines are identical copies)."""
    return (typed.where(F.col("reason").isNull()).drop("reason")
            .dropDuplicates(["sample_id"]))


def load_wine_samples(spark: SparkSession, path: str, output_dir: str, sep: str = ";") -> DataFrame:
    """Load the delimited sample files at ``path`` into ``output_dir``.

    Writes ``samples/`` (typed, one row per complete sample) and
    ``quarantine/`` (rejected lines with their reason).  Both are written in
    overwrite mode, so rerunning after a stopped attempt leaves neither
    partial nor repeated rows.  Returns the loaded table.
    """
    typed = typed_samples(read_sample_text(spark, path, sep))
    clean_samples(typed).write.mode("overwrite").parquet(f"{output_dir}/samples")
    typed.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{output_dir}/quarantine")
    return spark.read.schema(WINE_SAMPLES).parquet(f"{output_dir}/samples")
