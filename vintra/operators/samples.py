"""Sample hygiene and profiling for the lab-measurement table.

Repeated rows of a sample are identical copies, so one row per ``sample_id``
is kept with a keyed ``dropDuplicates`` (a partial + final hash aggregate,
not a full-row comparison).  A sample is *valid* when all eleven
measurements are present and *graded* when it also has a quality grade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintra.functions.columns import all_not_null
from vintra.sources.tables import LABEL, MEASUREMENTS


def distinct_samples(wine: DataFrame) -> DataFrame:
    """One row per sample_id."""
    return wine.dropDuplicates(["sample_id"])


def valid_samples(wine: DataFrame, features=MEASUREMENTS) -> DataFrame:
    """Samples with every measurement present, one row per sample_id, graded or not."""
    return distinct_samples(wine.where(all_not_null(features)))


def graded_samples(wine: DataFrame, features=MEASUREMENTS, label: str = LABEL) -> DataFrame:
    """Valid samples that also carry a grade: the rows models are fitted on."""
    return distinct_samples(wine.where(all_not_null([*features, label])))


def ungraded_samples(wine: DataFrame, features=MEASUREMENTS, label: str = LABEL) -> DataFrame:
    """Valid samples still waiting for a grade."""
    return distinct_samples(wine.where(all_not_null(features) & F.col(label).isNull()))


def incomplete_samples(wine: DataFrame, features=MEASUREMENTS, label: str = LABEL) -> DataFrame:
    """Samples that cannot be fitted because a measurement is missing.

    One row per sample_id: how many measurements are missing, their names in
    column order joined by ',', and whether the sample is graded.
    """
    missing = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in features]))
    return (distinct_samples(wine.where(~all_not_null(features)))
            .select("sample_id",
                    F.size(missing).cast("int").alias("n_missing"),
                    F.array_join(missing, ",").alias("missing_columns"),
                    F.col(label).isNotNull().alias("graded")))


def quarantine_incomplete(wine: DataFrame, path: str) -> DataFrame:
    """Write the incomplete-sample list to ``path`` (replacing it) and return it."""
    incomplete_samples(wine).write.mode("overwrite").parquet(path)
    return wine.sparkSession.read.parquet(path)


def grade_counts(wine: DataFrame, label: str = LABEL) -> DataFrame:
    """Valid samples per grade, ungraded ones as their own row, with each grade's share.

    The share's denominator is a window over the per-grade count table (one
    row per grade), so the samples are read once.
    """
    counts = valid_samples(wine).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    graded_total = F.sum(F.when(F.col(label).isNotNull(), F.col("n"))).over(Window.partitionBy())
    return counts.select(
        F.col(label), "n",
        F.when(F.col(label).isNotNull(), F.try_divide(F.col("n"), graded_total))
        .cast("double").alias("share"))


def feature_moments(wine: DataFrame, columns=(*MEASUREMENTS, LABEL)) -> DataFrame:
    """Count, nulls, mean, population stddev, min and max of each column.

    All columns are profiled in a single aggregation pass; the one wide row
    is then turned into one row per column.
    """
    rows = distinct_samples(wine)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.count_if(x.isNull()).alias(f"z{i}"),
                 F.avg(x).alias(f"a{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = rows.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"),
                        F.col(f"z{i}").alias("n_null"), F.col(f"a{i}").alias("mean"),
                        F.col(f"s{i}").alias("stddev_pop"), F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"))
               for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*structs)))


def approx_feature_quantiles(wine: DataFrame, features=MEASUREMENTS,
                             probabilities=(0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each measurement, one row per (feature, p).

    ``percentile_approx`` keeps a bounded sketch per column and partition, so
    all columns are profiled in one pass whatever the table size; each value
    is a real measurement whose rank is within n/accuracy of the exact one.
    """
    qs = distinct_samples(wine).agg(*[
        F.percentile_approx(c, list(probabilities), accuracy).alias(f"q{i}")
        for i, c in enumerate(features)])
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"q{i}").alias("values"))
               for i, c in enumerate(features)]
    return (qs.select(F.inline(F.array(*structs)))
            .select("feature", F.inline(F.arrays_zip(ps.alias("p"), F.col("values").alias("value")))))
