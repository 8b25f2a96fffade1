"""Splits and folds: exact sizes, stratification, and independence from partitioning."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from vintra.operators import splits
from vintra.operators.samples import graded_samples
from vintra.sources.tables import read_table


def graded(spark, folder):
    return graded_samples(read_table(spark, folder, "wine_samples"))


def as_dict(df, col):
    return {r["sample_id"]: r[col] for r in df.select("sample_id", col).collect()}


def test_exact_split_size_and_repartition(spark, small_folder):
    g = graded(spark, small_folder)
    n = g.count()
    first = as_dict(splits.exact_split(g), "split")
    again = as_dict(splits.exact_split(g.repartition(5, "quality")), "split")
    assert first == again
    assert sum(v == "test" for v in first.values()) == math.ceil(0.2 * n)


def test_random_split_depends_only_on_key(spark, small_folder):
    g = graded(spark, small_folder)
    whole = as_dict(splits.random_split(g), "split")
    part = as_dict(splits.random_split(g.where(F.col("sample_id") % 2 == 0)), "split")
    assert all(whole[k] == v for k, v in part.items())


def test_bucketed_rank_equals_global_row_number(spark, small_folder):
    g = splits.with_draw(graded(spark, small_folder))
    got = as_dict(splits.uniform_rank(g, n_buckets=7), "rank")
    want = as_dict(g.withColumn("rank", F.row_number().over(Window.orderBy("u", "sample_id"))),
                   "rank")
    assert got == want


def test_stratified_quotas(spark, odd_folder):
    g = graded(spark, odd_folder)
    rows = splits.stratified_split(g).groupBy("quality").agg(
        F.count("*").alias("nc"), F.count_if(F.col("split") == "test").alias("t")).collect()
    n = sum(r["nc"] for r in rows)
    m = math.ceil(0.2 * n)
    assert sum(r["t"] for r in rows) == m
    for r in rows:
        base = r["nc"] * m // n
        assert base <= r["t"] <= base + 1


def test_fold_sizes(spark, small_folder):
    g = graded(spark, small_folder)
    n = g.count()
    for k in (2, 5, 7):
        sizes = {r["fold"]: r["count"] for r in
                 splits.assign_folds(g, k).groupBy("fold").count().collect()}
        assert sorted(sizes) == list(range(k))
        assert [sizes[f] for f in range(k)] == [n // k + (1 if f < n % k else 0) for f in range(k)]
