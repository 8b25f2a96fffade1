"""Reproducible train/test splits and cross-validation folds.

Every sample gets a draw ``u`` from its own key (see
:func:`vintra.functions.columns.seeded_uniform`), so membership never depends
on partitioning.  Exact-size splits and folds need each sample's position in
``(u, sample_id)`` order.  A plain ``row_number()`` over the whole table would
send every row to one task; instead :func:`uniform_rank` cuts the unit
interval into fixed buckets, counts each bucket, prefix-sums that small count
table and ranks inside each bucket only.  Because ``u`` is a hash, buckets are
evenly filled whatever the data looks like, and a grade holding most samples
is split across as many tasks as there are buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintra.functions.columns import SPLIT_SEED, seeded_uniform
from vintra.operators.running import sums_before
from vintra.sources.tables import LABEL, MEASUREMENTS

#: Tasks that rank the samples at most; at 10^11 samples each ranks about 6 million.
DEFAULT_BUCKETS = 16_384


def with_draw(df: DataFrame, key: str = "sample_id", seed: int = SPLIT_SEED,
              name: str = "u") -> DataFrame:
    return df.withColumn(name, seeded_uniform(key, seed))


def bucket_offsets(df: DataFrame, u: str = "u", groups=(), n_buckets: int = DEFAULT_BUCKETS):
    """Rows tagged with their draw bucket, and the small per-(group, bucket) offset table.

    The offset table holds, for every group and bucket, the number of rows of
    the group in earlier buckets (``_offset``) and the group's size
    (``_total``); it has at most (groups x n_buckets) rows.
    """
    groups = list(groups)
    bucket = F.least(F.floor(F.col(u) * n_buckets), F.lit(n_buckets - 1)).cast("int")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"))
    return tagged, offsets


def rank_in_buckets(tagged: DataFrame, offsets: DataFrame, u: str = "u", tie: str = "sample_id",
                    groups=(), rank: str = "rank") -> DataFrame:
    """Position in ``(u, tie)`` order within ``groups``: bucket offset plus rank inside the bucket."""
    groups = list(groups)
    inside = Window.partitionBy(*groups, "_bucket").orderBy(u, tie)
    return (tagged.join(offsets, [*groups, "_bucket"])
            .withColumn(rank, F.col("_offset") + F.row_number().over(inside)))


def uniform_rank(df: DataFrame, u: str = "u", tie: str = "sample_id", groups=(),
                 n_buckets: int = DEFAULT_BUCKETS, rank: str = "rank",
                 total: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``(u, tie)`` order within ``groups``.

    ``u`` must lie in [0, 1).  With ``total`` set, also add the group's row count.
    """
    tagged, offsets = bucket_offsets(df, u, groups, n_buckets)
    ranked = rank_in_buckets(tagged, offsets, u, tie, groups, rank)
    if total:
        ranked = ranked.withColumnRenamed("_total", total)
    return ranked.drop("_bucket", "_offset", "_total")


def contiguous_fold(rank: Column, n: Column, k: int) -> Column:
    """Fold of a 1-based rank when n rows are cut into k contiguous folds.

    The first ``n mod k`` folds hold ``floor(n/k) + 1`` rows, the others ``floor(n/k)``.
    """
    q = F.floor(n / k)
    rem = n - q * k
    big = rem * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1))).otherwise(
        rem + F.floor((rank - 1 - big) / F.greatest(q, F.lit(1)))).cast("int")


def random_split(samples: DataFrame, test_share: float = 0.2, seed: int = SPLIT_SEED,
                 key: str = "sample_id") -> DataFrame:
    """About ``test_share`` of rows are 'test': those whose draw is at least 1 - test_share."""
    return (with_draw(samples, key, seed)
            .withColumn("split", F.when(F.col("u") >= 1 - test_share, "test").otherwise("train")))


def exact_split(samples: DataFrame, test_share: float = 0.2, seed: int = SPLIT_SEED,
                key: str = "sample_id", n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly ceil(test_share * n) rows with the smallest ``(u, key)`` are 'test'."""
    ranked = uniform_rank(with_draw(samples, key, seed), "u", key, n_buckets=n_buckets,
                          rank="_rank", total="_n")
    quota = F.ceil(F.col("_n") * F.lit(test_share))
    return (ranked.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train"))
            .drop("_rank", "_n"))


def stratified_split(samples: DataFrame, label: str = LABEL, test_share: float = 0.2,
                     seed: int = SPLIT_SEED, key: str = "sample_id",
                     n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exactly m = ceil(test_share * n) test rows, each label keeping its share.

    Label c first gets floor(n_c*m/n) test rows; the leftover rows go one each
    to the labels with the largest remainders, ties to the lower label.
    Within a label its quota of smallest ``(u, key)`` rows is 'test'.  A label
    with a single row is allowed.
    """
    with_u = with_draw(samples, key, seed)
    tagged, offsets = bucket_offsets(with_u, "u", [label], n_buckets)
    # Quotas are worked out with windows on the small offset table (one row
    # per label and bucket; ``_total`` is the label's size), with integer
    # arithmetic so that equal remainders really tie.
    whole = Window.partitionBy()
    first = F.row_number().over(Window.partitionBy(label).orderBy("_bucket")) == 1
    once = lambda c: F.when(F.col("_first"), c)
    with_quota = (offsets
                  .withColumn("_first", first)
                  .withColumn("_n", F.sum(once(F.col("_total"))).over(whole))
                  .withColumn("_m", F.ceil(F.col("_n") * F.lit(test_share)))
                  .withColumn("_base", F.expr("(CAST(_total AS DECIMAL(19,0)) * CAST(_m AS DECIMAL(19,0))) div _n"))
                  .withColumn("_rem", F.expr(
                      "CAST(_total AS DECIMAL(19,0)) * CAST(_m AS DECIMAL(19,0))"
                      " - CAST(_base AS DECIMAL(19,0)) * CAST(_n AS DECIMAL(19,0))"))
                  .withColumn("_left", F.col("_m") - F.sum(once(F.col("_base"))).over(whole))
                  .withColumn("_order", F.dense_rank().over(
                      whole.orderBy(F.desc("_rem"), F.asc(label))))
                  .withColumn("_quota", F.col("_base") + F.when(F.col("_order") <= F.col("_left"),
                                                                 1).otherwise(0))
                  .select(label, "_bucket", "_offset", "_total", "_quota"))
    ranked = rank_in_buckets(tagged, with_quota, "u", key, [label], "_rank")
    return (ranked.withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), "test")
                              .otherwise("train"))
            .drop("_rank", "_quota", "_bucket", "_offset", "_total"))


def assign_folds(samples: DataFrame, k: int = 5, seed: int = SPLIT_SEED, key: str = "sample_id",
                 fold: str = "fold", n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Cut rows in ``(u, key)`` order into k contiguous, near-equal folds numbered 0..k-1."""
    ranked = uniform_rank(with_draw(samples, key, seed), "u", key, n_buckets=n_buckets,
                          rank="_rank", total="_n")
    return (ranked.withColumn(fold, contiguous_fold(F.col("_rank"), F.col("_n"), k))
            .drop("_rank", "_n"))


def leak_free_split(samples: DataFrame, features=MEASUREMENTS, test_share: float = 0.2,
                    seed: int = SPLIT_SEED, key: str = "sample_id") -> DataFrame:
    """Samples with equal ``features`` stay on one side of the split.

    Such samples form a group named by its smallest ``key`` (``group_id``).  The
    test set is the shortest run of groups in the order of their draws that has
    at least ceil(test_share * n) samples.
    """
    groups = (samples.groupBy(*features).agg(F.min(key).alias("group_id"), F.count(F.lit(1)).alias("_size"))
              .withColumns({"_draw": seeded_uniform("group_id", seed), "_all": F.lit(0)}))
    ordered = sums_before(groups, "_all", [F.asc("_draw"), F.asc("group_id")], ["_size"])
    quota = math.ceil((ordered.agg(F.sum("_size")).first()[0] or 0) * test_share)
    sides = ordered.select(*features, "group_id",
                           F.when(F.col("_size_before") < quota, "test").otherwise("train").alias("split"))
    return samples.join(sides, list(features))
