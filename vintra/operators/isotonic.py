"""Non-decreasing functions of a score with the least squared error to observed outcomes.

Neighbouring scores whose failure shares fall instead of rise are pooled until
none are left.  The result doesn't depend on the order of pooling, so every task
pools the stretch of scores that it holds, and only the pools of a group meet in
one task: n days of 0 or 1 leave at most some n^(2/3) pools, in practice far fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintra.operators.running import latest_before

POOL = "{group} string, low double, high double, n bigint, failures bigint"


def pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` (low, high, n, failures) in the order of low, pooled until failures / n rises throughout."""
    pools: list[list] = []
    for low, high, n, failures in rows[["low", "high", "n", "failures"]].sort_values("low").itertuples(index=False):
        while pools and pools[-1][3] * n >= failures * pools[-1][2]:
            low, _, more, more_failures = pools.pop()
            n, failures = n + more, failures + more_failures
        pools.append([low, high, n, failures])
    return pd.DataFrame(pools, columns=["low", "high", "n", "failures"])


def learned_function(counts: DataFrame, group: str) -> DataFrame:
    """The function of each group as points: ``group``, score, probability.

    ``counts`` has the columns ``group``, score, n and failures, with one row for
    each group and score and n above 0.  Between two points the function is a straight line.
    """

    def pool_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby(group):
                yield pooled(rows).assign(**{group: name})[[group, "low", "high", "n", "failures"]]

    def pool_group(rows: pd.DataFrame) -> pd.DataFrame:
        return pooled(rows).assign(**{group: rows[group].iloc[0]})[[group, "low", "high", "n", "failures"]]

    schema = POOL.format(group=group)
    pools = (counts.select(group, F.col("score").alias("low"), F.col("score").alias("high"), "n", "failures")
             .repartitionByRange(group, "low").sortWithinPartitions(group, "low")
             .mapInPandas(pool_stretches, schema).groupBy(group).applyInPandas(pool_group, schema))
    ends = F.array_distinct(F.array("low", "high"))
    return pools.select(group, F.explode(ends).alias("score"), (F.col("failures") / F.col("n")).alias("probability"))


def apply_function(rows: DataFrame, points: DataFrame, group: str, name: str = "learned") -> DataFrame:
    """``rows`` (``group``, score, ...) with the value of their group's function; rows of other groups are left out.

    Below its first and above its last point a function is constant.
    """
    order = Window.partitionBy(group).orderBy("score")
    here = points.select(group, "score", F.col("score").alias("_x"), F.col("probability").alias("_y"),
                         F.lead("score").over(order).alias("_next_x"), F.lead("probability").over(order).alias("_next_y"))
    below = points.groupBy(group).agg(F.min_by("probability", "score").alias("_y")).select(
        group, F.lit(float("-inf")).alias("score"), F.lit(None).cast("double").alias("_x"), "_y",
        F.lit(None).cast("double").alias("_next_x"), F.lit(None).cast("double").alias("_next_y"))
    share = (F.col("score") - F.col("_x")) / (F.col("_next_x") - F.col("_x"))
    value = F.col("_y") + F.coalesce(share * (F.col("_next_y") - F.col("_y")), F.lit(0.0))
    return (latest_before(rows, here.unionByName(below), group, "score", ["_x", "_y", "_next_x", "_next_y"])
            .select(*rows.columns, value.alias(name)))
