"""A small forest as readable rules, and predictions from the rules alone.

The node table of a forest is walked level by level, one join for each, from
the roots to the leaves.  Every leaf becomes a rule: the limits that its path
sets for each measurement, and the grade that it predicts.  A sample meets one
rule of every tree; the mean of their values is the forest's prediction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintra.sources.tables import MEASUREMENTS

CONDITION = "struct<measurement:string,above:double,up_to:double>"
#: Rules become one expression for each tree, so their number has to stay readable for the optimizer too.
MAX_RULES = 10_000


def leaf_paths(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Leaves of ``nodes`` (see ``node_table``) with the tests on their way: tree_id, node_id, value, path."""
    nodes = nodes.select("tree_id", "node_id", "feature", "threshold", "value", "left_id", "right_id")
    here = nodes.where("node_id = 0").withColumn("path", F.array().cast(f"array<{CONDITION}>"))
    leaves = []
    for level in range(max_depth + 1):
        leaves.append(here.where("feature IS NULL").select("tree_id", "node_id", "value", "path"))
        if level == max_depth:
            break
        left = F.struct(F.col("feature"), F.lit(None).cast("double"), F.col("threshold")).cast(CONDITION)
        right = F.struct(F.col("feature"), F.col("threshold"), F.lit(None).cast("double")).cast(CONDITION)
        children = F.array(*(F.struct(F.col(child).alias("node_id"), F.concat("path", F.array(test)).alias("path"))
                             for child, test in (("left_id", left), ("right_id", right))))
        # Written, so that deeper levels don't repeat the joins above them.
        here = (here.where("feature IS NOT NULL").select("tree_id", F.inline(children))
                .join(nodes, ["tree_id", "node_id"]).checkpoint())
    return reduce(DataFrame.union, leaves)


def forest_rules(nodes: DataFrame, max_depth: int, features=MEASUREMENTS) -> DataFrame:
    """Rules of a forest: tree, leaf (from 0 in each tree), conditions and value.

    There is one condition for each measurement tested, in the order of
    ``features``, met when above < measurement <= up_to; null sets no limit.
    """
    order = F.row_number().over(Window.partitionBy("tree_id").orderBy("node_id")) - 1
    leaves = leaf_paths(nodes, max_depth).withColumn("leaf", order)
    position = F.array_position(F.array(*map(F.lit, features)), F.col("measurement"))
    limits = (leaves.select("tree_id", "leaf", F.inline("path")).groupBy("tree_id", "leaf", "measurement")
              .agg(F.max("above").alias("above"), F.min("up_to").alias("up_to"))
              .groupBy("tree_id", "leaf")
              .agg(F.array_sort(F.collect_list(F.struct(position.alias("at"), "measurement", "above", "up_to"))).alias("c")))
    conditions = F.transform("c", lambda c: F.struct(c["measurement"], c["above"], c["up_to"]).cast(CONDITION))
    none = F.array().cast(f"array<{CONDITION}>")
    return (leaves.join(limits, ["tree_id", "leaf"], "left")
            .select(F.col("tree_id").alias("tree"), F.col("leaf").cast("int"),
                    F.coalesce(conditions, none).alias("conditions"), "value"))


def meets(conditions) -> Column:
    """Whether a sample meets all of a rule's conditions."""
    tests = [F.col(c["measurement"]) > c["above"] for c in conditions if c["above"] is not None]
    tests += [F.col(c["measurement"]) <= c["up_to"] for c in conditions if c["up_to"] is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def rules_met(rules: DataFrame) -> Column:
    """For a sample, the rule that it meets in each tree: array of (tree, leaf, value)."""
    found = rules.limit(MAX_RULES + 1).collect()
    if len(found) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules; use the forest's own model")
    trees: dict[int, list] = {}
    for rule in found:
        trees.setdefault(rule["tree"], []).append(rule)
    return F.array(*(F.coalesce(*(
        F.when(meets(r["conditions"]), F.struct(F.lit(tree).alias("tree"), F.lit(r["leaf"]).alias("leaf"),
                                                F.lit(r["value"]).alias("value"))) for r in own))
        for tree, own in sorted(trees.items())))


def predict_by_rules(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """``samples`` with the forest's ``prediction``, worked out from its rules alone."""
    met = rules_met(rules)
    total = F.aggregate(met, F.lit(0.0), lambda done, rule: done + rule["value"])
    return samples.withColumn("prediction", total / F.size(met))


def rule_support(split: DataFrame, rules: DataFrame, label: str) -> DataFrame:
    """``rules`` with n_train and n_test, the samples that meet each, and test_mean, the latter's mean ``label``."""
    is_test = F.col("split") == "test"
    counts = (split.select("split", label, F.inline(rules_met(rules))).groupBy("tree", "leaf")
              .agg(F.count_if(~is_test).alias("n_train"), F.count_if(is_test).alias("n_test"),
                   F.avg(F.when(is_test, F.col(label))).alias("test_mean")))
    return (rules.join(counts, ["tree", "leaf"], "left")
            .select("tree", "leaf", "conditions", "value", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
                    F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "test_mean"))
