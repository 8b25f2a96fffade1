"""How much held-out errors grow when one measurement is scrambled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintra.functions.columns import text_uniform
from vintra.operators.deep_forest import DeepForest
from vintra.operators.forest import SCREENING, ForestSpec
from vintra.operators.linear import fit_linear
from vintra.operators.running import sums_before
from vintra.operators.samples import graded_samples
from vintra.operators.splits import random_split, uniform_rank
from vintra.plans.linear_jobs import ELASTIC_NET
from vintra.sources.tables import LABEL, MEASUREMENTS

MODELS = ("forest", "elastic_net")


def scrambled(rows: DataFrame, features=MEASUREMENTS) -> DataFrame:
    """Each of ``rows`` once for every feature, with that feature's value taken from another row.

    Adds ``measurement``, the name of the scrambled feature.  The i-th row by
    sample_id gets the value of the i-th row by a hash of name and sample_id.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("measurement"), F.col(c).alias("_value")) for c in features]))
    text = F.concat_ws(":", "measurement", F.col("sample_id").cast("string"))
    dealt = (rows.select("sample_id", values.alias("_v")).select("sample_id", "_v.*")
             .select("measurement", "_value", text_uniform(text).alias("_u"), F.struct(F.md5(text), "sample_id").alias("_tie")))
    places = uniform_rank(dealt, "_u", "_tie", groups=["measurement"], rank="_place").select("measurement", "_value", "_place")
    ordered = sums_before(rows.select("*", F.lit(0).alias("_all"), F.lit(1).alias("_one")), "_all", [F.asc("sample_id")], ["_one"])
    return (ordered.withColumn("_place", F.col("_one_before") + 1).join(places, "_place")
            .select("measurement", *[F.when(F.col("measurement") == c, F.col("_value")).otherwise(F.col(c)).alias(c)
                                     if c in features else F.col(c) for c in rows.columns]))


def permutation_importances(wine: DataFrame, spec: ForestSpec = SCREENING) -> DataFrame:
    """Growth of the root mean squared error on the test split, per model and scrambled measurement.

    Neither model is fitted again.  A measurement that a model doesn't use has importance 0.
    """
    split = random_split(graded_samples(wine)).select("sample_id", *MEASUREMENTS, LABEL, "split").checkpoint()
    train, test = split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")
    net = fit_linear(train, ELASTIC_NET)
    # The unchanged rows have no measurement.
    asked = test.withColumn("measurement", F.lit(None).cast("string")).unionByName(scrambled(test))
    errors = [((p - F.col(LABEL)) ** 2).alias(m) for m, p in zip(MODELS, (F.col("prediction"), net.prediction()))]
    scored = DeepForest(train, spec, predict_rows=asked).predictions().select("sample_id", "measurement", *errors).checkpoint()
    base = scored.where("measurement IS NULL").select("sample_id", *[F.col(m).alias(f"base_{m}") for m in MODELS])
    means = base.agg(*[F.avg(f"base_{m}").alias(m) for m in MODELS]).first()
    # Differences of single rows: where no prediction changes, their mean is exactly 0.
    growth = [F.avg(F.col(m) - F.col(f"base_{m}")).alias(m) for m in MODELS]
    by_model = F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.lit(means[m]).cast("double").alias("_mean"),
                                           F.col(m).alias("_growth")) for m in MODELS]))
    errors = F.sqrt("_mean").alias("base_rmse"), F.sqrt(F.greatest(F.col("_mean") + F.col("_growth"), F.lit(0.0))).alias("scrambled_rmse")
    return (scored.where("measurement IS NOT NULL").join(base, "sample_id").groupBy("measurement").agg(*growth).select("measurement", by_model)
            .select("model", "measurement", *errors)
            .withColumn("importance", F.col("scrambled_rmse") - F.col("base_rmse")))
