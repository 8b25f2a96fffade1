"""Worked values: metrics, calibration, the exactly-one probability and hashed slots."""

import math

import pytest
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import functions as F

from vintra.functions.columns import calibrated_probability, round_half_away
from vintra.operators import features, metrics
from vintra.operators.risk import batch_error
from vintra.sources.tables import MEASUREMENTS

PAIRS = [(5, 5.4), (5, 5.5), (6, 6.2), (6, 6.5), (7, 6.6), (6, 8.1)]


def test_regression_metrics(spark):
    df = spark.createDataFrame(PAIRS, "quality int, prediction double")
    r = metrics.regression_metrics(df).first()
    assert r["mse"] == pytest.approx(0.878333, abs=1e-6)
    assert r["rmse"] == pytest.approx(0.937194, abs=1e-6)
    assert r["r2"] == pytest.approx(-0.86, abs=1e-9)
    assert r["mae"] == pytest.approx(0.683333, abs=1e-6)
    assert r["accuracy"] == pytest.approx(88.269841, abs=1e-6)
    assert metrics.weighted_f1(df).first()["weighted_f1"] == pytest.approx(0.533333, abs=1e-6)


def test_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(5.5,), (-5.5,), (6.49,), (2.5,)], "p double")
    assert [r[0] for r in df.select(round_half_away("p")).collect()] == [6, -6, 6, 3]


def test_zero_label_and_constant_label(spark):
    df = spark.createDataFrame([(0, 1.0), (2, 2.5), (2, 1.5)], "quality int, prediction double")
    r = metrics.regression_metrics(df).first()
    assert r["n_zero_label"] == 1 and r["accuracy"] == pytest.approx(100 - 25.0)
    flat = spark.createDataFrame([(3, 1.0), (3, 2.0)], "quality int, prediction double")
    assert metrics.regression_metrics(flat).first()["r2"] is None


@pytest.mark.parametrize("counts,score,want", [
    ((1985684, 404, 808, 404), 0.5, 2.034563e-4),
    ((1985684, 404, 808, 404), 0.9, 1.828132e-3),
    ((16321688, 1616, 3232, 1616), 0.5, 9.900937e-5),
    ((16321688, 1616, 3232, 1616), 0.9, 8.903791e-4),
    ((16321688, 1616, 3232, 1616), 0.0, 0.0),
    ((16321688, 1616, 3232, 1616), 1.0, 1.0),
])
def test_calibration(spark, counts, score, want):
    pop_total, pop_pos, sample_total, sample_pos = counts
    df = spark.createDataFrame([(score, pop_pos / pop_total, sample_pos / sample_total)],
                               "s double, pi double, rho double")
    got = df.select(calibrated_probability("s", "pi", "rho")).first()[0]
    assert got == pytest.approx(want, rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("risks,want", [
    ([], None), ([0.3], 0.3), ([0.1, 0.2], 0.26), ([0.1, 0.2, 0.3], 0.398),
    ([1.0, 0.2], 0.8), ([1.0, 1.0], 0.0)])
def test_exactly_one(spark, risks, want):
    rows = [("b", float(r), 1) for r in risks] or [("b", 0.0, 1)]
    df = spark.createDataFrame(rows, "batch_id string, risk double, size_blocks bigint")
    got = batch_error(df).first()["exactly_one"]
    assert got == pytest.approx(want if want is not None else 0.0, abs=1e-12)


def test_slots_match_feature_hasher(spark):
    # one made-up row per measurement with only that column set, so the
    # hasher's single non-zero index is that column's slot
    rows = [tuple(1.0 if j == i else 0.0 for j in range(len(MEASUREMENTS)))
            for i in range(len(MEASUREMENTS))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in MEASUREMENTS))
    hashed = FeatureHasher(inputCols=list(MEASUREMENTS), outputCol="v",
                           numFeatures=features.HASH_WIDTH).transform(df).collect()
    for i, name in enumerate(MEASUREMENTS):
        v = hashed[i]["v"]
        ones = [int(j) for j, x in zip(v.indices, v.values) if x == 1.0]
        assert ones == [features.feature_slot(name)]


def test_hash_features_rows(spark):
    rows = [(1, 7.0, 0.0, None), (1, 7.0, 0.0, None), (2, 0.5, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "sample_id bigint, ph double, alcohol double, density double")
    got = sorted(tuple(r) for r in features.hash_features(df, ("ph", "alcohol", "density")).collect())
    slot = features.feature_slot
    want = sorted([(1, slot("ph"), 7.0), (2, slot("ph"), 0.5), (2, slot("alcohol"), 2.0),
                   (2, slot("density"), 3.0)])
    assert got == want


def test_murmur_published_vectors():
    # published MurmurHash3 x86_32 test vectors
    assert features.murmur3_32(b"", 0) == 0
    assert features.murmur3_32(b"", 1) == 0x514E28B7
    assert features.murmur3_32(b"hello", 0) == 0x248BFA47
    assert features.murmur3_32(b"The quick brown fox jumps over the lazy dog", 0x9747B28C) \
        == 0x2FA826CD
    assert math.isfinite(features.feature_slot("fixed_acidity"))


def test_feature_moments_null_counts(spark, odd_folder):
    from vintra.operators.samples import feature_moments
    from vintra.sources.tables import read_table
    wine = read_table(spark, odd_folder, "wine_samples")
    rows = {r["feature"]: r for r in feature_moments(wine).collect()}
    distinct = wine.dropDuplicates(["sample_id"]).count()
    for r in rows.values():
        assert r["n"] + r["n_null"] == distinct
    assert rows["quality"]["n_null"] == wine.dropDuplicates(["sample_id"]).where(
        F.col("quality").isNull()).count()
