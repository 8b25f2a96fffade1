"""Feature vectors of lab samples: hashed sparse slots and dense arrays.

Feature hashing puts each numeric column's value in the slot that its column
*name* hashes to (32-bit MurmurHash3, seed 42, modulo the vector width), as
``pyspark.ml.feature.FeatureHasher`` does.  The slots depend only on the
names, so they are worked out once on the Spark driver and the per-row work
is a plain ``inline`` of (slot, value) pairs - no UDF.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintra.functions.columns import all_not_null
from vintra.operators.samples import distinct_samples
from vintra.sources.tables import LABEL, MEASUREMENTS

HASH_SEED = 42
HASH_WIDTH = 1 << 18


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF


def murmur3_32(data: bytes, seed: int = HASH_SEED) -> int:
    """Signed 32-bit MurmurHash3 (x86 variant) of ``data``."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    body = len(data) - len(data) % 4
    for i in range(0, body, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = _rotl((k * c1) & mask, 15) * c2 & mask
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[body:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= _rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def feature_slot(name: str, width: int = HASH_WIDTH, seed: int = HASH_SEED) -> int:
    """Slot of a numeric column: its name's hash reduced to a non-negative remainder."""
    return murmur3_32(name.encode("utf-8"), seed) % width


def hash_features(wine: DataFrame, features=MEASUREMENTS, width: int = HASH_WIDTH) -> DataFrame:
    """One row per sample and occupied slot: the sum of the non-null, non-zero values hashed there."""
    slots = {name: feature_slot(name, width) for name in features}
    pairs = F.array(*[F.struct(F.lit(slot).alias("slot"), F.col(name).cast("double").alias("value"))
                      for name, slot in slots.items()])
    rows = (distinct_samples(wine).select("sample_id", F.inline(pairs))
            .where(F.col("value").isNotNull() & (F.col("value") != 0)))
    if len(set(slots.values())) < len(slots):
        rows = rows.groupBy("sample_id", "slot").agg(F.sum("value").alias("value"))
    return rows


def hashed_vectors(df: DataFrame, features=MEASUREMENTS, width: int = HASH_WIDTH,
                   output: str = "features") -> DataFrame:
    """MLlib sparse vectors with the same slots, for pipelines that train on them."""
    return FeatureHasher(inputCols=list(features), outputCol=output, numFeatures=width).transform(df)


def assemble_features(wine: DataFrame, features=MEASUREMENTS, label: str = LABEL) -> DataFrame:
    """Dense measurement arrays, in column order, of complete samples beside their grade."""
    return (distinct_samples(wine.where(all_not_null(features)))
            .select("sample_id", F.array(*[F.col(c).cast("double") for c in features])
                    .alias("features"), F.col(label)))


def dense_vectors(df: DataFrame, features=MEASUREMENTS, output: str = "features") -> DataFrame:
    """MLlib dense vectors of the measurements, for estimators."""
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(df)
