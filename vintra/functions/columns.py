"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seed mixed into every split and fold draw.
SPLIT_SEED = 57104


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_uniform(key: str | Column, seed: int = SPLIT_SEED) -> Column:
    """A draw in [0, 1) that depends only on ``seed`` and the row's key.

    The first 8 hex digits of md5('<seed>:<key>') read as an unsigned 32-bit
    integer, divided by 2^32.  Unlike ``randomSplit`` it does not change when
    the data is repartitioned, reordered, or grows by other keys.
    """
    return text_uniform(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))


def text_uniform(text: str | Column) -> Column:
    """A draw in [0, 1) from the MD5 digest of ``text``."""
    return F.conv(F.substring(F.md5(col(text)), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def round_half_away(value: str | Column) -> Column:
    """Round to a whole number, halves away from zero, without clamping."""
    return F.round(col(value), 0).cast("int")


def all_not_null(columns) -> Column:
    return reduce(lambda a, b: a & b, [col(c).isNotNull() for c in columns])


def normalized_model(model: str | Column) -> Column:
    """Drive model name without surrounding white space, upper-cased; null stays null."""
    return F.upper(F.regexp_replace(col(model), r"^\s+|\s+$", ""))


def calibrated_probability(score: str | Column, pi: str | Column, rho: str | Column) -> Column:
    """Correct a score learned on a rebalanced sample to the true base rate.

    With pi the population positive rate and rho the rate in the training
    sample, a = pi/rho and b = (1-pi)/(1-rho); the corrected probability is
    s*a / (s*a + (1-s)*b).  It fixes 0 and 1 and maps rho to pi.
    """
    s, p, r = col(score), col(pi), col(rho)
    a = F.try_divide(p, r)
    b = F.try_divide(F.lit(1.0) - p, F.lit(1.0) - r)
    up = s * a
    return F.try_divide(up, up + (F.lit(1.0) - s) * b)
