"""Numeric column functions: rounding as statistical software rounds, the
logistic curve, and cutoffs and floors that keep missing values missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals (negative: tens, hundreds, ...), ties to even.

    Ties go to the even neighbour (2.5 -> 2, 25 -> 20 at ``digits=-1``), which
    is how R and IEEE arithmetic round; ``F.round`` would send ties up.
    """
    return F.bround(c.cast("double"), digits)


def logistic(c: Column) -> Column:
    """``1 / (1 + exp(-x))``, computed without overflow for large ``|x|``."""
    x = c.cast("double")
    return F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x)))


def label_above(score: Column, cutoff: float) -> Column:
    """1 when ``score`` is strictly above ``cutoff``, 0 otherwise, null when the score is null."""
    return F.when(score > F.lit(cutoff), F.lit(1)).when(score.isNotNull(), F.lit(0))


def floor_at(value: Column, lower: float = 0.0) -> Column:
    """``value`` raised to ``lower`` where below it; null stays null (``greatest`` would drop it)."""
    return F.when(value < F.lit(lower), F.lit(lower)).otherwise(value)
