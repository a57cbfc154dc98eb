"""Shared pieces of model jobs: feature vectors and class probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns into one vector column (nulls must be handled before)."""
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep").transform(df)


def p_one(col: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


def class_probabilities(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))


def setting_text(params: dict) -> str:
    """A readable parameter string, keys in text order."""
    return ",".join(f"{k}={params[k]}" for k in sorted(params))
