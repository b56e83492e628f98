"""Array expressions used on probability vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(probability: Column) -> Column:
    """0-based index of the largest item, the lowest index on ties."""
    return (F.array_position(probability, F.array_max(probability)) - F.lit(1)).cast("int")


def clipped_log_loss(probability: Column, label: Column, eps: float = 1e-7) -> Column:
    """-ln(p[label]) with p clipped to [eps, 1 - eps]."""
    p = F.get(probability, label)
    return -F.log(F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that aggregates skip it like a missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))
