"""Keyed pseudo-random draws that do not depend on partitioning.

``rand(seed)`` in Spark changes with the partition layout, so every random
choice in this library is a pure function of a tag and a row key instead:

    u(tag, key) = int(first 13 hex digits of md5("<seed>:<tag>:<key>")) / 2**52

which is uniform in [0, 1).  The same key always gives the same draw, on any
cluster size and in any engine that has md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_TWO_POW_52 = float(2**52)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(tag, key, seed: int = DEFAULT_SEED) -> Column:
    """u(tag, key) in [0, 1): md5-keyed uniform draw.

    ``tag`` may be a Python string or a string Column; ``key`` a column name or
    Column (formatted in decimal).
    """
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    text = F.concat(F.lit(f"{seed}:"), tag_col, F.lit(":"), _as_col(key).cast("string"))
    hex13 = F.substring(F.md5(text), 1, 13)
    return F.conv(hex13, 16, 10).cast("bigint").cast("double") / F.lit(_TWO_POW_52)


def int_between(u: Column, lo: int, hi: int) -> Column:
    """Integer uniform on the inclusive range [lo, hi]."""
    return (F.lit(lo) + F.floor(u * F.lit(hi + 1 - lo))).cast("int")


def one_decimal_between(u: Column, lo: float, hi: float) -> Column:
    """Real uniform on [lo, hi] rounded to one decimal (half up)."""
    lo10 = round(lo * 10)
    hi10 = round(hi * 10)
    return (F.lit(lo10) + F.floor(u * F.lit(hi10 - lo10) + F.lit(0.5))).cast("double") / F.lit(10.0)
