"""Distributed ranks and running sums.

A window partitioned only by class would send a third of a three-class table
to one task.  Instead rows are dealt to ranges of about equal size along the whole
order, windows run within a range, and a small table with a row per range says
what came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalscope.sources.storage import saved

def in_ranges(rows: DataFrame, order: list[Column | str]) -> DataFrame:
    """``rows`` dealt to ranges of about equal size along ``order``, and stored.

    ``_range`` numbers the ranges and ``_at`` the rows of each from 0.  The rows
    are shuffled once but read twice, first for a sample that sets the bounds, so
    they should be a stored table or cheap to work out.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = saved(ranges.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    # An id holds the number of the range above 33 bits with the place in it.
    return ranges.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND((1 << 33) - 1)})


def with_places(rows: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``, the 0-based place of every row by ``order``: its place in
    its range after all rows of the ranges before.  ``rows`` is read twice."""
    ranges = in_ranges(rows, order)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per range, and there are no more ranges than shuffle partitions.
    return ranges.join(F.broadcast(offsets), "_range").withColumn(
        name, F.col("_before") + F.col("_at")).drop("_range", "_at", "_before")


def quantiles(values: DataFrame, group: list[str], probabilities: list[float], bins: int = 4096) -> DataFrame:
    """Exact quantiles of the finite ``value`` in each group, as ``q0``, ``q1``, ...

    Quantile p of n sorted values lies at position p * (n - 1), interpolated
    between neighbours.  Each position is looked for in a span, at first from the
    least to the greatest value.  Values are counted in ``bins`` equal bins of
    their span, and the bin that holds the position is the next span, until it
    holds one value.  A round reads ``values`` once and keeps at most ``bins``
    counts per span, whatever the number of distinct values, so ``values`` should be
    a stored table.  Groups without finite values and null groups have no row.
    """
    v = values.select(*group, F.col("value").cast("double").alias("_v")).where("abs(_v) < double('Infinity')")
    v = v.dropna(subset=group) if group else v
    ends = v.groupBy(*group).agg(F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    at = [F.lit(float(p)) * (F.col("_n") - 1) for p in probabilities]
    places = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(x), F.ceil(x)) for x in at])))
    spans = ends.select(*group, "_n", F.explode(places).alias("_place"), F.lit(0).cast("bigint").alias("_before"), "_lo", "_hi")
    share = (F.col("_v") / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)  # halves can't overflow
    along = Window.partitionBy(*group, "_lo", "_hi").orderBy("_bin")
    while True:
        spans = saved(spans, "quantile-spans")
        wide = spans.where("_lo < _hi")
        if wide.isEmpty():
            break
        inside = v.join(wide.select(*group, "_lo", "_hi").distinct(), group or F.lit(True)).where("_v between _lo and _hi")
        counts = inside.groupBy(*group, "_lo", "_hi", F.floor(share * bins).alias("_bin")).agg(
            F.count("_v").alias("_c"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
        counts = counts.withColumn("_upto", F.sum("_c").over(along))
        found = wide.join(counts, [*group, "_lo", "_hi"]).where("_place - _before between _upto - _c and _upto - 1")
        spans = spans.where("_lo = _hi").unionByName(found.select(
            *group, "_n", "_place", (F.col("_before") + F.col("_upto") - F.col("_c")).alias("_before"),
            F.col("_least").alias("_lo"), F.col("_most").alias("_hi")))
    found = spans.groupBy(*group, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_place", "_lo"))).alias("_found"))
    below, above = ([F.element_at("_found", f(x)) for x in at] for f in (F.floor, F.ceil))
    return found.select(*group, *[F.when(lo == hi, lo).otherwise((F.ceil(x) - x) * lo + (x - F.floor(x)) * hi).alias(f"q{i}")
                                  for i, (x, lo, hi) in enumerate(zip(at, below, above))])
