"""Profiles of a labelled table: the numbers behind the usual charts.

Each profile is one or two grouped aggregations.  Wide single-pass aggregates
are preferred to unpivoting rows, and per-group side tables (fences, kernel
bandwidths) are sized by groups, never by rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalscope.operators.ranking import quantiles
from vitalscope.sources.storage import saved

QUARTILES = [0.25, 0.5, 0.75]


def round_half_up(c: Column, decimals: int = 2) -> Column:
    f = float(10 ** decimals)
    return F.floor(c * F.lit(f) + F.lit(0.5)) / F.lit(f)


def _features_long(stats: DataFrame, features: list[str], fields: list[str]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                              *[F.col(f"{k}_{i}").alias(k) for k in fields])
                     for i, f in enumerate(features)])
    return stats.select(F.inline(rows)).withColumn("position", F.col("position").cast("int"))


def describe(df: DataFrame, features: list[str], decimals: int | None = 2,
             exact: bool = True, decimals_kept: int = 3) -> DataFrame:
    """Count, mean, sample std, min, quartiles, max per feature.

    Quartiles interpolate linearly.  When ``exact`` is False they are taken
    over values rounded to ``decimals_kept`` in the same pass as the rest, and are
    returned unrounded.  Otherwise ``df`` is read several times, so it should be a
    stored table."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"count_{i}"), F.avg(x).alias(f"mean_{i}"),
                 F.stddev_samp(x).alias(f"std_{i}"), F.min(x).alias(f"min_{i}"), F.max(x).alias(f"max_{i}")]
        if not exact:
            aggs.append(F.percentile(F.round(x, decimals_kept), QUARTILES).alias(f"q_{i}"))
    fields = ["count", "mean", "std", "min", "max"] + ([] if exact else ["q"])
    out = _features_long(df.agg(*aggs), features, fields)
    if exact:
        out = out.join(quantiles(long_values(df, [], features), ["feature"], QUARTILES), "feature", "left")
    else:
        out = out.withColumns({f"q{i}": F.get("q", i) for i in range(3)})
    rnd = (lambda c: round_half_up(F.col(c), decimals)) if decimals is not None else F.col
    quart = rnd if exact else F.col
    return out.select("feature", "position", F.col("count").cast("bigint"),
                      rnd("mean").alias("mean"), rnd("std").alias("std"), rnd("min").alias("min"),
                      quart("q0").alias("q25"), quart("q1").alias("q50"), quart("q2").alias("q75"),
                      rnd("max").alias("max"))


def long_values(df: DataFrame, group: list[str], features: list[str]) -> DataFrame:
    """(group..., feature, value) rows; NULL values dropped."""
    d = df.select(*group, *[F.col(f).cast("double").alias(f) for f in features])
    return d.unpivot(group, features, "feature", "value").filter(F.col("value").isNotNull())


def box_stats(values: DataFrame, group: list[str], exact: bool = True,
              decimals_kept: int = 3) -> DataFrame:
    """Quartiles, whiskers (1.5 IQR, never inside the box) and outlier counts
    per group of a long (group..., value) table.  When ``exact`` is False the
    quartiles are taken over values rounded to ``decimals_kept``.  ``values`` is read
    several times, so it should be a stored table."""
    if exact:
        boxes = quantiles(values, group, QUARTILES)
    else:
        boxes = values.groupBy(*group).agg(F.percentile(F.round("value", decimals_kept), QUARTILES).alias("_q")).select(
            *group, *[F.get("_q", i).alias(f"q{i}") for i in range(3)])
    fence = 1.5 * (F.col("q2") - F.col("q0"))
    # One row per group, stored so that Spark knows its size and sends it to the
    # values if it is small.
    boxes = saved(boxes.withColumns({"_lo": F.col("q0") - fence, "_hi": F.col("q2") + fence}), "boxes")
    # A value lies beyond the whiskers exactly when it lies beyond the fences,
    # so the whisker reach and the outlier count come from one pass.
    reach = values.join(boxes, group).groupBy(*group, "q0", "q1", "q2").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("_wl"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("_wh"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).alias("n_outliers"))
    return reach.select(
        *group, F.col("n").cast("bigint"), F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
        F.least("_wl", "q0").alias("whisker_low"), F.greatest("_wh", "q2").alias("whisker_high"),
        F.col("n_outliers").cast("bigint"))


def kernel_density(values: DataFrame, group: list[str], grid: int = 100, cut: float = 2.0) -> DataFrame:
    """Gaussian kernel density per group on a ``grid``-point grid.

    Bandwidth h = n^(-1/5) * sample std (Scott); grid from min - cut*h to
    max + cut*h.  Values are first counted per distinct value, so the work is
    grid x distinct values per group, linear in the data.  Groups with one
    value or zero deviation have no curve."""
    counts = values.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("c"))
    stats = values.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
                                       F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    stats = stats.filter((F.col("n") > 1) & (F.col("sd") > 0)).withColumn(
        "h", F.pow(F.col("n").cast("double"), -0.2) * F.col("sd"))
    stats = stats.withColumns({"a": F.col("vmin") - cut * F.col("h"), "b": F.col("vmax") + cut * F.col("h")})
    pts = counts.join(stats, group).withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
    x = F.col("a") + F.col("grid_index") * (F.col("b") - F.col("a")) / F.lit(grid - 1)
    pts = pts.withColumn("x", x).withColumn(
        "k", F.col("c") * F.exp(-F.pow((F.col("x") - F.col("value")) / F.col("h"), 2) / 2))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (pts.groupBy(*group, "grid_index", "x", "n", "h").agg(F.sum("k").alias("s"))
            .select(*group, F.col("grid_index").cast("int"), "x", (F.col("s") / norm).alias("density")))


def correlation_lower(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every pair with row_index >= col_index, one aggregate.

    r = covar_pop / (sd_x * sd_y), NULL when either variable is constant."""
    aggs = [F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{i}") for i, c in enumerate(columns)]
    pairs = [(a, b) for a in range(len(columns)) for b in range(a + 1)]
    for a, b in pairs:
        if a != b:
            aggs.append(F.covar_pop(F.col(columns[a]).cast("double"), F.col(columns[b]).cast("double"))
                        .alias(f"cv_{a}_{b}"))
    stats = df.agg(*aggs)
    cells = []
    for a, b in pairs:
        if a == b:
            r = F.when(F.col(f"sd_{a}") > 0, F.lit(1.0))
        else:
            r = F.try_divide(F.col(f"cv_{a}_{b}"), F.col(f"sd_{a}") * F.col(f"sd_{b}"))
            r = F.when((F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0), r)
        cells.append(F.struct(F.lit(columns[a]).alias("row_var"), F.lit(columns[b]).alias("col_var"),
                              F.lit(a).alias("row_index"), F.lit(b).alias("col_index"), r.alias("r")))
    return stats.select(F.inline(F.array(*cells))).select(
        "row_var", "col_var", F.col("row_index").cast("int"), F.col("col_index").cast("int"),
        F.col("r").cast("double"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weights n_total / (K * n_c) per class present."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()  # over the K-row count table only
    return counts.select(label, F.col("n").cast("bigint"),
                         (F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n"))).alias("weight"))


def split_summary(split: DataFrame, names: tuple = ("train", "validation", "test")) -> DataFrame:
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    grid = counts.sparkSession.createDataFrame([(s, i) for i, s in enumerate(names)], "split string, _o int")
    w = Window.partitionBy()  # three rows
    return (grid.join(counts, "split", "left")
            .select("split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "_o")
            .withColumn("pct", F.coalesce(F.try_divide(100.0 * F.col("n"), F.sum("n").over(w)), F.lit(0.0)))
            .orderBy("_o").drop("_o"))
