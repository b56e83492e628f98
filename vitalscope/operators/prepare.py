"""Preparation steps: keyed generation, splits, permutations and scaling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalscope.functions.keyed import DEFAULT_SEED, int_between, one_decimal_between, uniform
from vitalscope.operators.ranking import with_places
from vitalscope.sources.storage import saved
from vitalscope.sources.tables import LABEL, REAL_VITALS, VITALS

# Inclusive per-class ranges of the synthetic vitals, for classes 0 (Low),
# 1 (Moderate) and 2 (High Risk).  Integers draw uniformly on the inclusive
# range; the two real vitals draw on a 0.1 grid.
CLASS_RANGES = {
    "Age": [(18, 34), (28, 44), (35, 64)],
    "SystolicBP": [(90, 119), (120, 139), (140, 179)],
    "DiastolicBP": [(60, 79), (80, 89), (90, 109)],
    "BloodGlucose": [(6.0, 7.5), (7.5, 10.0), (10.0, 15.0)],
    "BodyTemp": [(36.5, 37.5), (37.5, 38.5), (38.5, 40.0)],
    "HeartRate": [(60, 79), (75, 94), (90, 119)],
}


# --- generation --------------------------------------------------------------------

def _draw(column: str, cls: Column, key: str, seed: int) -> Column:
    u = uniform(column, key, seed)
    ranges = CLASS_RANGES[column]
    draw = int_between if column not in REAL_VITALS else one_decimal_between
    expr = None
    for c, (lo, hi) in enumerate(ranges):
        d = draw(u, lo, hi)
        expr = F.when(cls == c, d) if expr is None else expr.when(cls == c, d)
    return expr


def generate_by_class(keys: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Balanced labelled vitals from existing keys: class ``key mod 3`` and
    each vital uniform in that class's range.  A narrow projection: no
    shuffle, and the same key always gives the same row."""
    cls = (F.col(key) % 3).cast("int")
    return keys.select(
        F.col(key).cast("bigint").alias("row_id"),
        *[_draw(v, cls, key, seed).alias(v) for v in VITALS],
        cls.alias(LABEL))


def flip_labels(df: DataFrame, key: str = "row_id", share: float = 0.15,
                seed: int = DEFAULT_SEED, n_classes: int = 3) -> DataFrame:
    """Mislabel about ``share`` of rows to one of the other classes."""
    flip = uniform("flip", key, seed) < F.lit(share)
    to = F.floor(uniform("to", key, seed) * F.lit(n_classes - 1))
    noisy = ((F.col(LABEL) + F.lit(1) + to) % F.lit(n_classes)).cast("int")
    return df.withColumn(LABEL, F.when(flip, noisy).otherwise(F.col(LABEL)))


# --- stratified split -----------------------------------------------------------------

# Draw buckets per class that locate the cut points of a split.
SPLIT_BUCKETS = 16_384


def split_quotas(counts: DataFrame, label: str, test: Fraction = Fraction(1, 5),
                 validation: Fraction = Fraction(1, 8)) -> DataFrame:
    """Rows of each class of ``counts(label, n)`` that go to ``test`` and ``validation``.

    A share is rounded up over all classes and dealt in proportion to the rows
    that each class has left: whole parts first, then one row each to the
    largest remainders, ties to the lower class.  All arithmetic is exact."""
    every = Window.partitionBy()  # one row per class
    out = counts.withColumn("_rest", F.col("n"))
    for name, share in (("test", test), ("validation", validation)):
        out = out.withColumn("_all", F.sum("_rest").over(every)).withColumns({
            "_units": F.expr(f"(_all * {share.numerator} + {share.denominator - 1}) div {share.denominator}"),
        }).withColumn("_product", F.expr("cast(_units as decimal(19)) * cast(_rest as decimal(19))")).withColumns({
            name: F.expr("coalesce(_product div nullif(_all, 0), 0)"),
            "_part": F.expr("_product % nullif(_all, 0)"),
        }).withColumns({
            "_left": F.col("_units") - F.sum(name).over(every),
            "_place": F.row_number().over(Window.orderBy(F.col("_part").desc(), label)),
        })
        out = out.withColumn(name, F.col(name) + (F.col("_place") <= F.col("_left")).cast("int"))
        out = out.withColumn("_rest", F.col("_rest") - F.col(name))
    return out.select(label, "n", "test", "validation")


def _cut_rows(drawn: DataFrame, key: str, label: str, test: Fraction, validation: Fraction) -> DataFrame:
    """Draw and key of the first row after the test rows of each class and after its validation rows.

    A cut is null where no row of the class comes after it."""
    buckets = saved(drawn.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("n")), "split-buckets")
    counts = buckets.groupBy(label).agg(F.sum("n").alias("n"))
    small = counts.where("n < 2").first()
    if small:
        raise ValueError(f"class {small[0]!r} has {small[1]} row(s); a stratified split needs at least 2")
    quotas = split_quotas(counts, label, test, validation).select(
        label, F.posexplode(F.array(F.col("test"), F.col("test") + F.col("validation"))).alias("_cut", "_at"))
    ends = buckets.withColumn("_end", F.sum("n").over(Window.partitionBy(label).orderBy("_b")))
    # Stored like the cuts, so that the rows need not be shuffled to meet a few buckets.
    wanted = saved(ends.join(quotas, label).where("_at >= _end - n and _at < _end").select(
        label, "_b", "_cut", (F.col("_at") - F.col("_end") + F.col("n") + 1).alias("_place")), "split-places")
    # Only the buckets that hold a cut are ranked.
    order = Window.partitionBy(label, "_b", "_cut").orderBy("_u", key)
    found = drawn.select(label, "_b", "_u", key).join(wanted, [label, "_b"]).withColumn(
        "_row", F.row_number().over(order)).where("_row = _place")
    row = F.struct(F.col("_u").alias("u"), F.col(key).alias("key"))
    return found.groupBy(label).agg(F.max(F.when(F.col("_cut") == 0, row)).alias("_test"),
                                    F.max(F.when(F.col("_cut") == 1, row)).alias("_validation"))


def stratified_split(df: DataFrame, key: str, label: str, tag: str = "split",
                     seed: int = DEFAULT_SEED, test: Fraction = Fraction(1, 5),
                     validation: Fraction = Fraction(1, 8), draw: str | None = None) -> DataFrame:
    """Add ``split`` (train / validation / test) keeping class shares.

    Within each class rows rank by ``(u(tag, key), key)`` (``key`` unique);
    the first test-quota rows are test, the next validation, the rest
    train; rows without a label are left out.  Only two cuts per class
    matter, so the rows are never ranked as a whole: rows are counted per class
    and draw bucket, the buckets that hold a cut are ranked, and every row is
    compared with the two cut rows of its class.  Counts, quotas and cuts stay
    in tables, whatever the number of classes.  ``df`` is read three times, so it
    should be a stored table or cheap to work out.  A stored table can hold
    ``u(tag, key)`` in a column ``draw``, which is left out of the result."""
    drawn = df.where(F.col(label).isNotNull()).withColumn("_u", F.col(draw) if draw else uniform(tag, key, seed)).withColumn(
        "_b", F.floor(F.col("_u") * F.lit(SPLIT_BUCKETS)).cast("int"))
    # Stored, so that Spark knows its size and sends it to the rows if it is small.
    cuts = saved(_cut_rows(drawn, key, label, test, validation), "split-cuts")
    row = F.struct(F.col("_u").alias("u"), F.col(key).alias("key"))

    def before(cut: str) -> Column:
        return F.col(cut).isNull() | (row < F.col(cut))

    split = F.when(before("_test"), "test").when(before("_validation"), "validation").otherwise("train")
    return drawn.join(cuts, label, "left").withColumn("split", split).select(*[c for c in df.columns if c != draw], "split")


def _literal_map(d: dict) -> Column:
    items = []
    for k, v in sorted(d.items()):
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


# --- permutations ---------------------------------------------------------------------

def keyed_positions(df: DataFrame, key: str, tag: str, seed: int = DEFAULT_SEED,
                    name: str = "position") -> DataFrame:
    """0-based position of every row by ascending ``(u(tag, key), key)``."""
    drawn = df.withColumn("_u", uniform(tag, key, seed))
    return with_places(drawn, [F.col("_u"), F.col(key)], name).drop("_u")


def permute_column(df: DataFrame, key: str, column: str, tag: str | None = None,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Shuffle one column across rows, other columns in place.

    The row at key position i takes ``column`` from the row at position i of
    the keyed-draw order.  Only keys and values are ranked; the other columns are
    joined to them at the end.  ``df`` is read several times, so it should be a
    stored table."""
    givers = keyed_positions(df.select(key, column), key, tag or f"perm_{column}", seed, "_pos")
    takers = with_places(df.select(key), [F.col(key)], "_pos")
    moved = takers.join(givers.select("_pos", column), "_pos").drop("_pos")
    return df.drop(column).join(moved, key).select(*df.columns)


# --- scaling --------------------------------------------------------------------------

def fit_scaler(train: DataFrame, features: list[str] = VITALS) -> DataFrame:
    """Mean and population standard deviation per feature (scale 1 for a
    constant feature), in one aggregate pass over the training rows."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    stats = train.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                              F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("sd"))
                     for i, f in enumerate(features)])
    return (stats.select(F.inline(rows))
            .select("feature", F.col("position").cast("int"), "mean",
                    F.when(F.col("sd").isNull() | (F.col("sd") == 0), F.lit(1.0))
                    .otherwise(F.col("sd")).alias("scale")))


def scaler_to_dict(scaler: DataFrame) -> dict:
    """Collect a scaler (one row per feature: a bounded, tiny table)."""
    rows = scaler.orderBy("position").collect()
    return {"feature_names": [r["feature"] for r in rows], "mean": [r["mean"] for r in rows],
            "scale": [r["scale"] for r in rows]}


def apply_scaler(df: DataFrame, scaler: dict, as_float32: bool = False,
                 prefix: str = "") -> DataFrame:
    """``(x - mean) / scale`` per feature with literal constants, so Catalyst
    folds them into generated code.  ``as_float32`` first rounds each input
    to 32-bit float as the network input does."""
    out = {}
    for f, m, s in zip(scaler["feature_names"], scaler["mean"], scaler["scale"]):
        x = F.col(f).cast("float").cast("double") if as_float32 else F.col(f).cast("double")
        out[prefix + f] = (x - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(out)


def assemble_features(df: DataFrame, features: list[str] = VITALS, label: str = LABEL) -> DataFrame:
    """Features as ``array<float>`` in fixed order, with the label."""
    return df.select("record_id", F.array(*[F.col(f).cast("float") for f in features]).alias("features"),
                     F.col(label).alias("label"))


def decode_labels(df: DataFrame, names: dict, label: str = LABEL) -> DataFrame:
    """Class name of each code; unknown or missing codes give NULL."""
    return df.withColumn("class_name", F.try_element_at(_literal_map(names), F.col(label)))


def binarize_labels(df: DataFrame, classes: dict, label: str = LABEL) -> DataFrame:
    """One 0/1 indicator column per class (one against the rest)."""
    return df.withColumns({name: F.coalesce((F.col(label) == F.lit(k)).cast("int"), F.lit(0))
                           for k, name in classes.items()})
