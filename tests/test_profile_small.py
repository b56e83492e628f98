"""Edge cases of the profiling and split operators."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from vitalscope.functions.keyed import uniform
from vitalscope.operators import prepare as prep
from vitalscope.operators import profile as prof
from vitalscope.operators.ranking import quantiles
from vitalscope.plans import profiling
from vitalscope.sources.storage import output_path, saved


@pytest.fixture()
def small(spark):
    return spark.createDataFrame([(0, float(x)) for x in (1, 2, 3, 10)], "g int, x double")


def test_describe_quartiles_and_std(small):
    r = prof.describe(small, ["x"], decimals=None).first()
    assert (r["count"], r["mean"], r["q25"], r["q50"], r["q75"]) == (4, 4.0, 1.75, 2.5, 4.75)
    assert abs(r["std"] - 4.082483) < 1e-6


def test_scaler_uses_population_std_and_unit_scale_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, c double")
    s = {r.feature: r for r in prep.fit_scaler(df, ["x", "c"]).collect()}
    assert abs(s["x"].scale - 3.535534) < 1e-6 and s["c"].scale == 1.0


def test_box_whiskers_and_outlier(small):
    vals = small.withColumnRenamed("x", "value")
    r = prof.box_stats(vals, ["g"]).first()
    assert (r.whisker_low, r.whisker_high, r.n_outliers) == (1.0, 4.75, 1)


def test_density_bandwidth_grid_and_value(small):
    vals = small.withColumnRenamed("x", "value")
    pts = sorted(prof.kernel_density(vals, ["g"]).collect(), key=lambda r: r.grid_index)
    assert len(pts) == 100
    assert abs(pts[0].x - (-5.187887)) < 1e-6 and abs(pts[-1].x - 16.187887) < 1e-6
    h = 4 ** -0.2 * np.std([1, 2, 3, 10], ddof=1)
    assert abs(h - 3.093943) < 1e-6
    f = sum(np.exp(-((2.5 - v) / h) ** 2 / 2) for v in (1, 2, 3, 10)) / (4 * h * np.sqrt(2 * np.pi))
    assert abs(f - 0.094004) < 1e-6
    xs = np.array([p.x for p in pts])
    ys = np.array([p.density for p in pts])
    assert abs(np.trapezoid(ys, xs) - 1.0) < 0.02


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "x double, c double")
    cells = {(r.row_index, r.col_index): r.r for r in prof.correlation_lower(df, ["x", "c"]).collect()}
    assert cells[(0, 0)] == 1.0 and cells[(1, 0)] is None and cells[(1, 1)] is None


def test_correlation_matches_pandas(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(200, 3)), columns=["a", "b", "c"])
    pdf["b"] += pdf["a"]
    cells = prof.correlation_lower(spark.createDataFrame(pdf), ["a", "b", "c"]).collect()
    ref = pdf.corr()
    for r in cells:
        assert abs(r.r - ref.loc[r.row_var, r.col_var]) < 1e-9


def quotas(spark, counts, *shares):
    table = spark.createDataFrame(list(counts.items()), "c int, n bigint")
    return {r.c: (r.test, r.validation) for r in prep.split_quotas(table, "c", *shares).collect()}


def test_split_quotas_small_classes(spark):
    q = quotas(spark, {0: 7, 1: 5, 2: 3})
    assert [q[c][0] for c in (0, 1, 2)] == [1, 1, 1]


def test_split_quotas_default_sizes(spark):
    q = quotas(spark, {0: 400, 1: 400, 2: 400})
    assert all(q[c] == (80, 40) for c in q)
    assert sum(t for t, _ in quotas(spark, {0: 100}, Fraction(7, 100)).values()) == 7
    assert quotas(spark, {0: 4 * 10**15, 1: 10**15}) == {0: (8 * 10**14, 4 * 10**14), 1: (2 * 10**14, 10**14)}


def test_split_rejects_single_row_class(spark):
    df = spark.range(11).selectExpr("id AS k", "CAST(id = 10 AS INT) AS c")
    with pytest.raises(ValueError):
        prep.stratified_split(df, "k", "c")


def test_split_does_not_depend_on_partitions(spark):
    df = spark.range(3000).selectExpr("id AS k", "CAST(id % 3 AS INT) AS c")
    a = prep.stratified_split(df, "k", "c")
    b = prep.stratified_split(df.repartition(5), "k", "c")
    assert a.exceptAll(b).count() == 0
    sizes = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert sizes == {"test": 600, "validation": 300, "train": 2100}


def test_split_of_thousands_of_classes(spark):
    """Every class keeps its quotas, and its rows are dealt in the order of their draws."""
    df = spark.range(60_000).selectExpr("id AS k", "concat('c', id * id % 5003) AS c").repartition(7)
    n = df.groupBy("c").count()
    kept = df.join(n.where("count > 1").select("c"), "c").select("k", "c")
    got = prep.stratified_split(kept, "k", "c").withColumn("u", uniform("split", "k")).toPandas()
    assert len(got) == kept.count() and got.c.nunique() > 2000
    shares = got.split.value_counts()
    assert shares["test"] == -(-len(got) // 5) and shares["validation"] == -(-(len(got) - shares["test"]) // 8)
    counts = got.groupby("c").size()
    wanted = {r.c: [r.test, r.validation] for r in prep.split_quotas(
        spark.createDataFrame(list(counts.items()), "c string, n bigint"), "c").collect()}
    for c, rows in got.sort_values(["u", "k"]).groupby("c"):
        test, validation = wanted[c]
        assert abs(test - len(rows) / 5) <= 1
        assert list(rows.split) == ["test"] * test + ["validation"] * validation + ["train"] * (len(rows) - test - validation)


def test_permutation_keeps_multiset_and_other_columns(spark):
    df = spark.range(500).selectExpr("id AS k", "id * 7 % 13 AS v", "id AS w")
    p = prep.permute_column(df, "k", "v")
    assert sorted(r.v for r in p.collect()) == sorted(r.v for r in df.collect())
    assert p.filter("k != w").count() == 0
    q = prep.permute_column(df.repartition(5), "k", "v")
    assert p.exceptAll(q).count() == 0


def test_positions_are_a_permutation(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    pos = prep.keyed_positions(df, "k", "shuffle")
    assert sorted(r.position for r in pos.collect()) == list(range(1000))
    pos2 = prep.keyed_positions(df.repartition(3), "k", "shuffle")
    assert pos.exceptAll(pos2).count() == 0


def test_approximate_quartiles_of_small_groups(spark):
    rows = [(g, float((i * 37) % n) / 7) for g, n in ((0, 5), (1, 323)) for i in range(n)]
    values = spark.createDataFrame(rows, "g int, value double")
    exact, near = ({r.g: r for r in prof.box_stats(values, ["g"], exact=e).collect()} for e in (True, False))
    for g in exact:
        assert all(abs(exact[g][q] - near[g][q]) <= 1e-3 for q in ("q1", "median", "q3"))


def test_quantiles_equal_percentile(spark):
    """Over very uneven, tied, tiny and huge values."""
    values = spark.range(200_000).selectExpr(
        "id % 3 AS g", "CASE id % 3 WHEN 0 THEN exp(30 * rand(1)) WHEN 1 THEN floor(5 * rand(2)) ELSE 1.7e308 * (2 * rand(3) - 1) END AS value")
    odd = spark.createDataFrame([(3, 7.5), (4, None), (4, float("nan")), (5, 1.0), (5, 2.0), (None, 3.0)], "g bigint, value double")
    values = saved(values.unionByName(odd), "test-values")
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    got = {r[0]: list(r[1:]) for r in quantiles(values, ["g"], probabilities, bins=64).collect()}
    exact = values.where("g != 4").groupBy("g").agg(F.percentile("value", probabilities)).collect()
    assert got == {g: q for g, q in exact}
    one = quantiles(values.where("g = 1"), [], [0.5]).first()
    assert list(one) == [got[1][3]]


def test_profile_writes_the_tables_behind_it(spark):
    """And approximate summaries lie close to exact ones."""
    d = tables("sf0.001")
    exact = {r.feature: r for r in profiling.profile_vitals(spark, d).collect()}
    written = {name: spark.read.parquet(output_path(spark, d, "profile", name)) for name in (
        "class_counts", "box_stats_by_class", "density_by_class", "correlation_matrix", "table_shape")}
    assert [written[n].count() for n in ("class_counts", "box_stats_by_class", "correlation_matrix", "table_shape")] == [3, 18, 28, 1]
    assert written["class_counts"].agg(F.sum("n")).first()[0] == written["table_shape"].first().n_training
    for r in profiling.approx_describe(spark, d).collect():
        e = exact[r.feature]
        assert (r["count"], r.mean, r.min, r.max) == (e["count"], e.mean, e.min, e.max)
        assert all(abs(r[q] - e[q]) <= 0.006 for q in ("q25", "q50", "q75"))
    boxes = {(r.RiskLevel, r.feature): r for r in written["box_stats_by_class"].collect()}
    for r in profiling.approx_box_stats(spark, d).collect():
        assert abs(r.median - boxes[r.RiskLevel, r.feature].median) <= 1e-3
