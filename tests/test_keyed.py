from pyspark.sql import functions as F

from vitalscope.functions.keyed import int_between, one_decimal_between, uniform


def test_uniform_matches_known_value(spark):
    row = spark.range(7, 8).select(uniform("age", "id").alias("u")).first()
    assert row["u"] == 0.7429291496025507


def test_draws_stay_in_inclusive_ranges(spark):
    df = spark.range(5000).select(int_between(uniform("a", "id"), 18, 34).alias("i"),
                                  one_decimal_between(uniform("b", "id"), 6.0, 7.5).alias("d"))
    r = df.agg(F.min("i"), F.max("i"), F.min("d"), F.max("d"), F.countDistinct("i")).first()
    assert (r[0], r[1]) == (18, 34)
    assert 6.0 <= r[2] and r[3] <= 7.5
    assert r[4] == 17


def test_draws_do_not_depend_on_partitioning(spark):
    a = spark.range(1000).repartition(1).select("id", uniform("x", "id").alias("u"))
    b = spark.range(1000).repartition(7).select("id", uniform("x", "id").alias("u"))
    assert a.exceptAll(b).count() == 0
