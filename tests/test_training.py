"""Trainer quality on clean data, shard counts and resume."""

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import tables
from vitalscope.functions import network
from vitalscope.functions.keyed import uniform
from vitalscope.operators import prepare as prep
from vitalscope.plans import holdout
from vitalscope.sources.tables import VITALS


def clean_inputs(spark):
    """Separable vitals generated from patient keys, scaled and split."""
    gen = holdout.generate_vitals_by_class(spark, tables("sf0.01")).withColumnRenamed("row_id", "record_id")
    split = prep.stratified_split(gen, "record_id", "RiskLevel")
    scaler = prep.scaler_to_dict(prep.fit_scaler(split.filter("split = 'train'")))
    z = prep.apply_scaler(split, scaler, as_float32=True, prefix="z_")
    zf = ["z_" + v for v in VITALS]
    train = z.filter("split = 'train'").select("record_id", *zf, F.col("RiskLevel").alias("label"),
                                               F.lit(1.0).alias("weight"))
    val = z.filter("split = 'validation'").select(*zf, F.col("RiskLevel").alias("label"))
    test = z.filter("split = 'test'").select(*zf, F.col("RiskLevel").alias("label")).toPandas()
    return train, val, test, zf


def accuracy(params, test, zf):
    p = network.forward(test[zf].to_numpy(), params)
    return float((p.argmax(1) == test["label"].to_numpy()).mean())


def test_stored_draws_give_the_same_split(spark):
    rows = spark.range(3000).selectExpr("id as record_id", "int(id % 3) as label")
    plain = prep.stratified_split(rows, "record_id", "label")
    stored = prep.stratified_split(rows.withColumn("draw", uniform("split", "record_id")), "record_id", "label", draw="draw")
    assert stored.columns == plain.columns
    assert stored.count() == 3000 and stored.exceptAll(plain).isEmpty()
