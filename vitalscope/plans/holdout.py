"""The end-to-end held-out check on generated noisy vitals.

Keys come from an existing table (order keys), vitals are drawn per class
with keyed draws, about 15% of labels are flipped, the table is split 70/10/20
by class, standardised from its train rows, and its test rows are scored by a
fixed linear scorer: m = mean of the six scaled vitals, probabilities =
softmax(-4m - 2, 0, 4m - 2).  Everything is built-in expressions, so the whole
job stays inside generated code apart from the split's rank windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.plans import reference_sql as rs
from vitalscope.functions.arrays import argmax
from vitalscope.operators import evaluate as ev
from vitalscope.operators.prepare import (CLASS_RANGES, apply_scaler, fit_scaler, flip_labels, generate_by_class,
                                          scaler_to_dict, stratified_split)
from vitalscope.operators.profile import class_weights
from vitalscope.plans.common import risk_names
from vitalscope.sources.storage import saved
from vitalscope.sources.tables import LABEL, REAL_VITALS, VITALS, read_table


def generate_noisy_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Noisy vitals keyed by order key: class ``k mod 3``, ~15% mislabelled."""
    keys = read_table(spark, tables_dir, "orders").select("o_orderkey")
    return flip_labels(generate_by_class(keys, "o_orderkey"), "row_id")


def generate_vitals_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced labelled vitals keyed by patient id, with class names."""
    keys = read_table(spark, tables_dir, "patients").select("patient_id")
    names = risk_names(spark, tables_dir)
    gen = generate_by_class(keys, "patient_id")
    name_map = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return gen.withColumn("RiskLabel", F.try_element_at(name_map, F.col(LABEL)))


def fixed_scorer(df: DataFrame, scaler: dict) -> DataFrame:
    """softmax(-4m - 2, 0, 4m - 2) with m the mean of the scaled vitals."""
    z = apply_scaler(df, scaler, prefix="_z_")
    m = sum((F.col("_z_" + f) for f in VITALS), F.lit(0.0)) / F.lit(float(len(VITALS)))
    z = z.withColumn("_m", m)
    logits = [F.lit(-4.0) * F.col("_m") - 2.0, F.lit(0.0), F.lit(4.0) * F.col("_m") - 2.0]
    top = F.greatest(*logits)
    exps = [F.exp(lg - top) for lg in logits]
    total = exps[0] + exps[1] + exps[2]
    prob = F.array(*[e / total for e in exps])
    return (z.withColumn("probability", prob)
            .drop("_m", *["_z_" + f for f in VITALS])
            .withColumns({"prediction": argmax(F.col("probability")),
                          "confidence": F.array_max("probability")}))


def holdout_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored held-out rows (``label``, ``probability``, ``prediction``)."""
    # Generation costs eight md5 draws per row and the split reads its input
    # three times: materialise the generated table once, then the split.
    noisy = saved(generate_noisy_vitals(spark, tables_dir), "noisy-vitals")
    split = saved(stratified_split(noisy, "row_id", LABEL, "split"), "noisy-split")
    scaler = scaler_to_dict(fit_scaler(split.filter(F.col("split") == "train")))
    test = split.filter(F.col("split") == "test").withColumnRenamed(LABEL, "label")
    return fixed_scorer(test, scaler)


def holdout_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the fixed scorer on held-out noisy vitals."""
    return ev.confusion_matrix(holdout_scored(spark, tables_dir), [])


def holdout_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 on held-out noisy vitals."""
    conf = ev.confusion_matrix(holdout_scored(spark, tables_dir), [])
    rep = ev.classification_report(conf, [], risk_names(spark, tables_dir))
    return rep.orderBy("_o").drop("_o")


def stratified_split_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stratified split on a string label: orders by status."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_orderstatus") \
        .filter(F.col("o_orderstatus").isNotNull())
    return stratified_split(orders, "o_orderkey", "o_orderstatus", "split")


def class_weights_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the document quality label."""
    labels = read_table(spark, tables_dir, "labels").select("quality")
    return class_weights(labels, "quality")


# --- reference SQL (DuckDB) ------------------------------------------------------

def _draw_sql(key: str) -> str:
    cols = []
    for v, ranges in CLASS_RANGES.items():
        u = rs.u_sql(repr(v), key)
        cases = []
        for c, (lo, hi) in enumerate(ranges):
            if v in REAL_VITALS:
                lo10, hi10 = round(lo * 10), round(hi * 10)
                cases.append(f"WHEN {c} THEN ({lo10} + floor({u} * {hi10 - lo10} + 0.5)) / 10.0")
            else:
                cases.append(f"WHEN {c} THEN {lo} + floor({u} * {hi + 1 - lo})")
        typ = "DOUBLE" if v in REAL_VITALS else "INTEGER"
        cols.append(f"CAST(CASE ({key} % 3) {' '.join(cases)} END AS {typ}) AS {v}")
    return ", ".join(cols)


GENERATE_NOISY_VITALS_SQL = f"""
SELECT o_orderkey AS row_id, {_draw_sql('o_orderkey')},
       CAST(CASE WHEN {rs.u_sql("'flip'", 'o_orderkey')} < 0.15
                 THEN ((o_orderkey % 3) + 1 + floor(2 * {rs.u_sql("'to'", 'o_orderkey')})) % 3
                 ELSE o_orderkey % 3 END AS INTEGER) AS RiskLevel
FROM orders
"""

GENERATE_BY_CLASS_SQL = f"""
SELECT g.*, r.class_name AS RiskLabel FROM (
  SELECT patient_id AS row_id, {_draw_sql('patient_id')}, CAST(patient_id % 3 AS INTEGER) AS RiskLevel
  FROM patients) g LEFT JOIN risk_levels r ON r.RiskLevel = g.RiskLevel
"""

STRATIFIED_SPLIT_ORDERS_SQL = f"""
WITH ord AS (SELECT o_orderkey, o_orderstatus FROM orders WHERE o_orderstatus IS NOT NULL),
{rs.split_ctes('ord', 'o_orderkey', 'o_orderstatus')}
SELECT o_orderkey, o_orderstatus, split FROM split_rows
"""

CLASS_WEIGHTS_QUALITY_SQL = """
SELECT quality, count(*)::BIGINT AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM labels WHERE quality IS NOT NULL GROUP BY quality
"""

_HOLDOUT_CTES = f"""
noisy AS ({GENERATE_NOISY_VITALS_SQL}),
{rs.split_ctes('noisy', 'row_id', 'RiskLevel')},
sc_fit AS (SELECT {', '.join(f"avg({v}::DOUBLE) AS m_{v}, coalesce(nullif(stddev_pop({v}::DOUBLE), 0), 1) AS s_{v}" for v in VITALS)}
           FROM split_rows WHERE split = 'train'),
mz AS (SELECT t.RiskLevel AS label, ({' + '.join(f"({v} - m_{v}) / s_{v}" for v in VITALS)}) / 6.0 AS m
       FROM split_rows t, sc_fit WHERE t.split = 'test'),
pr AS (SELECT label, exp(-4 * m - 2 - greatest(-4 * m - 2, 0, 4 * m - 2)) AS e0,
              exp(0 - greatest(-4 * m - 2, 0, 4 * m - 2)) AS e1,
              exp(4 * m - 2 - greatest(-4 * m - 2, 0, 4 * m - 2)) AS e2 FROM mz),
fs AS (SELECT label, e0 / (e0 + e1 + e2) AS p0, e1 / (e0 + e1 + e2) AS p1, e2 / (e0 + e1 + e2) AS p2 FROM pr),
holdout_rows AS (SELECT label, CASE WHEN p0 >= p1 AND p0 >= p2 THEN 0 WHEN p1 >= p2 THEN 1 ELSE 2 END AS prediction
                FROM fs),
{rs.confusion_sql('holdout_rows', [])}
"""

HOLDOUT_CONFUSION_SQL = f"WITH {_HOLDOUT_CTES} SELECT label, prediction, n FROM conf"

HOLDOUT_PRECISION_RECALL_SQL = f"WITH {_HOLDOUT_CTES} {rs.report_sql([])}"
