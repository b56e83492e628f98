"""Splitting, weighting, scaling and feature jobs over the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalscope.plans import reference_sql as rs
from vitalscope.functions.keyed import uniform
from vitalscope.operators import prepare as prep
from vitalscope.operators.profile import class_weights as _weights
from vitalscope.operators.profile import split_summary as _summary
from vitalscope.plans.common import split_training_rows, training_rows
from vitalscope.sources import model_store as store
from vitalscope.sources.storage import output_path, saved
from vitalscope.sources.tables import LABEL, VITALS

INDICATORS = {0: "is_low", 1: "is_moderate", 2: "is_high"}


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratified 70/10/20 split of the training rows."""
    return split_training_rows(spark, tables_dir, [LABEL]).select("record_id", LABEL, "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage of the training rows in each split."""
    return _summary(stratified_split(spark, tables_dir))


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_training_rows(spark, tables_dir, VITALS).filter(F.col("split") == "train")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights from the train split, keyed by label value."""
    return _weights(train_rows(spark, tables_dir), LABEL)


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vital mean and population std from train rows only."""
    return prep.fit_scaler(train_rows(spark, tables_dir), VITALS)


def scaler_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fitted scaler as one JSON document and read it back."""
    path = output_path(spark, tables_dir, "scaler_json")
    store.write_scaler_json(store.scaler_document(fit_scaler(spark, tables_dir)), path)
    return store.read_scaler_json(spark, path)


def apply_scaler(spark: SparkSession, tables_dir: str,
                 model_version: str = store.DEFAULT_VERSION) -> DataFrame:
    """Standardise every training row with a stored scaler."""
    scaler = store.load_scaler(spark, tables_dir, model_version)
    rows = training_rows(spark, tables_dir, ["record_id", *VITALS])
    return prep.apply_scaler(rows, scaler)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six vitals as array<float> in network order, with the label."""
    return prep.assemble_features(training_rows(spark, tables_dir, ["record_id", *VITALS, LABEL]))


def binarize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-against-the-rest indicators per risk class."""
    rows = training_rows(spark, tables_dir, ["record_id", LABEL])
    return prep.binarize_labels(rows, INDICATORS)


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible permutation of the training rows, positions from 0."""
    rows = saved(training_rows(spark, tables_dir, ["record_id"]), "record-ids")
    return prep.keyed_positions(rows, "record_id", "shuffle").select("record_id", "position")


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` shuffled training rows.  A top-n by the same keyed draw
    that orders shuffle_rows: no global rank is needed for the first n."""
    rows = training_rows(spark, tables_dir, ["record_id", *VITALS, LABEL])
    first = rows.withColumn("_u", uniform("shuffle", "record_id")).orderBy("_u", "record_id").limit(n)
    w = Window.orderBy("_u", "record_id")  # over at most n rows
    return first.select((F.row_number().over(w) - 1).cast("bigint").alias("position"),
                        "record_id", *VITALS, LABEL)


def permute_column(spark: SparkSession, tables_dir: str, feature: str = "SystolicBP") -> DataFrame:
    """Shuffle one vital across training rows, other columns in place."""
    if feature not in VITALS:
        raise ValueError(f"unknown vital {feature}")
    rows = saved(training_rows(spark, tables_dir, ["record_id", *VITALS, LABEL]), "training-rows")
    return prep.permute_column(rows, "record_id", feature)


# --- reference SQL (DuckDB) ------------------------------------------------------

_SPLIT = f"{rs.CURATED_CTES}, {rs.split_ctes('train_rows', 'record_id', 'RiskLevel')}"

STRATIFIED_SPLIT_SQL = f"WITH {_SPLIT} SELECT record_id, RiskLevel, split FROM split_rows"

SPLIT_SUMMARY_SQL = f"""
WITH {_SPLIT}, names(split, o) AS (VALUES ('train', 0), ('validation', 1), ('test', 2)),
c AS (SELECT split, count(*) AS n FROM split_rows GROUP BY 1)
SELECT names.split, coalesce(c.n, 0)::BIGINT AS n, 100.0 * coalesce(c.n, 0) / sum(c.n) OVER () AS pct
FROM names LEFT JOIN c USING (split) ORDER BY names.o
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_SPLIT}
SELECT RiskLevel, count(*)::BIGINT AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM split_rows WHERE split = 'train' GROUP BY RiskLevel
"""

FIT_SCALER_SQL = f"WITH {_SPLIT} " + " UNION ALL ".join(
    f"SELECT '{v}' AS feature, {i}::INTEGER AS position, avg({v}::DOUBLE) AS mean, "
    f"coalesce(nullif(stddev_pop({v}::DOUBLE), 0), 1) AS scale FROM split_rows WHERE split = 'train'"
    for i, v in enumerate(VITALS))

APPLY_SCALER_SQL = f"""
WITH {rs.CURATED_CTES}, sp AS (SELECT * FROM scaler_params WHERE model_version = 'mh-2026.07')
SELECT record_id, {', '.join(f"({v}::DOUBLE - sp.mean[list_position(sp.feature_names, '{v}')]) / sp.scale[list_position(sp.feature_names, '{v}')] AS {v}" for v in VITALS)}
FROM train_rows, sp
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {rs.CURATED_CTES}
SELECT record_id, [{', '.join(f"{v}::FLOAT" for v in VITALS)}] AS features, RiskLevel AS label FROM train_rows
"""

BINARIZE_LABELS_SQL = f"""
WITH {rs.CURATED_CTES}
SELECT record_id, RiskLevel, (RiskLevel = 0)::INTEGER AS is_low, (RiskLevel = 1)::INTEGER AS is_moderate,
       (RiskLevel = 2)::INTEGER AS is_high
FROM train_rows
"""

SHUFFLE_ROWS_SQL = f"""
WITH {rs.CURATED_CTES}
SELECT record_id, (row_number() OVER (ORDER BY {rs.u_sql("'shuffle'", 'record_id')}, record_id) - 1)::BIGINT AS position
FROM train_rows
"""

HEAD_ROWS_SQL = f"""
WITH {rs.CURATED_CTES},
pos AS (SELECT record_id, (row_number() OVER (ORDER BY {rs.u_sql("'shuffle'", 'record_id')}, record_id) - 1)::BIGINT AS position
        FROM train_rows)
SELECT pos.position, t.record_id, {', '.join(f't.{v}' for v in VITALS)}, t.RiskLevel
FROM pos JOIN train_rows t USING (record_id) WHERE pos.position < 5
"""

PERMUTE_COLUMN_SQL = f"""
WITH {rs.CURATED_CTES},
a AS (SELECT *, row_number() OVER (ORDER BY record_id) AS pos FROM train_rows),
b AS (SELECT SystolicBP AS donor, row_number() OVER (ORDER BY {rs.u_sql("'perm_SystolicBP'", 'record_id')}, record_id) AS pos
      FROM train_rows)
SELECT a.record_id, a.Age, b.donor AS SystolicBP, a.DiastolicBP, a.BloodGlucose, a.BodyTemp, a.HeartRate, a.RiskLevel
FROM a JOIN b USING (pos)
"""
