"""Declared schemas and readers for the screening tables.

Every table is read with an explicit schema so that a file with drifted types
fails loudly instead of being coerced, and so that column pruning and filter
push-down reach the Parquet scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalscope.functions.arrays import nan_to_null

# The six vitals in network input order, and the label column.
VITALS = ["Age", "SystolicBP", "DiastolicBP", "BloodGlucose", "BodyTemp", "HeartRate"]
LABEL = "RiskLevel"
REAL_VITALS = ["BloodGlucose", "BodyTemp"]

SCHEMAS = {
    "facilities": "facility_id BIGINT, facility_name STRING, district STRING, level STRING, "
    "latitude DOUBLE, longitude DOUBLE, opened_on DATE",
    "risk_levels": "RiskLevel INT, class_name STRING",
    "model_weights": "model_version STRING, layer INT, tensor STRING, i INT, j INT, value DOUBLE",
    "scaler_params": "model_version STRING, mean ARRAY<DOUBLE>, scale ARRAY<DOUBLE>, "
    "feature_names ARRAY<STRING>, note STRING",
    "patients": "patient_id BIGINT, facility_id BIGINT, enrolled_at TIMESTAMP_NTZ, birth_year INT, "
    "gravida INT, parity INT, district STRING, blood_group STRING",
    "vitals": "record_id BIGINT, patient_id BIGINT, facility_id BIGINT, device_id STRING, "
    "source STRING, measured_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, Age INT, "
    "SystolicBP INT, DiastolicBP INT, BloodGlucose DOUBLE, BodyTemp DOUBLE, HeartRate INT, "
    "RiskLevel INT",
    "score_requests": "request_id BIGINT, patient_id BIGINT, facility_id BIGINT, device_id STRING, "
    "app_version STRING, sent_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    "vitals ARRAY<FLOAT>, note STRING",
    "app_predictions": "request_id BIGINT, model_version STRING, probability ARRAY<DOUBLE>, "
    "latency_ms INT, logged_at TIMESTAMP_NTZ",
    "outcomes": "outcome_id BIGINT, request_id BIGINT, patient_id BIGINT, "
    "recorded_at TIMESTAMP_NTZ, RiskLevel INT, status STRING, recorded_by STRING",
    "run_epochs": "run_id BIGINT, epoch INT, loss DOUBLE, accuracy DOUBLE, val_loss DOUBLE, "
    "val_accuracy DOUBLE, learning_rate DOUBLE, logged_at TIMESTAMP_NTZ",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def clean_vitals(df: DataFrame) -> DataFrame:
    """Read NaN in the real-valued vitals as NULL."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in REAL_VITALS})


def read_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_vitals(read_table(spark, tables_dir, "vitals"))


def source_tag(path: str) -> str:
    """Short stable name for an input location, used to keep outputs of
    different inputs apart under one storage root."""
    return hashlib.md5(path.rstrip("/").encode()).hexdigest()[:12]
