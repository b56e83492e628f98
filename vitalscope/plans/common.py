"""Inputs shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.functions.keyed import uniform
from vitalscope.operators import curate
from vitalscope.operators.prepare import stratified_split
from vitalscope.sources.storage import saved
from vitalscope.sources.tables import LABEL, read_table, read_vitals

# Largest label dictionary collected to the driver.
MAX_LABELS = 10_000


def training_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Curated training rows: valid current versions of the vitals
    (``columns`` to read and shuffle only what a job needs)."""
    return curate.training_rows(read_vitals(spark, tables_dir), columns)


def current_records(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """``record_id`` and ``columns`` of every record's current version, valid or not."""
    return curate.current_vitals(read_vitals(spark, tables_dir).select(
        *dict.fromkeys(["record_id", "ingested_at", *columns]))).select("record_id", *columns)


def risk_names(spark: SparkSession, tables_dir: str) -> dict:
    rows = read_table(spark, tables_dir, "risk_levels").limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError("risk_levels is not a small dictionary")
    return {r["RiskLevel"]: r["class_name"] for r in rows}


def split_training_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                        **kw) -> DataFrame:
    """Training rows with their stratified 70/10/20 ``split``; vitals are curated once."""
    cols = None if columns is None else list(dict.fromkeys(["record_id", *columns, LABEL]))
    rows = saved(training_rows(spark, tables_dir, cols).withColumn("draw", uniform("split", "record_id")), "training-rows")
    return stratified_split(rows, "record_id", LABEL, draw="draw", **kw)


def earliest_requests(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """``request_id``, ``received_at`` and ``columns`` of every app request's
    earliest arrival; retries and copies are left out."""
    first = read_table(spark, tables_dir, "score_requests").groupBy("request_id").agg(
        F.min_by(F.struct("received_at", *columns), "received_at").alias("_first"))
    return first.select("request_id", "_first.*")
