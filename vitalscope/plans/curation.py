"""Ingestion and curation jobs for vitals and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.operators import curate
from vitalscope.plans import reference_sql as rs
from vitalscope.plans.common import current_records, risk_names, training_rows
from vitalscope.operators.prepare import decode_labels as _decode
from vitalscope.sources.state import KeptTables
from vitalscope.sources.storage import output_path, write_table
from vitalscope.sources.tables import LABEL, VITALS, read_table, read_vitals


VITALS_TABLES = {
    "current": lambda old, new, rows: curate.merged_vitals(old["current"], rows),
    "versions": lambda old, new, rows: curate.merged_keys(old["versions"], rows, ["record_id", "ingested_at"]),
    "curated": lambda old, new, rows: curate.curated_from_state(new["current"], rows.columns),
    "quarantined": lambda old, new, rows: curate.quarantine_from_state(new["current"], new["versions"]),
}
OUTCOMES_TABLES = {
    "current": lambda old, new, rows: curate.merged_outcomes(old["current"], rows),
    "ids": lambda old, new, rows: curate.merged_keys(old["ids"], rows, ["request_id", "outcome_id"]),
    "outcomes": lambda old, new, rows: curate.outcomes_from_state(new["current"], new["ids"]),
}


def upsert_vitals(spark: SparkSession, new_rows: DataFrame, state_path: str) -> KeptTables:
    """Merge raw vitals rows into the stored tables: the current version of every
    record, its distinct versions, curated rows and quarantined records.  Only
    buckets that hold a delivered record are rewritten."""
    state = KeptTables(spark, state_path, "record_id")
    state.update(new_rows, VITALS_TABLES)
    return state


def ingest_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw vitals, keep each record's current version, set invalid ones
    aside with a reason, and upsert the curated training rows.

    Curated rows, quarantined records and versions are kept in buckets under the
    storage root, beside ``ingest_report``; a rerun on the same or extended input
    merges by ``record_id`` and never duplicates a record."""
    raw = read_vitals(spark, tables_dir)
    state = upsert_vitals(spark, raw, output_path(spark, tables_dir, "vitals_tables"))
    write_table(curate.ingest_report(raw), output_path(spark, tables_dir, "ingest_report"))
    curated = state.read("curated")
    return raw.limit(0) if curated is None else curated


def quarantine_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose current version cannot be used for training."""
    return curate.quarantine(read_vitals(spark, tables_dir))


def ingest_vitals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, copies, corrections, curated and quarantined records."""
    return curate.ingest_report(read_vitals(spark, tables_dir))


def upsert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge outcomes and amendments into one current outcome per request and
    store it (rerun-safe: outcome ids merge as distinct rows)."""
    raw = read_table(spark, tables_dir, "outcomes").where(F.col("request_id").isNotNull())
    state = KeptTables(spark, output_path(spark, tables_dir, "outcomes_tables"), "request_id")
    state.update(raw, OUTCOMES_TABLES)
    merged = state.read("outcomes")
    return curate.current_outcomes(raw) if merged is None else merged


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows as read, distinct records and training rows of the vitals table."""
    raw = read_vitals(spark, tables_dir)
    n_cols = len(raw.columns)
    per_record = current_records(spark, tables_dir, [*VITALS, LABEL]).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(curate.vitals_complete() & curate.label_valid()).alias("n_training"))
    n_rows = raw.agg(F.count(F.lit(1)).alias("n_rows"))
    one = F.lit(1).alias("_one")
    return (n_rows.select("*", one).join(per_record.select("*", one), "_one")
            .select(F.col("n_rows").cast("bigint"), F.col("n_records").cast("bigint"),
                    F.col("n_training").cast("bigint"), F.lit(n_cols).cast("int").alias("n_columns")))


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class name of every current record; unknown or missing codes give NULL."""
    return _decode(current_records(spark, tables_dir, [LABEL]), risk_names(spark, tables_dir))


def repair_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with temperatures in Celsius and unmeasured zeros blank."""
    return curate.repaired(training_rows(spark, tables_dir, ["record_id", *VITALS, LABEL]))


# --- reference SQL (DuckDB) ------------------------------------------------------

_INVALID_REASON = (f"CASE WHEN NOT ({rs.ALL_VITALS_PRESENT}) THEN 'missing_vital' "
                   "WHEN NOT coalesce(RiskLevel IN (0, 1, 2), false) THEN 'bad_label' END")

INGEST_VITALS_SQL = f"WITH {rs.CURATED_CTES} SELECT * FROM train_rows"

REPAIR_VITALS_SQL = f"""
WITH {rs.CURATED_CTES}
SELECT record_id, Age, nullif(SystolicBP, 0) AS SystolicBP, nullif(DiastolicBP, 0) AS DiastolicBP, BloodGlucose,
       CASE WHEN BodyTemp > 50 THEN (BodyTemp - 32) * 5 / 9 ELSE BodyTemp END AS BodyTemp,
       nullif(HeartRate, 0) AS HeartRate, RiskLevel,
       (SystolicBP = 0)::INTEGER + (DiastolicBP = 0)::INTEGER + (HeartRate = 0)::INTEGER + (BodyTemp > 50)::INTEGER AS n_repairs
FROM train_rows
"""

QUARANTINE_VITALS_SQL = f"""
WITH {rs.CURATED_CTES},
nv AS (SELECT record_id, count(DISTINCT ingested_at)::BIGINT AS n_versions FROM raw GROUP BY 1),
q AS (SELECT cur.*, {_INVALID_REASON} AS reason FROM cur)
SELECT q.record_id, q.reason, q.ingested_at, nv.n_versions
FROM q JOIN nv USING (record_id) WHERE q.reason IS NOT NULL
"""

INGEST_VITALS_REPORT_SQL = f"""
WITH {rs.CURATED_CTES},
nv AS (SELECT record_id, count(DISTINCT ingested_at) AS n_versions FROM raw GROUP BY 1),
q AS (SELECT cur.*, {_INVALID_REASON} AS reason FROM cur)
SELECT (SELECT count(*) FROM raw)::BIGINT AS n_rows,
       ((SELECT count(*) FROM raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)))::BIGINT AS n_copies,
       (SELECT count(*) FROM cur)::BIGINT AS n_records,
       (SELECT count(*) FROM nv WHERE n_versions > 1)::BIGINT AS n_corrected,
       (SELECT count(*) FROM q WHERE reason IS NULL)::BIGINT AS n_curated,
       (SELECT count(*) FROM q WHERE reason = 'missing_vital')::BIGINT AS n_missing_vital,
       (SELECT count(*) FROM q WHERE reason = 'bad_label')::BIGINT AS n_bad_label
"""

UPSERT_OUTCOMES_SQL = """
SELECT request_id, outcome_id, recorded_at, RiskLevel, status, recorded_by,
       (count(*) OVER (PARTITION BY request_id))::BIGINT AS n_versions
FROM outcomes WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY recorded_at DESC, outcome_id DESC) = 1
"""

TABLE_SHAPE_SQL = f"""
WITH {rs.CURATED_CTES}
SELECT (SELECT count(*) FROM vitals)::BIGINT AS n_rows, (SELECT count(*) FROM cur)::BIGINT AS n_records,
       (SELECT count(*) FROM train_rows)::BIGINT AS n_training, 14::INTEGER AS n_columns
"""

DECODE_LABELS_SQL = f"""
WITH {rs.CURATED_CTES}
SELECT cur.record_id, cur.RiskLevel, r.class_name FROM cur LEFT JOIN risk_levels r ON r.RiskLevel = cur.RiskLevel
"""
