"""Continuous curation of vitals.

A streaming aggregation keyed by ``record_id`` keeps each record's current
version (latest ``ingested_at``) in the state store; no watermark is set,
because a correction may arrive after any delay.  Each micro-batch emits only
the records it changed; ``foreachBatch`` writes them to an append-only change
table, one folder per batch id (overwritten on replay, so a restarted batch
is written once).  A second query de-duplicates (record_id, ingested_at)
pairs into a versions table through the exactly-once file sink; versions stay
rows, never per-record arrays.  The curated table is the latest change of
every record that is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.operators import curate
from vitalscope.sources.storage import output_path, path_exists, write_table
from vitalscope.sources.tables import schema_of
from vitalscope.streaming.sources import run_stream, stream_table, table_glob


def record_changes(raw: DataFrame) -> DataFrame:
    """Per record: its current version (streaming aggregation)."""
    cols = [c for c in raw.columns if c != "record_id"]
    return (raw.groupBy("record_id")
            .agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_cur"))
            .select("record_id", "_cur.*"))


def latest_state(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current state per record from the change table (latest batch wins)."""
    changes = spark.read.parquet(changes_path)
    cols = [c for c in changes.columns if c not in ("record_id", "batch_id")]
    return curate.current_by(changes, "record_id", ["batch_id"], keep=cols)


def run_ingest_stream(spark: SparkSession, source: str, folder: str, files_per_batch: int = 1000,
                      max_batches: int | None = None) -> None:
    """Process the files available under ``source`` and stop.  With
    ``max_batches`` the run stops early (a simulated interruption)."""
    changes_path = f"{folder}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
            .parquet(f"{changes_path}/batch_id={batch_id}")

    raw = stream_table(spark, source, "vitals", files_per_batch)
    query = (record_changes(raw).writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{folder}/checkpoint"))
    run_stream(query, max_batches)
    versions = (stream_table(spark, source, "vitals", files_per_batch).select("record_id", "ingested_at")
                .dropDuplicates(["record_id", "ingested_at"]))
    writer = (versions.writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/versions").option("checkpointLocation", f"{folder}/versions_checkpoint"))
    run_stream(writer, max_batches)


def curated_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    columns = [f.name for f in schema_of("vitals").fields]
    if not path_exists(spark, f"{folder}/changes"):
        return spark.createDataFrame([], schema_of("vitals"))
    state = latest_state(spark, f"{folder}/changes")
    return curate.curated_from_state(state, columns)


def quarantine_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    versions = spark.read.schema("record_id bigint, ingested_at timestamp_ntz").parquet(f"{folder}/versions")
    return curate.quarantine_from_state(latest_state(spark, f"{folder}/changes"), versions)


def ingest_vitals_stream(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Run the continuous curation over the vitals files available now and
    return the curated table (equal to batch ingestion of the same files).

    Records set aside are written with their reason to ``quarantined_vitals``
    beside the stream's state."""
    folder = output_path(spark, tables_dir, "stream", "ingest_vitals")
    run_ingest_stream(spark, source or table_glob(tables_dir, "vitals"), folder)
    if path_exists(spark, f"{folder}/changes"):
        write_table(quarantine_from_changes(spark, folder), f"{folder}/quarantined_vitals")
    return curated_from_changes(spark, folder)
