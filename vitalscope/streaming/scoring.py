"""Continuous scoring of app requests (stateless).

Each incoming request row is validated and scored with the stored network;
the Parquet file sink commits every micro-batch through its own log, which
together with the checkpoint gives exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalscope.plans.common import risk_names
from vitalscope.plans.scoring import score_requests
from vitalscope.sources import model_store as store
from vitalscope.sources.storage import output_path, path_exists
from vitalscope.streaming.sources import run_stream, stream_table, table_glob

OUTPUT_SCHEMA = ("request_id bigint, received_at timestamp_ntz, model_version string, "
                 "probability array<double>, prediction int, class_name string, confidence_pct double")


def run_score_stream(spark: SparkSession, tables_dir: str, source: str, folder: str,
                     model_version: str = store.DEFAULT_VERSION, files_per_batch: int = 1,
                     max_batches: int | None = None) -> None:
    params = store.load_network(spark, tables_dir, model_version)
    scaler = store.load_scaler(spark, tables_dir, model_version)
    names = risk_names(spark, tables_dir)
    requests = stream_table(spark, source, "score_requests", files_per_batch)
    scored = score_requests(requests, params, scaler, names, model_version)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/output").option("checkpointLocation", f"{folder}/checkpoint"))
    run_stream(writer, max_batches)


def read_scored(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, f"{folder}/output"):
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{folder}/output")


def score_requests_stream(spark: SparkSession, tables_dir: str, source: str | None = None,
                          model_version: str = store.DEFAULT_VERSION) -> DataFrame:
    """Score the request files available now, one output per input row."""
    folder = output_path(spark, tables_dir, "stream", "score_requests", model_version)
    run_score_stream(spark, tables_dir, source or table_glob(tables_dir, "score_requests"), folder,
                     model_version)
    return read_scored(spark, folder)
