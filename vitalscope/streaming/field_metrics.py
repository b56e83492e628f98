"""Continuously maintained field confusion matrix.

Predictions and outcomes stream in independently, and an outcome can be
amended later, which moves its request to another cell.  One streaming
aggregation keeps the first prediction of each request and model version and the
current outcome of each request (latest ``recorded_at``, ties to the larger
``outcome_id``).  ``foreachBatch`` writes what a batch changed to a table, one
folder per batch id, looks up what the changed requests were before and writes by
how much each cell changes; the matrix is the sum of these changes, with zero
cells filled in.  A batch that is repeated after a stop finds the same earlier
batches and overwrites its own folders.  No row is dropped for lateness (there is
no watermark); the state holds one small row per request and version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.functions.arrays import argmax
from vitalscope.operators import curate
from vitalscope.sources.storage import output_path, path_exists
from vitalscope.streaming.sources import run_stream, stream_table, table_glob

CHANGES = "request_id bigint, kind string, model_version string, prediction int, label int"


def current_answers(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """First prediction of every request and version and latest outcome of every
    request, as rows of kind ``prediction`` and ``outcome``."""
    logged = predictions.where(F.col("probability").isNotNull()).select(
        "request_id", F.lit("prediction").alias("kind"), "model_version", argmax(F.col("probability")).alias("prediction"),
        F.lit(None).cast("int").alias("label"), F.col("logged_at").alias("first"), F.lit(None).cast("timestamp_ntz").alias("last"),
        F.lit(None).cast("bigint").alias("outcome_id"))
    confirmed = outcomes.where(F.col("request_id").isNotNull()).select(
        "request_id", F.lit("outcome").alias("kind"), F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("int").alias("prediction"), F.col("RiskLevel").alias("label"),
        F.lit(None).cast("timestamp_ntz").alias("first"), F.col("recorded_at").alias("last"), "outcome_id")
    return logged.unionByName(confirmed).groupBy("request_id", "kind", "model_version").agg(
        F.min_by("prediction", "first").alias("prediction"),
        F.max_by(F.struct("label"), F.struct("last", "outcome_id")).alias("outcome")).select(
        "request_id", "kind", "model_version", "prediction", "outcome.label")


def _cells(answers: DataFrame, sign: int) -> DataFrame:
    """Rows that these requests add to each cell, times ``sign``."""
    labels = answers.where("kind = 'outcome'").where(curate.valid_class(F.col("label"))).select("request_id", "label")
    return answers.where("kind = 'prediction'").drop("label").join(labels, "request_id").groupBy(
        "model_version", "label", "prediction").agg((F.lit(sign) * F.count(F.lit(1))).alias("delta"))


def run_field_metrics_stream(spark: SparkSession, pred_source: str, outcome_source: str, folder: str,
                             files_per_batch: int = 1000, max_batches: int | None = None) -> None:
    answers = current_answers(stream_table(spark, pred_source, "app_predictions", files_per_batch),
                              stream_table(spark, outcome_source, "outcomes", files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")
        changes = spark.read.schema(f"{CHANGES}, batch_id bigint").parquet(f"{folder}/changes")
        requests = changes.where(F.col("batch_id") == batch_id).select("request_id").distinct()
        known = changes.where(F.col("batch_id") <= batch_id).join(requests, "request_id", "left_semi")

        def at(last: int) -> DataFrame:
            """Answers of the changed requests after batch ``last``."""
            return known.where(F.col("batch_id") <= last).groupBy("request_id", "kind", "model_version").agg(
                F.max_by(F.struct("prediction", "label"), "batch_id").alias("_now")).select("request_id", "kind", "model_version", "_now.*")

        moved = _cells(at(batch_id), 1).unionByName(_cells(at(batch_id - 1), -1))
        (moved.groupBy("model_version", "label", "prediction").agg(F.sum("delta").alias("delta")).where("delta != 0")
         .write.mode("overwrite").parquet(f"{folder}/deltas/batch_id={batch_id}"))

    writer = (answers.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    run_stream(writer, max_batches)


def matrix_from_deltas(spark: SparkSession, folder: str, n_classes: int = 3) -> DataFrame:
    schema = "model_version string, label int, prediction int, n bigint"
    if not path_exists(spark, f"{folder}/deltas"):
        return spark.createDataFrame([], schema)
    d = spark.read.schema("model_version string, label int, prediction int, delta bigint").parquet(f"{folder}/deltas")
    sums = d.groupBy("model_version", "label", "prediction").agg(F.sum("delta").alias("n"))
    # A version whose outcomes were all withdrawn has no counted request left.
    counted = d.groupBy("model_version").agg(F.sum("delta").alias("n")).where("n > 0")
    grid = (counted.select("model_version")
            .withColumn("label", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))))
            .withColumn("prediction", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1)))))
    return grid.join(sums, ["model_version", "label", "prediction"], "left").select(
        "model_version", F.col("label").cast("int"), F.col("prediction").cast("int"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def field_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream over the files available now and return the matrix."""
    folder = output_path(spark, tables_dir, "stream", "field_metrics")
    run_field_metrics_stream(spark, table_glob(tables_dir, "app_predictions"),
                             table_glob(tables_dir, "outcomes"), folder)
    return matrix_from_deltas(spark, folder)
