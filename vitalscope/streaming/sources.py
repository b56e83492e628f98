"""File-stream readers over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vitalscope.sources.tables import clean_vitals, schema_of


def table_glob(tables_dir: str, name: str) -> str:
    """Glob of a table's files: the table file itself and any later files
    that land beside it with the same stem (``vitals*.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def stream_table(spark: SparkSession, source: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Read files matching ``source`` as a stream, oldest first."""
    reader = (spark.readStream.schema(schema_of(name))
              .option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false"))
    df = reader.parquet(source)
    return clean_vitals(df) if name == "vitals" else df


def run_stream(writer: DataStreamWriter, max_batches: int | None = None) -> None:
    """Process everything available now and stop.  With ``max_batches`` the
    query is stopped after that many micro-batches (an interruption that a
    later run resumes from the checkpoint)."""
    if max_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive:
            query.awaitTermination(0.2)
            progress = query.recentProgress
            if progress and progress[-1]["batchId"] + 1 >= max_batches:
                break
    finally:
        query.stop()
