"""Where jobs write their tables.

Jobs write under an explicit ``vitalscope.output.dir``, else under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that a lost executor
or a rerun finds the same files.  A cluster session without either is refused;
only a session with a ``local`` master gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitalscope.sources.tables import source_tag


def storage_root(spark: SparkSession) -> str:
    root = (spark.conf.get("vitalscope.output.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("No shared storage folder: set spark.checkpoint.dir or vitalscope.output.dir.")
        root = tempfile.mkdtemp(prefix="vitalscope-")
        spark.conf.set("vitalscope.output.dir", root)
    return root.rstrip("/")


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Output location for a table derived from ``tables_dir``."""
    return "/".join([storage_root(spark), "vitalscope", source_tag(tables_dir), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` in ``path``."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new table and read it back; the shuffle files behind it are dropped."""
    spark = df.sparkSession
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts lineage like a checkpoint, but later readers can prune columns.  The
    shuffle files behind it are dropped as soon as the table is written.
    """
    return _written(df, f"{storage_root(df.sparkSession)}/vitalscope/steps/{name}-{uuid.uuid4().hex}")


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``saved``, for tables that are needed only inside the ``with`` block.

    They lie in a new folder of their own, which is deleted at the end; results
    that outlive the block must be written elsewhere inside it.
    """
    folder = f"{storage_root(spark)}/vitalscope/steps/{uuid.uuid4().hex}"
    try:
        yield lambda df: _written(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
