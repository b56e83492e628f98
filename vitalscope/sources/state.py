"""Tables that jobs keep up to date, stored in hash buckets of their key.

An update reads and rewrites only the buckets that hold a key of the new rows.
Rewritten buckets are new files under a name of their own; a list of the
buckets in force is written last, so an interrupted update leaves the old state.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalscope.sources.storage import numbered, path_exists

#: Buckets of a new state, by its rows.
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS, MOST_BUCKETS = 16, 4096


class KeptTables:
    """Tables under ``path`` that share the key column ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key
        lists = numbered(spark, f"{path}/lists", "list=")
        self.last = max(lists, default=0)
        done = max((n for n in lists if path_exists(spark, f"{path}/lists/list={n}/_SUCCESS")), default=0)
        # At most MOST_BUCKETS rows: the edition in force of each bucket.
        rows = spark.read.parquet(f"{path}/lists/list={done}").collect() if done else []
        self.editions = {r["bucket"]: r["edition"] for r in rows}
        self.buckets = rows[0]["buckets"] if rows else None

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """One of the tables, or only some buckets of it; None before the first update."""
        if not self.editions:
            return None
        wanted = {b: e for b, e in self.editions.items() if buckets is None or b in buckets}
        table = self.spark.read.parquet(f"{self.path}/{name}")
        # Both columns are folders, so other buckets and editions aren't opened.
        in_force = F.concat_ws("/", "edition", "bucket").isin([f"{e}/{b}" for b, e in wanted.items()])
        return table.where(in_force).drop("edition", "bucket")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def update(self, rows: DataFrame, steps: dict[str, Callable[[dict, dict, DataFrame], DataFrame]]) -> list[int]:
        """Merge new rows into the tables that ``steps`` names and return the rewritten buckets.

        Each step gets the old tables, cut to the buckets of the new rows, those that
        the steps before it have written, and the new rows.  It returns its table as it
        should be for these buckets, and the same again if rows come again."""
        if self.buckets is None:
            self.buckets = min(max(rows.count() // ROWS_PER_BUCKET, LEAST_BUCKETS), MOST_BUCKETS)
        touched = sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())
        if not touched:
            return []
        edition = "e" + uuid.uuid4().hex
        old, new = {name: self.read(name, touched) for name in steps}, {}
        for name, step in steps.items():
            table, path = step(old, new, rows), f"{self.path}/{name}/edition={edition}"
            table.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(path)
            new[name] = self.spark.read.schema(table.schema).parquet(path)
        self.editions |= dict.fromkeys(touched, edition)
        self.last += 1
        self.spark.createDataFrame([(b, e, self.buckets) for b, e in self.editions.items()], "bucket int, edition string, buckets int") \
            .coalesce(1).write.parquet(f"{self.path}/lists/list={self.last}")
        return touched
