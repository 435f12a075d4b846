"""Lineage cutting for driver-side loops.

Each round of an iterative job is written as a Parquet table under the shared working folder
(``spark.checkpoint.dir``) and read back. That keeps the plan of round ``k`` as short as the
plan of round 1, survives executor loss (the files are on shared storage), and gives the
optimizer true file sizes for the next round, so a loop table is never broadcast on a stale
size estimate. A stager deletes only the round tables it wrote itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from meshwork.session import remove_own_path, work_path


class Stager:
    """Writes successive round tables of one loop and keeps only the latest ``keep`` of them."""

    def __init__(self, spark: SparkSession, name: str, keep: int = 2, base: str | None = None, compression: str | None = None):
        self.spark = spark
        self.base = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}" if base else work_path(spark, name)
        self.keep = keep
        #: Codec of the tables; by default that of the session.
        self.compression = compression or spark.conf.get("spark.sql.parquet.compression.codec")
        self._written: list[str] = []
        self._own: set[str] = set()
        self._tables: dict[str, str] = {}
        self.last_path: str | None = None

    def stage(self, df: DataFrame, tag: str | None = None, pinned: bool = False) -> DataFrame:
        """Write ``df`` as the next round table and return it read back.

        A ``pinned`` table (a loop invariant such as the arc table) is kept for the whole run.
        """
        path = f"{self.base}/{tag or len(self._written)}"
        df.write.mode("errorifexists").parquet(path, compression=self.compression)
        self._own.add(path)
        self.last_path = path
        if pinned:
            return self.spark.read.parquet(path)
        self._written.append(path)
        while len(self._written) > self.keep:
            remove_own_path(self.spark, self._written.pop(0))
        return self.spark.read.parquet(path)

    def stage_by(self, df: DataFrame, key: str, tag: str) -> DataFrame:
        """Write ``df`` as a pinned table in buckets of ``key`` and return it read back.

        Joins on ``key`` then leave the table where it is and only shuffle the other side.
        """
        path, name = f"{self.base}/{tag}", f"meshwork_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).format("parquet")
         .option("path", path).option("compression", self.compression).saveAsTable(name))
        self._own.add(path)
        self._tables[path] = name
        self.last_path = path
        return self.spark.table(name)

    def release(self, path: str) -> None:
        """Delete a pinned table this stager wrote, once nothing reads it any more."""
        if path in self._own:
            self._own.discard(path)
            if path in self._tables:
                self.spark.sql(f"DROP TABLE {self._tables.pop(path)}")
            remove_own_path(self.spark, path)

    def keep_last(self) -> None:
        """Delete all tables of this stager but the last, for a loop whose result reads only that."""
        for path in self._own - {self.last_path}:
            self.release(path)
        self._written = [path for path in self._written if path in self._own]

    def stage_observed(self, df: DataFrame, tag: str, pinned: bool = False,
                       **metrics: Column) -> tuple[DataFrame, dict]:
        """Stage ``df`` and return it with aggregate ``metrics`` gathered during the same write.

        Saves a second pass (and job) for loop-control numbers such as "how many changed".
        """
        obs = Observation(f"{tag}-{uuid.uuid4().hex[:8]}")
        staged = self.stage(df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), tag, pinned)
        return staged, dict(obs.get)
