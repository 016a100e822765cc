"""Durable tables that grow by merging batches.

``VersionedTable`` keeps each state of an upserted table as a new, immutable
version folder (``v00001``, ``v00002``, ...); a merge reads the current
version and writes the next one. A version counts once its write has put the
success marker into its folder, so a merge that died leaves the previous state
in place and readers never see a half-written table.

``AppendOnlyTable`` is an append-only table keyed by columns: a batch adds
only rows whose key is not stored yet, so replaying a batch adds nothing.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_fs(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dir(spark: SparkSession, path: str) -> list:
    """Names of the entries of a directory on any Hadoop file system."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt

    def _started(self) -> list:
        """Numbers of all version folders, complete or not."""
        return sorted(int(n[1:]) for n in list_dir(self.spark, self.root) if re.fullmatch(r"v\d+", n))

    def versions(self) -> list:
        return [v for v in self._started() if "_SUCCESS" in list_dir(self.spark, self._path(v))]

    def _path(self, version: int) -> str:
        return os.path.join(self.root, f"v{version:05d}")

    def current(self) -> DataFrame | None:
        for v in reversed(self._started()):
            if "_SUCCESS" in list_dir(self.spark, self._path(v)):
                return self.spark.read.format(self.fmt).load(self._path(v))
        return None

    def commit(self, df: DataFrame) -> DataFrame:
        v = self._started()
        path = self._path(v[-1] + 1 if v else 1)
        df.write.mode("errorifexists").format(self.fmt).save(path)
        return self.spark.read.format(self.fmt).load(path)


class AppendOnlyTable:
    def __init__(self, spark: SparkSession, root: str, key: list, fmt: str = "parquet"):
        self.spark, self.root, self.key, self.fmt = spark, root, key, fmt

    def read(self) -> DataFrame | None:
        if not list_dir(self.spark, self.root):
            return None
        return self.spark.read.format(self.fmt).load(self.root)

    def append_new(self, batch: DataFrame) -> int:
        """Append rows of ``batch`` whose key is not stored yet; returns the
        number of rows appended. Keys are compared with a left-anti join, so
        the stored table is never collected."""
        stored = self.read()
        new = batch if stored is None else batch.join(stored.select(*self.key), self.key, "left_anti")
        counter = new.withColumn("__one", F.lit(1))
        obs_name = f"appended_{abs(hash(self.root)) % 10**8}"
        from pyspark.sql import Observation

        obs = Observation(obs_name)
        counter.observe(obs, F.count("__one").alias("rows")).drop("__one").write.mode("append").format(self.fmt).save(self.root)
        return int(obs.get.get("rows", 0))
