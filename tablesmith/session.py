"""Session helpers: table loading and the shared folder for durable state."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Paths that the innermost :func:`intermediate_tables` removes.
_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the context's checkpoint folder, whether it came from
    ``spark.checkpoint.dir`` or was set later. A local session without one
    gets a fresh temporary folder; on a cluster that would be visible to one
    machine only, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablesmith-state-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared state folder."""
    return os.path.join(state_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt over all cores by ``keys``. A small table otherwise stays
    in one task, however long it takes to work on each of its rows."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def materialize(df: DataFrame, label: str, fmt: str = "parquet", keep: bool = False) -> DataFrame:
    """Write ``df`` as a table under the shared state folder and read it back.

    Downstream work then starts from the stored table (short lineage, and it
    survives executor loss) instead of recomputing the plan. Within
    :func:`intermediate_tables` the table lasts as long as that block, or
    longer with ``keep``."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    made = _intermediate.get()
    if made is not None and not keep:
        made.append(path)
    df.write.mode("errorifexists").format(fmt).save(path)
    return spark.read.format(fmt).load(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand long texts to Python workers in batches of about ``size``.

    Spark's default is many times as much, and a worker holds a whole batch.
    It holds for what runs within the block, so results must be stored there."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`materialize` stores within the block when it ends.

    A result that outlives the block must be stored with ``keep``, since it
    would otherwise still read the removed tables."""
    made: list[str] = []
    token = _intermediate.set(made)
    try:
        yield
    finally:
        _intermediate.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
