"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.filesystem import FileSystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, in this application's folder below `spark.checkpoint.dir`."""
    return f"{_scope_folder.get() or application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def application_folder(spark: SparkSession) -> str:
    """Return the application-level scratch folder, for data that must outlive any scope."""
    return f"{_shared_root(spark)}/{spark.sparkContext.applicationId}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch data to a temporary folder that is deleted on exit."""
    parent = _scope_folder.get() or _shared_root(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, using `spark` if provided.

    This truncates the lineage like a checkpoint, and also gives downstream queries column pruning
    and accurate size statistics for choosing a join strategy.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, which unlike `materialize` keeps row order and any schema."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_shared_root(df.sparkSession))
    return df.checkpoint()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starledger-"))
    return sc.getCheckpointDir()
