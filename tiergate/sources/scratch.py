"""Intermediate tables in the cluster's shared storage, where they survive executor loss.

All data goes into randomly named directories created by this module. Only those directories are
ever deleted: at the end of a ``temporary_scratch`` block, or when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tiergate.errors import GateError
from tiergate.sources.files import Location

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise GateError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiergate-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession, label: str) -> Location:
    parent = _enclosing_folder.get() or _shared_folder(spark)
    folder = Location(spark, f"{parent.rstrip('/')}/tiergate-{label}-{uuid4().hex}")
    folder.file_system.mkdirs(folder.hadoop_path)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory, deleted when the enclosing block or the application exits."""
    folder = _new_folder(spark, label)
    if _enclosing_folder.get() is None:
        folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path


def local_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty local directory and return its plain path, for code that cannot open a URI.

    If shared storage is remote, use a temporary directory that is deleted on application exit.
    """
    if (
        Location(spark, _shared_folder(spark)).file_system.getUri().getScheme()
        == "file"
    ):
        folder = Location(spark, scratch_folder(spark, label))
    else:
        folder = Location(
            spark, "file:" + tempfile.mkdtemp(prefix=f"tiergate-{label}-")
        )
        folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.hadoop_path.toUri().getPath()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this block as soon as it exits."""
    folder = _new_folder(spark, "step")
    token = _enclosing_folder.set(folder.path)
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write to Parquet and read back, to truncate lineage and get accurate size statistics."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    aliased_metrics = (
        metric.alias(name) for metric, name in zip(metrics, names, strict=True)
    )
    materialized = materialize(df.observe(observation, *aliased_metrics))
    return materialized, [observation.get[name] for name in names]
