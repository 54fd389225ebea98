"""Folders of results that streams write, batch by batch."""

from __future__ import annotations

from pyspark.sql import SparkSession

EPOCH_PREFIX = "epoch-"


def epoch_path(root: str, epoch_id: int) -> str:
    """The folder for what one micro-batch writes; names sort by batch."""
    return f"{root.rstrip('/')}/{EPOCH_PREFIX}{epoch_id:012d}"


def delete(spark: SparkSession, path: str) -> None:
    fs, target = _located(spark, path)
    fs.delete(target, True)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it does not exist."""
    fs, target = _located(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(target) if s.isDirectory()) if fs.exists(target) else []


def finished_epochs(spark: SparkSession, root: str) -> list[str]:
    """Names of the epoch folders whose write has finished, oldest first."""
    names = [name for name in folders(spark, root) if name.startswith(EPOCH_PREFIX)]
    markers = [_located(spark, f"{root.rstrip('/')}/{name}/_SUCCESS") for name in names]
    return [name for name, (fs, marker) in zip(names, markers) if fs.exists(marker)]


def _located(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target
