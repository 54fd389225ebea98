"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmscope.session import work_path

#: Setting that makes Spark delete an execution's shuffle files when it ends, not when memory is collected.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder of one job's intermediate tables.

    Writing an intermediate result cuts its lineage, so a lost executor costs a reread and not a
    recomputation, and gives the planner the table's real size.  Shuffle files of a written table are
    of no more use, so they go at once.  ``drop`` removes tables that this object wrote and that no
    unfinished result reads any more.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = work_path(spark, job)
        self._written: dict[str, int] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        version = self._written.get(name, -1) + 1
        self._written[name] = version
        path = self._path(name, version)
        before = self.spark.conf.get(CLEANUP_CONF, None)
        self.spark.conf.set(CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.unset(CLEANUP_CONF) if before is None else self.spark.conf.set(CLEANUP_CONF, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete every version of these tables."""
        for name in names:
            for version in range(self._written.pop(name, -1) + 1):
                self._delete(self._path(name, version))

    def drop_all_but(self, *names: str) -> None:
        """Delete every version of all other tables."""
        self.drop(*[name for name in self._written if name not in names])

    def drop_older(self, name: str) -> None:
        """Delete all versions of a table but the newest."""
        for version in range(self._written[name]):
            self._delete(self._path(name, version))

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}-{version}"

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
