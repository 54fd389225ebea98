"""The panel kept current while filings and their restatements arrive.

A filing is current while no other filing of its firm and fiscal year has a later date.  After every
micro-batch the fiscal years that it touched are written anew, each to a folder of its own:
``epoch-<batch id>/year=<fiscal year>``.  A reader takes each year's newest folder from a finished
write.  So a batch costs as much as the years it touches, and a batch that is replayed after a stop
finds the years as they were before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.plans.common import n, q
from firmscope.session import work_path
from firmscope.sources.panel import DOUBLE_COLUMNS, PANEL_COLUMNS, PANEL_SCHEMA, without_nan
from firmscope.streaming.files import delete, epoch_path, finished_epochs, folders


def keep_current(filings: DataFrame) -> DataFrame:
    """The filings with the latest ``datadate`` of their ``cid`` and ``fyear``, equal ones once.

    Both steps are aggregates, so a parent firm with very many filings a year is spread over tasks.
    """
    latest = filings.groupBy("cid", "fyear").agg(F.max("datadate").alias("datadate"))
    # Structs are equal if their fields are, with null equal to null.
    latest = latest.select(F.struct("cid", "fyear", "datadate").alias("latest"))
    return filings.distinct().join(latest, F.struct("cid", "fyear", "datadate") == F.col("latest"), "left_semi")


def current_panel(spark: SparkSession, output_dir: str, before: str | None = None) -> DataFrame:
    """The current filings of all years, as of the newest finished batch or the last one ``before``."""
    newest: dict[str, str] = {}
    for epoch in finished_epochs(spark, output_dir):
        if before is None or epoch < before:
            path = f"{output_dir.rstrip('/')}/{epoch}"
            newest |= {year: f"{path}/{year}" for year in folders(spark, path)}
    return spark.read.schema(PANEL_SCHEMA).parquet(*newest.values()) if newest else spark.createDataFrame([], PANEL_SCHEMA)


def update_current_panel(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                         file_glob: str = "firm_years*.parquet", max_files_per_trigger: int = 1000) -> DataFrame:
    """Take in every file that has arrived since the last run; returns the current panel.

    The order in which filings arrive makes no difference, and neither does a file delivered twice.
    Older versions of a year are deleted if this run wrote them and two newer ones exist.
    """
    arriving = spark.readStream.schema(PANEL_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    arriving = without_nan(arriving.parquet(f"{source_dir.rstrip('/')}/{file_glob}"))
    versions: dict[str, list[str]] = {}

    def publish(batch: DataFrame, epoch_id: int) -> None:
        path = epoch_path(output_dir, epoch_id)
        known = current_panel(batch.sparkSession, output_dir, before=path.rsplit("/", 1)[1])
        years = batch.select(F.struct("fyear").alias("touched")).distinct()
        known = known.join(years, F.struct("fyear") == F.col("touched"), "left_semi")
        current = keep_current(known.union(batch)).withColumn("year", F.col("fyear"))
        current.write.mode("overwrite").partitionBy("year").parquet(path)
        for year in folders(spark, path):
            written = versions.setdefault(year, [])
            written.append(f"{path}/{year}")
            while len(written) > 2:
                delete(spark, written.pop(0))

    stream = arriving.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    stream.trigger(availableNow=True).start().awaitTermination()
    return current_panel(spark, output_dir)


def current_filings(spark: SparkSession, folder: str) -> DataFrame:
    """The current filings of the panel files in ``folder``, read as a stream."""
    base = work_path(spark, "current_filings")
    return update_current_panel(spark, folder, f"{base}/checkpoint", f"{base}/result")


CURRENT_FILINGS_SQL = f"""
WITH f AS (SELECT {", ".join(f"{n(c)} AS {q(c)}" if c in DOUBLE_COLUMNS else q(c) for c in PANEL_COLUMNS)}
           FROM firm_years
           QUALIFY datadate IS NOT DISTINCT FROM max(datadate) OVER (PARTITION BY cid, fyear))
SELECT DISTINCT * FROM f
"""
