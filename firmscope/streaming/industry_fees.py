"""Running filing counts and fee totals per industry and fiscal year.

Filings arrive as Parquet files in a folder.  The stream reads them under
the declared panel schema, keeps the per-(industry, year) state in its
checkpoint, and after every micro-batch writes the complete current totals
to a folder of their own, ``epoch-<batch id>``.  A reader takes the newest
folder whose write has finished, so it never sees a half-written table.
Rewriting the complete result makes a replayed batch harmless, and the
checkpoint makes a restart resume where it stopped: no file is counted twice
and none is lost.  Each run keeps the last two folders it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.columns import nan_to_null
from firmscope.session import work_path
from firmscope.sources.panel import PANEL_SCHEMA
from firmscope.streaming.files import delete, epoch_path, finished_epochs

#: Files that a micro-batch takes in at most.  Each batch has a task for every partition of the state, so
#: many files that wait together are not taken one by one.
FILES_PER_BATCH = 1000


def industry_fee_totals(filings: DataFrame) -> DataFrame:
    """Counts and fee totals per (FFI12_desc, fyear); batch or streaming."""
    fee = nan_to_null("AUDIT_FEES")
    return filings.groupBy("FFI12_desc", "fyear").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(fee).alias("n_fee"),
        F.sum(fee).alias("sum_fee"),
    )


def start_industry_fee_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                              output_dir: str, file_glob: str = "firm_years*.parquet",
                              max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True):
    """Start the stream; returns the StreamingQuery."""
    filings = (
        spark.readStream.schema(PANEL_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{source_dir.rstrip('/')}/{file_glob}")
    )
    totals = industry_fee_totals(filings)
    written: list[str] = []

    def publish(batch: DataFrame, epoch_id: int) -> None:
        path = epoch_path(output_dir, epoch_id)
        batch.write.mode("overwrite").parquet(path)
        if path not in written:
            written.append(path)
        # Only folders this run wrote itself, older than the last two.
        while len(written) > 2:
            delete(spark, written.pop(0))

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def run_industry_fee_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                            output_dir: str, file_glob: str = "firm_years*.parquet",
                            max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Process every file available now, then return the result table."""
    q = start_industry_fee_stream(spark, source_dir, checkpoint_dir, output_dir, file_glob,
                                  max_files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return latest_result(spark, output_dir)


def latest_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest complete totals: the highest ``epoch-`` folder with a
    ``_SUCCESS`` marker."""
    done = finished_epochs(spark, output_dir)
    if not done:
        raise FileNotFoundError(f"no finished result under {output_dir}")
    return spark.read.parquet(f"{output_dir.rstrip('/')}/{done[-1]}")


def streaming_industry_fees(spark: SparkSession, folder: str) -> DataFrame:
    """The running totals over the panel files in ``folder``."""
    base = work_path(spark, "industry_fee_stream")
    out = run_industry_fee_stream(spark, folder, f"{base}/checkpoint", f"{base}/result")
    return out.select("FFI12_desc", F.col("fyear").cast("int"), F.col("n_rows").cast("bigint"),
                      F.col("n_fee").cast("bigint"), F.col("sum_fee").cast("double"))


STREAMING_INDUSTRY_FEES_SQL = """
SELECT FFI12_desc, fyear, count(*)::BIGINT AS n_rows,
       count(CASE WHEN isnan("AUDIT_FEES") THEN NULL ELSE "AUDIT_FEES" END)::BIGINT AS n_fee,
       sum(CASE WHEN isnan("AUDIT_FEES") THEN NULL ELSE "AUDIT_FEES" END)::DOUBLE AS sum_fee
FROM firm_years GROUP BY 1, 2
"""
