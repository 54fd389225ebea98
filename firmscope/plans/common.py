"""Table access and SQL fragments shared by the plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.sources.lexicon import read_lexicon_raw, read_stopwords
from firmscope.sources.panel import read_panel

ROW_KEY = ["cid", "fyear", "datadate"]


def table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_panel(spark, table(folder, "firm_years"))


def panel_with_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """The panel with a unique ``row_id`` assigned next to the scan, where
    row order is fixed by the files, so recomputation gives the same ids."""
    return panel(spark, folder).withColumn("row_id", F.monotonically_increasing_id())


def value_digest(df: DataFrame) -> Column:
    """A digest of all values of a row: equal for equal rows, with nulls equal and -0.0 as 0.0."""
    values = [F.col(c) + F.lit(0.0) if kind == "double" else F.col(c) for c, kind in df.dtypes]
    missing = F.concat(*[F.col(c).isNull().cast("string") for c in df.columns])
    return F.concat_ws("-", F.xxhash64(missing, *values), F.xxhash64(F.lit(1), missing, *values))


def lexicon_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_lexicon_raw(spark, table(folder, "lexicon"))


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_stopwords(spark, table(folder, "stop_words"))


def q(c: str) -> str:
    """A quoted SQL identifier."""
    return f'"{c}"'


def n(c: str) -> str:
    """A double column read with NaN as NULL, in DuckDB SQL."""
    return f'(CASE WHEN isnan("{c}") THEN NULL ELSE "{c}" END)'
