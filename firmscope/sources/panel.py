"""The raw firm-year panel under a declared schema.

Reading never infers types.  Doubles that hold NaN become NULL on entry, so
that every later ``avg`` skips them the way the analysis skips missing values
instead of being poisoned by NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_COLUMNS = ["cid", "datadate", "fyear", "fyr"]

_INT_COLUMNS = {"fyear", "fyr", "d_fortune", "BIG4", "auop", "gc", "icmw", "restate"}
_STRING_COLUMNS = {"FFI12_desc", "busdesc"}

# Column order of the panel as delivered.
PANEL_COLUMNS = [
    "cid", "datadate", "fyear", "fyr", "prcc_f", "FFI12_desc", "mv_crsp",
    "d_fortune", "busdesc", "e_score", "act", "at", "lt", "capx", "ceq", "che",
    "cogs", "dlc", "dltt", "dp", "dvc", "sale", "emp", "gdwl", "ib", "intan",
    "intano", "invt", "lct", "ni", "oancf", "oiadp", "ppegt", "ppent", "re",
    "rect", "sstk", "txdb", "txp", "xad", "xlr", "xpr", "xrd", "xsga", "BIG4",
    "auop", "gc", "icmw", "AUDIT_FEES", "NON_AUDIT_FEES", "restate",
]

NEVER_NULL = {"cid", "datadate", "fyear", "fyr", "FFI12_desc", "at"}


def _type(name: str) -> T.DataType:
    if name == "cid":
        return T.LongType()
    if name == "datadate":
        return T.DateType()
    if name in _INT_COLUMNS:
        return T.IntegerType()
    if name in _STRING_COLUMNS:
        return T.StringType()
    return T.DoubleType()


PANEL_SCHEMA = T.StructType([T.StructField(c, _type(c), True) for c in PANEL_COLUMNS])

DOUBLE_COLUMNS = [f.name for f in PANEL_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
NUMERIC_COLUMNS = [
    f.name for f in PANEL_SCHEMA.fields
    if isinstance(f.dataType, (T.DoubleType, T.IntegerType, T.LongType))
]
TEXT_COLUMNS = sorted(_STRING_COLUMNS)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the panel with its declared schema; NaN doubles become NULL.

    Text is passed through unchanged (empty and blank descriptions stay).
    """
    return without_nan(spark.read.schema(PANEL_SCHEMA).parquet(path))


def without_nan(df: DataFrame) -> DataFrame:
    """The panel's columns, batch or streaming, with NaN doubles as NULL."""
    return df.select(
        *[
            F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in DOUBLE_COLUMNS else F.col(c)
            for c in PANEL_COLUMNS
        ]
    )


def blank_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Empty or white-space-only strings become NULL."""
    return df.withColumns(
        {c: F.when(F.regexp_like(F.col(c), F.lit(r"(?U)^\s*$")), F.lit(None)).otherwise(F.col(c))
         for c in cols}
    )


def load_typed_panel(spark: SparkSession, path: str) -> DataFrame:
    """The typed panel handed on by the load report: NaN and blank text NULL."""
    return blank_to_null(read_panel(spark, path), TEXT_COLUMNS)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path, compression="zstd")
