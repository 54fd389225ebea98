"""Tables as CSV files that any tool reads, and back without a loss.

The files follow RFC 4180: a header line, fields quoted where needed with doubled quotes inside, and
line breaks kept within quotes.  Missing values are written as ``NA``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmscope.sources.panel import blank_to_null

MISSING = "NA"
#: A backslash is a letter like any other, and spaces at a field's edges belong to it.
DIALECT = {"header": True, "nullValue": MISSING, "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"', "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read CSV files with a header line; ``NA``, empty and blank fields come back as NULL.

    A record may span lines, so a file is read by one task; ``write_csv`` bounds their size.
    ``multiline=False`` lets Spark split files that are known to hold one record a line.  Without a
    schema the types are inferred, which reads everything twice.  A record that does not fit the
    schema is an error."""
    reader = spark.read.options(**DIALECT, multiLine=multiline, mode="FAILFAST")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return blank_to_null(df, strings) if strings else df


def write_csv(df: DataFrame, path: str, index_col: str | None = None,
              file_bytes: int = 64 << 20) -> None:
    """Write a new folder of CSV files of about ``file_bytes`` each; ``index_col`` comes first.

    Blank and empty texts and NaN are missing values.  Rows are dealt to files in turn, so long texts
    that stand next to each other do not end up in one file."""
    if index_col is not None:
        df = df.select(index_col, *[c for c in df.columns if c != index_col])
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    df = blank_to_null(df, strings) if strings else df
    df = df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles}) if doubles else df
    # A number takes up to 20 characters; a text is counted as it is.
    width = sum((F.coalesce(F.octet_length(c), F.lit(2)) for c in strings), F.lit(20 * (len(df.columns) - len(strings))))
    size = df.agg(F.sum(width.cast("long"))).first()[0] or 0
    df.repartition(max(1, math.ceil(size / file_bytes))).write.options(**DIALECT).csv(path)
