"""Profiling plans: shape, load report, summaries and frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.columns import is_present
from firmscope.operators import profile
from firmscope.operators.ranking import rank_within
from firmscope.operators.relational import filter_contains
from firmscope.plans.common import ROW_KEY, n, panel, q, table
from firmscope.session import work_path
from firmscope.sources.csv import read_csv, write_csv
from firmscope.sources.panel import (
    DOUBLE_COLUMNS, NUMERIC_COLUMNS, PANEL_COLUMNS, PANEL_SCHEMA, TEXT_COLUMNS, load_typed_panel, write_table,
)


def panel_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and distinct firms of the raw panel."""
    return profile.table_shape(panel(spark, folder), "cid")


PANEL_SHAPE_SQL = """
SELECT count(*)::BIGINT AS n_rows, 51::INT AS n_columns, count(DISTINCT cid)::BIGINT AS n_firms
FROM firm_years
"""


def panel_load_report(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Load the panel under its declared schema, write the typed table (NaN
    and blank text as NULL) and report present and missing values per
    column from the written table."""
    typed = load_typed_panel(spark, table(folder, "firm_years"))
    out_path = out_path or work_path(spark, "typed_panel")
    write_table(typed, out_path)
    written = spark.read.parquet(out_path)
    return profile.missing_counts(written, PANEL_COLUMNS)


def _missing_sql(c: str) -> str:
    if c in DOUBLE_COLUMNS:
        return f"{q(c)} IS NULL OR isnan({q(c)})"
    if c in TEXT_COLUMNS:
        return f"{q(c)} IS NULL OR regexp_matches({q(c)}, '^\\s*$')"
    return f"{q(c)} IS NULL"


PANEL_LOAD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*)::BIGINT AS n_rows, "
    f"(count(*) - count(*) FILTER (WHERE {_missing_sql(c)}))::BIGINT AS n_present, "
    f"(count(*) FILTER (WHERE {_missing_sql(c)}))::BIGINT AS n_missing FROM firm_years"
    for c in PANEL_COLUMNS
)


def panel_csv_exchange(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hand the panel on as CSV files and load it back from them under its declared types.

    NaN, blank texts and the text ``NA`` come back as NULL, everything else as it was."""
    out_dir = out_dir or work_path(spark, "panel_csv")
    write_csv(panel(spark, folder), out_dir)
    return read_csv(spark, out_dir, PANEL_SCHEMA)


PANEL_CSV_EXCHANGE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {_missing_sql(c)} OR {q(c)} = 'NA' THEN NULL ELSE {q(c)} END AS {q(c)}" if c in TEXT_COLUMNS
    else f"{n(c)} AS {q(c)}" if c in DOUBLE_COLUMNS else q(c)
    for c in PANEL_COLUMNS
) + " FROM firm_years"


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, missing, min, quartiles, mean, sample sd and max per numeric column."""
    return profile.summarize_numeric(panel(spark, folder), NUMERIC_COLUMNS)


NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(v)::BIGINT AS n_present, "
    f"(count(*) - count(v))::BIGINT AS n_missing, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, avg(v) AS mean, "
    f"quantile_cont(v, 0.75) AS q3, max(v) AS max, stddev_samp(v) AS sd "
    f"FROM (SELECT {n(c) if c in DOUBLE_COLUMNS else q(c)}::DOUBLE AS v FROM firm_years)"
    for c in NUMERIC_COLUMNS
)


def negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Negative values per double column, to find entries that need repair."""
    return profile.negative_counts(panel(spark, folder), DOUBLE_COLUMNS)


NEGATIVE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", (count(*) FILTER (WHERE {n(c)} < 0))::BIGINT AS n_negative "
    f"FROM firm_years" for c in DOUBLE_COLUMNS
)


def distinct_industries(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(panel(spark, folder), "FFI12_desc")


DISTINCT_INDUSTRIES_SQL = "SELECT DISTINCT FFI12_desc FROM firm_years"


def industry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Filings per industry, most frequent first."""
    return profile.value_counts(panel(spark, folder), "FFI12_desc")


INDUSTRY_COUNTS_SQL = """
SELECT FFI12_desc, n_rows, (row_number() OVER (ORDER BY n_rows DESC, FFI12_desc))::INT AS rank
FROM (SELECT FFI12_desc, count(*)::BIGINT AS n_rows FROM firm_years GROUP BY FFI12_desc)
"""


def industry_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean audit fee and mean total assets per industry, ranked by fee."""
    g = panel(spark, folder).groupBy("FFI12_desc").agg(
        F.count("AUDIT_FEES").alias("n_fee"),
        F.avg("AUDIT_FEES").alias("mean_fee"),
        F.avg("at").alias("mean_at"),
    )
    ranked = rank_within(g, [], [F.col("mean_fee").desc_nulls_last(), F.col("FFI12_desc").asc()])
    return ranked.select("FFI12_desc", "n_fee", "mean_fee", "mean_at",
                         (F.col("_rank") + 1).cast("int").alias("rank"))


INDUSTRY_MEANS_SQL = f"""
SELECT FFI12_desc, n_fee, mean_fee, mean_at,
       (row_number() OVER (ORDER BY mean_fee DESC NULLS LAST, FFI12_desc))::INT AS rank
FROM (SELECT FFI12_desc, count({n('AUDIT_FEES')})::BIGINT AS n_fee,
             avg({n('AUDIT_FEES')}) AS mean_fee, avg({n('at')}) AS mean_at
      FROM firm_years GROUP BY FFI12_desc)
"""


def filings_per_firm_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_size_histogram(panel(spark, folder), "cid", "datadate")


FILINGS_PER_FIRM_HISTOGRAM_SQL = """
SELECT k, count(*)::BIGINT AS n_firms
FROM (SELECT cid, count(datadate)::BIGINT AS k FROM firm_years GROUP BY cid)
GROUP BY k
"""


def top_fee_filings(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k filings with the largest audit fees (a distributed top-k)."""
    rows = panel(spark, folder).filter(is_present("AUDIT_FEES"))
    top = rows.orderBy(F.col("AUDIT_FEES").desc(), *[F.col(c).asc() for c in ROW_KEY]).limit(k)
    # Ranking the k rows left after the top-k needs no more than one task.
    order = [F.col("AUDIT_FEES").desc(), *[F.col(c).asc() for c in ROW_KEY]]
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "cid", "fyear", "datadate", "FFI12_desc", "AUDIT_FEES")


TOP_FEE_FILINGS_SQL = f"""
SELECT (row_number() OVER (ORDER BY "AUDIT_FEES" DESC, cid, fyear, datadate))::INT AS rank,
       cid, fyear, datadate, FFI12_desc, "AUDIT_FEES"
FROM firm_years WHERE {n('AUDIT_FEES')} IS NOT NULL
ORDER BY rank LIMIT 10
"""


def keyword_search(spark: SparkSession, folder: str, word: str = "platform") -> DataFrame:
    """Filings whose description contains ``word``, literally and with case."""
    if not word:
        raise ValueError("word must be a non-empty string")
    hits = filter_contains(panel(spark, folder), "busdesc", word, regex=False)
    return hits.select("cid", "fyear", "datadate", "FFI12_desc")


KEYWORD_SEARCH_SQL = """
SELECT cid, fyear, datadate, FFI12_desc FROM firm_years
WHERE busdesc IS NOT NULL AND strpos(busdesc, 'platform') > 0
"""


def first_filing_per_text(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest filing (by fyear, cid, datadate) using each distinct description."""
    rows = panel(spark, folder).filter(F.col("busdesc").isNotNull())
    return profile.first_per_group(rows, ["busdesc"], ["fyear", "cid", "datadate"],
                                   ["cid", "fyear"], count_name="n_rows")


FIRST_FILING_PER_TEXT_SQL = """
SELECT busdesc, arg_min(cid, (fyear, cid, datadate)) AS cid,
       arg_min(fyear, (fyear, cid, datadate)) AS fyear, count(*)::BIGINT AS n_rows
FROM firm_years WHERE busdesc IS NOT NULL GROUP BY busdesc
"""

FEE_QUANTILE_PROBS = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]


def approximate_fee_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate fee deciles and quartiles per industry, bounded memory."""
    return profile.approximate_quantiles(panel(spark, folder), "AUDIT_FEES", FEE_QUANTILE_PROBS,
                                         by=["FFI12_desc"])


def approximate_firm_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct firms per fiscal year with the exact row count."""
    return profile.approximate_distinct(panel(spark, folder), "cid", ["fyear"], rsd=0.01,
                                        distinct_name="n_firms", rows_name="n_rows")
