import datetime as dt

from pyspark.sql import functions as F

from firmscope.plans import restatements as R
from firmscope.plans.models import BIG4_FEE_PREMIUM_SQL, big4_fee_premium
from firmscope.sources.panel import PANEL_SCHEMA
from tests.oracle import assert_same


def filings(spark, *rows):
    """Invented filings of one firm and year; columns that are not given are null."""
    rows = [{"cid": 1, "fyear": 2010, "fyr": 12, "FFI12_desc": "Other", "at": 1.0} | r for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in PANEL_SCHEMA.names) for r in rows], PANEL_SCHEMA)


def test_restated_filings_match_reference_sql(spark, medium, odd):
    sql = f"SELECT * REPLACE (array_to_string(changed, ',') AS changed) FROM ({R.RESTATED_FILINGS_SQL})"
    for folder in (medium, odd):
        assert_same(R.restated_filings(spark, folder).withColumn("changed", F.array_join("changed", ",")), folder, sql)


def test_only_real_changes_are_listed(spark):
    first, second, third = dt.date(2010, 12, 31), dt.date(2011, 3, 31), dt.date(2011, 6, 30)
    rows = filings(
        spark,
        {"datadate": first, "sale": 5.0, "busdesc": "a", "AUDIT_FEES": 10.0},
        {"datadate": first, "sale": 6.0, "busdesc": "b", "AUDIT_FEES": 30.0},
        {"datadate": second, "sale": 6.0, "busdesc": "b", "AUDIT_FEES": 30.0},
        {"datadate": second, "sale": 5.0, "busdesc": "b", "AUDIT_FEES": 30.0},
        {"datadate": second, "sale": 7.0, "busdesc": "B", "AUDIT_FEES": None},
        {"datadate": second, "sale": 7.0, "busdesc": "B", "AUDIT_FEES": None},
        {"datadate": third, "sale": 7.0, "busdesc": "B", "AUDIT_FEES": None},
    ).coalesce(1).withColumn("row_id", F.monotonically_increasing_id())
    got = sorted((r.row_id, r.changed, r.previous_fee) for r in R.changed_filings(rows).collect())
    changed = ["busdesc", "sale", "AUDIT_FEES"]
    assert got == [(3, [], 20.0), (4, changed, 20.0), (5, changed, 20.0)]


def test_filings_without_a_restatement_are_not_shuffled(spark, medium):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = R.restated_filings(spark, medium)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plan.splitlines() if "Join [" in line and "datadate" in line and "struct" not in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins), plan


def test_big4_fee_premium_matches_reference_sql(spark, medium, odd):
    for folder in (medium, odd):
        assert_same(big4_fee_premium(spark, folder), folder, BIG4_FEE_PREMIUM_SQL)
