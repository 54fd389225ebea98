"""Filings that change what their firm filed earlier for the same fiscal year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.functions.columns import divide
from firmscope.operators.relational import broadcast_if_small
from firmscope.plans.common import n, panel_with_row_id, q
from firmscope.session import work_path
from firmscope.sources.panel import DOUBLE_COLUMNS, PANEL_COLUMNS, write_table

#: Columns in which a filing can differ from an earlier one of its firm and year.
COMPARED = [c for c in PANEL_COLUMNS if c not in ("cid", "fyear", "datadate")]
FILED = ["cid", "fyear", "datadate"]


def changed_filings(filings: DataFrame) -> DataFrame:
    """Late filings that equal none of their predecessors, with the columns that no predecessor shares.

    ``filings`` is the panel with a unique ``row_id``.  Predecessors are the filings of the same firm
    and year at the latest earlier date.  ``changed`` is empty if each value is found in some
    predecessor, though not all in one.

    No filing is paired with all its predecessors: whole filings, and then single values, are looked
    up among the distinct ones of the earlier date.  A firm with very many filings at a date is thus
    spread over tasks by what it filed.

    Most firms file once a year.  The dates of the others are written and, if small, sent to all tasks, so
    that filings without an earlier or later one are left out where they are read, not shuffled.
    """
    dates = filings.groupBy(*FILED).agg(F.avg("AUDIT_FEES").alias("fee"))
    in_order = Window.partitionBy("cid", "fyear").orderBy("datadate")
    dates = dates.select(*FILED, F.lag("datadate").over(in_order).alias("previous_datadate"), F.lag("fee").over(in_order).alias("previous_fee"))
    path = work_path(filings.sparkSession, "restated_dates")
    write_table(dates.where("previous_datadate is not null"), path)
    dates = broadcast_if_small(filings.sparkSession.read.parquet(path))

    earlier = dates.select("cid", "fyear", F.col("previous_datadate").alias("datadate"))
    earlier = filings.join(earlier, FILED, "left_semi")
    late = filings.join(dates, FILED)
    # Structs are equal if their fields are, with null equal to null.
    same = F.struct("cid", "fyear", "previous_datadate", *COMPARED) == F.col("filed")
    late = late.join(earlier.select(F.struct(*FILED, *COMPARED).alias("filed")).distinct(), same, "left_anti")

    known = earlier.select(*FILED, _values()).select(F.struct(*FILED, "value").alias("known")).distinct()
    kept = ["row_id", *FILED, "previous_datadate", "AUDIT_FEES", "previous_fee"]
    values = late.select(*kept, _values())
    values = values.join(known, F.struct("cid", "fyear", "previous_datadate", "value") == F.col("known"), "left")
    changed = F.sort_array(F.collect_list(F.when(F.col("known").isNull(), F.col("value.column"))))
    names = F.array(*[F.lit(c) for c in COMPARED])
    return values.groupBy(*kept).agg(F.transform(changed, lambda i: F.get(names, i)).alias("changed"))


def _values():
    """One row for each compared column: its place in the table and its value as text."""
    texts = [(F.col(c) + F.lit(0.0) if c in DOUBLE_COLUMNS else F.col(c)).cast("string") for c in COMPARED]
    return F.explode(F.array(*[F.struct(F.lit(i).alias("column"), text.alias("text")) for i, text in enumerate(texts)])).alias("value")


def restated_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Late filings that really change an earlier one, what they change, and how the audit fee moved."""
    change = F.when(F.col("previous_fee") != 0, divide("AUDIT_FEES", "previous_fee") - 1)
    return changed_filings(panel_with_row_id(spark, folder)).select(
        *FILED, "previous_datadate", "changed", "AUDIT_FEES", "previous_fee", change.alias("fee_change"))


_SAME = {c: f"a.{q(c)} IS NOT DISTINCT FROM b.{q(c)}" for c in COMPARED}
RESTATED_FILINGS_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS id, cid, fyear, datadate,
                  {", ".join(f"{n(c)} AS {q(c)}" if c in DOUBLE_COLUMNS else q(c) for c in COMPARED)} FROM firm_years),
p AS (SELECT a.id, max(b.datadate) AS previous_datadate FROM f a
      JOIN f b ON a.cid = b.cid AND a.fyear = b.fyear AND b.datadate < a.datadate GROUP BY a.id),
c AS (SELECT a.id, a.cid, a.fyear, a.datadate, previous_datadate,
             list_filter([{", ".join(f"CASE WHEN NOT bool_or({same}) THEN '{c}' END" for c, same in _SAME.items())}],
                         lambda x: x IS NOT NULL) AS changed,
             a."AUDIT_FEES", avg(b."AUDIT_FEES") AS previous_fee,
             bool_or({" AND ".join(_SAME.values())}) AS repeated
      FROM f a JOIN p USING (id) JOIN f b ON a.cid = b.cid AND a.fyear = b.fyear AND b.datadate = previous_datadate
      GROUP BY ALL)
SELECT cid, fyear, datadate, previous_datadate, changed, "AUDIT_FEES", previous_fee,
       CASE WHEN previous_fee <> 0 THEN "AUDIT_FEES" / previous_fee - 1 END AS fee_change
FROM c WHERE NOT repeated
"""
