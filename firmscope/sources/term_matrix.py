"""Write long document-term counts as a wide, zero-filled CSV.

Each line is built on the executors from the document's sparse counts, with the
zeros between two of them as one repeated text, so the work grows with the terms
that occur and no dense matrix is ever assembled in one place.  Terms get a column index from
a distributed rank over the sorted vocabulary.  Term columns are named
``t_<term>``: terms are lower-cased, so the names stay distinct even where
column names ignore case, and cannot collide with the value column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.operators.ranking import rank_within


def zero_filled(counts: str, size: int) -> list[Column]:
    """Parts that joined by commas are ``size`` cells: the values of the array column ``counts`` of
    ``(key, value)``, sorted by key, each at its key from 0, and zeros in all other cells."""
    def key(i: Column) -> Column:
        return F.coalesce(F.get(counts, i)["key"], F.lit(-1)).cast("int")

    filled = F.transform(counts, lambda cell, i: F.concat(
        F.repeat(F.lit("0,"), cell["key"].cast("int") - key(i - 1) - 1), F.coalesce(cell["value"], F.lit(0)).cast("string")))
    rest = F.lit(size - 1) - key(F.size(counts) - 1)
    return [filled, F.when(rest > 0, F.concat(F.repeat(F.lit("0,"), rest - 1), F.lit("0")))]


def write_wide_term_matrix(long: DataFrame, vocabulary: DataFrame, docs: DataFrame, path: str,
                           id_col: str, value_col: str) -> None:
    """``long``: (id, term, n); ``vocabulary``: (term); ``docs``: (id, value).
    Writes text part files whose concatenation is one CSV with a header."""
    index = rank_within(vocabulary.select("term"), [], [F.col("term").asc()]).select(
        "term", F.col("_rank").alias("idx"))
    v = index.count()
    sparse = long.join(index, "term").groupBy(id_col).agg(
        F.sort_array(F.map_entries(F.map_from_entries(F.collect_list(F.struct("idx", "n"))))).alias("counts"))
    # The sparse rows are sorted; dense lines are built afterwards, in the task that writes them.
    rows = docs.join(sparse, id_col, "left").orderBy(F.col(id_col).cast("string"))
    value = F.col(value_col).cast("string")
    if v > 0:
        value = F.concat_ws(",", *zero_filled("counts", v), value)
    names = F.transform(F.sort_array(F.collect_list(F.struct("idx", "term"))),
                        lambda x: F.concat(F.lit("t_"), x["term"]))
    header = index.agg(F.array_join(F.concat(names, F.array(F.lit(value_col))), ",").alias("value"))
    header.union(rows.select(value.alias("value"))).write.mode("overwrite").text(path)
