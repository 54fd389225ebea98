"""Seeded exact-size sampling and a value-disjoint train/test split.

Rows are ordered by a seeded 64-bit hash of their values, then by ``row_id``; the first
``round(f * n)`` rows in that order form the sample.  The hash depends on values only, so the same
seed picks the same rows however the input is partitioned or ordered, and exact copies are
interchangeable.  Nothing is sorted: counts per range of hashes narrow down the cut-off in a few
passes, and a filter does the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmscope.session import work_path

#: Bits by which each pass narrows the range of the value looked for.
PASSES = (16, 24, 24)


def _hash_input(df: DataFrame, c: str) -> Column:
    # Adding 0.0 turns -0.0 into 0.0, so values that compare equal hash equal.
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return F.col(c) + F.lit(0.0)
    return F.col(c)


def sample_size(n: int, fraction: float) -> int:
    """round(fraction * n) with halves rounded up."""
    return int(math.floor(fraction * n + 0.5))


def kth_smallest(df: DataFrame, key: str, k: int) -> tuple[int, int, int]:
    """``(value, below, equal)``: the ``k``-th smallest (from 1) of a column of longs, with how many
    rows lie below it and at it.

    A pass counts rows by the leading bits that are still open.  Later passes only count the rows that
    share all bits found so far."""
    prefix, below, open_bits = None, 0, 64
    for bits in PASSES:
        rows = df if prefix is None else df.where(F.shiftright(key, open_bits) == prefix)
        open_bits -= bits
        counts = rows.groupBy(F.shiftright(key, open_bits).alias("part")).count().orderBy("part").collect()
        for row in counts:
            if below + row["count"] >= k:
                prefix, equal = row["part"], row["count"]
                break
            below += row["count"]
    return prefix, below, equal


@dataclass
class Cut:
    """The rows of a sample: hashes below ``hash``, and those at it with a ``row_id`` up to ``last``."""

    hash: int
    last: int | None
    splits_equal_rows: bool

    def holds(self, row_id: str) -> Column:
        at = F.col("_h") == self.hash
        return (F.col("_h") < self.hash) | (at if self.last is None else at & (F.col(row_id) <= self.last))


def _hashed(df: DataFrame, value_cols: Sequence[str], seed: int) -> DataFrame:
    return df.withColumn("_h", F.xxhash64(F.lit(seed), *[_hash_input(df, c) for c in value_cols]))


def _cut(hashed: DataFrame, fraction: float, row_id: str) -> Cut | None:
    k = sample_size(hashed.count(), fraction)
    if k == 0:
        return None
    value, below, equal = kth_smallest(hashed.select("_h"), "_h", k)
    if below + equal == k:
        return Cut(value, None, False)
    ids = hashed.where(F.col("_h") == value).select(F.col(row_id).cast("long").alias(row_id))
    return Cut(value, kth_smallest(ids, row_id, k - below)[0], True)


def sample_fraction(df: DataFrame, fraction: float, seed: int, value_cols: Sequence[str],
                    row_id: str = "row_id") -> DataFrame:
    """Exactly round(fraction * n) rows without replacement; ``row_id`` is a unique whole number.

    Finding the cut-off takes several passes, so ``df`` is computed once and written with its hashes.
    Leave out columns that the sample does not need."""
    path = work_path(df.sparkSession, "hashed_rows")
    hashed = _hashed(df, value_cols, seed)
    hashed.write.mode("errorifexists").parquet(path)
    hashed = df.sparkSession.read.schema(hashed.schema).parquet(path)
    cut = _cut(hashed, fraction, row_id)
    return hashed.where(cut.holds(row_id) if cut else F.lit(False)).drop("_h")


def train_test_split(df: DataFrame, fraction: float, seed: int, value_cols: Sequence[str],
                     row_id: str = "row_id", split_col: str = "split") -> DataFrame:
    """Label rows 'train' (the seeded sample) or 'test' (the rest, minus any
    row equal in ``value_cols`` to a training row, NULLs equal).

    Equal rows have equal hashes, so only rows at the cut-off can fall on both sides; those are
    compared with the training rows there instead of an anti-join over all rows."""
    hashed = _hashed(df, value_cols, seed)
    cut = _cut(hashed, fraction, row_id)
    if cut is None:
        return df.withColumn(split_col, F.lit("test"))
    out = hashed.withColumn(split_col, F.when(cut.holds(row_id), "train").otherwise("test"))
    if cut.splits_equal_rows:
        at_cut = hashed.where((F.col("_h") == cut.hash) & cut.holds(row_id)).select(*value_cols).distinct().collect()
        same = F.lit(False)
        for row in at_cut:
            equal = F.lit(True)
            for c in value_cols:
                equal = equal & F.col(c).eqNullSafe(F.lit(row[c]).cast(df.schema[c].dataType))
            same = same | equal
        out = out.filter((F.col(split_col) == "train") | ~same)
    return out.drop("_h")
