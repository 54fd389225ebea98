"""Work on groups of rows inside sorted partitions, with hot groups split first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch


def split_hot_groups(rows: DataFrame, key: str, member: str, size: int, scratch: Scratch) -> DataFrame:
    """``rows`` with ``tile`` and ``half``: every two members of a key share exactly one tile in
    which they are to be compared.

    A key of up to ``size`` rows is one tile.  A larger one is dealt by a hash of ``member`` into
    slots of about ``size`` rows, and each pair of slots is a tile of its own; ``half`` then says
    which of the two slots a row is from, and only rows of different halves are compared there
    (-1: compare all).  Sizes are counted by a partial aggregate, so no group is gathered to
    measure it.
    """
    hot = rows.groupBy(key).count().where(F.col("count") > size)
    hot = scratch.save(hot.select(key, F.ceil(F.col("count") / size).cast("int").alias("slots")), "hot-keys")
    slots = F.coalesce("slots", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("slots", slots)
    dealt = dealt.withColumn("slot", F.pmod(F.xxhash64(member), F.col("slots")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    low, high = F.least("slot", "other"), F.greatest("slot", "other")
    tile = F.when(F.col("slots") == 1, F.col(key)).otherwise(F.xxhash64(key, low, high))
    half = F.when(low == high, -1).when(F.col("slot") == low, 0).otherwise(1)
    return dealt.select("*", tile.alias("tile"), half.cast("int").alias("half")).drop("slots", "slot", "other")


def by_tile(rows: DataFrame) -> DataFrame:
    """Rows of a tile next to each other in one partition."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pd.DataFrame], column: str = "tile") -> Iterator[pd.DataFrame]:
    """Regroup the batches of a sorted partition so that no tile is cut between two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[column].to_numpy()
        if held and held[-1][column].iloc[-1] == keys[-1]:
            held.append(batch)
            continue
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut or held:
            yield pd.concat([*held, batch.iloc[:cut]], ignore_index=True)
        held = [batch.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link a node that connect the same nodes as the links ``a``-``b`` do."""
    if not len(a):
        return a, b
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]
