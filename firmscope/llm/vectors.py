"""Near-duplicate embeddings: all pairs above a cosine, by blocks of the rotated vectors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.components import connected_components
from firmscope.llm.grouped import by_tile, spanning_links, split_hot_groups, whole_tiles
from firmscope.llm.scratch import Scratch

TILE_ROWS = 2048
#: Vectors are split into this many blocks of dimensions, and located by the first few of each.
BLOCKS = 4
LOCATED = 2
#: Width of a cell as a multiple of the distance that a close pair may have in its block.
CELL = 3.0
#: Room for rounding when distances are held against a budget before the exact check.
MARGIN = 1e-9


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads every direction over all blocks."""
    q, r = np.linalg.qr(np.random.default_rng(17).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).round().astype(int)
    return [slice(int(a), int(b)) for a, b in zip(edges, edges[1:])]


def close_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors(vec_id, label, embedding)``.

    Two vectors are linked if they have the same label and a cosine of at least ``cosine`` in double
    precision.  ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable over links, and ``kept`` marks that vector.

    Unit vectors with that cosine have a squared distance of at most ``2 - 2 * cosine``.  Rotated and
    split into blocks, at least one block has no more than its proportional share of it, so each
    block is range-joined on its own with that budget: vectors are placed in cells, and also visit
    those neighbouring cells that a partner could be in.  Pairs within the budget of a block are
    checked exactly, and counted in the first block that has them.

    Equal vectors are one row with a weight from the start.  Vectors that are null, zero, or hold a
    null or a number that isn't finite link with nothing, as do those without a label; vectors of
    different lengths are never compared.  Rows that repeat a ``vec_id`` count as vectors of their
    own for links.  Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "vectors")
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    whole = F.coalesce(usable, F.lit(False))
    distinct = vectors.where(whole).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
    distinct = scratch.save(distinct, "distinct")
    found = scratch.save(_linked(distinct, cosine, scratch), "found")
    links = found.where("b is not null").select("a", "b")
    groups = scratch.save(connected_components(links, scratch), "components")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    known = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "node").alias("component"))
    joined = vectors.withColumn("whole", whole).join(known.withColumn("whole", F.lit(True)), ["label", "embedding", "whole"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _linked(distinct: DataFrame, cosine: float, scratch: Scratch) -> DataFrame:
    """Rows ``(a, b, n)``: links that connect what is linked (``n`` null), and link counts (``b`` null)."""
    budget = 2 - 2 * cosine

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                yield _cells(rows, int(size), budget)

    placed = distinct.mapInPandas(place, "node long, weight long, unit array<double>, label long, block int, cell string, guest boolean")
    rows = placed.withColumn("key", F.xxhash64("label", F.size("unit"), "block", "cell"))
    tiles = by_tile(split_hot_groups(rows, "key", "node", TILE_ROWS, scratch).select("tile", "half", "block", "guest", "node", "weight", "unit"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            for _, tile in batch.groupby("tile", sort=False):
                if len(tile) > 1:
                    yield _compare(tile, cosine, budget)

    return tiles.mapInPandas(compare, "a long, b long, n long")


def _cells(rows: pd.DataFrame, size: int, budget: float) -> pd.DataFrame:
    """Each vector's own cell in every block, and the later ones among the cells it has to visit."""
    vectors = np.array(rows["embedding"].tolist(), np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ _rotation(size)
    parts = []
    for block, dims in enumerate(_blocks(size)):
        reach = np.sqrt(budget * (dims.stop - dims.start) / size) + MARGIN
        located = turned[:, dims][:, :LOCATED] / (CELL * reach)
        home = np.floor(located).astype(np.int64)
        for step in product((-1, 0, 1), repeat=home.shape[1]):
            if step < (0,) * len(step):
                continue
            gap = np.where(np.array(step) > 0, home + 1 - located, np.where(np.array(step) < 0, located - home, 0))
            near = (gap ** 2).sum(axis=1) <= (1 / CELL) ** 2 + MARGIN
            cells = [",".join(map(str, cell)) for cell in (home[near] + step).tolist()]
            some = rows[near]
            parts.append(pd.DataFrame({
                "node": some["node"], "weight": some["weight"], "unit": list(unit[near]), "label": some["label"],
                "block": block, "cell": cells, "guest": any(step),
            }))
    return pd.concat(parts, ignore_index=True)


def _compare(tile: pd.DataFrame, cosine: float, budget: float) -> pd.DataFrame:
    """Exact links of one tile: between rows at home in the cell, and between those and guests."""
    unit = np.array(tile["unit"].tolist())
    node, weight, half, guest = (tile[c].to_numpy() for c in ("node", "weight", "half", "guest"))
    size, block = unit.shape[1], int(tile["block"].iloc[0])
    turned, blocks = unit @ _rotation(size), _blocks(size)
    own = turned[:, blocks[block]]
    norm = (own ** 2).sum(axis=1)
    share = [budget * (dims.stop - dims.start) / size + MARGIN for dims in blocks]
    counts, links = np.zeros(len(tile), np.int64), []
    for part in range(0, len(tile), 512):
        left = np.arange(part, min(part + 512, len(tile)))
        left = left[~guest[left]]
        i, j = np.nonzero(norm[left][:, None] + norm[None, :] - 2 * own[left] @ own.T <= share[block] + MARGIN)
        i = left[i]
        once = np.where(guest[j], True, i < j) & ((half[i] < 0) | (half[i] != half[j])) & (node[i] != node[j])
        i, j = i[once], j[once]
        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
        i, j = i[near], j[near]
        for earlier in range(block):
            gap = turned[i][:, blocks[earlier]] - turned[j][:, blocks[earlier]]
            later = (gap ** 2).sum(axis=1) > share[earlier]
            i, j = i[later], j[later]
        np.add.at(counts, i, weight[j])
        np.add.at(counts, j, weight[i])
        links.append(spanning_links(node[i], node[j]))
    a, b = spanning_links(*(np.concatenate(ends) for ends in zip(*links)))
    some = counts > 0
    return pd.DataFrame({
        "a": np.concatenate([a, node[some]]),
        "b": pd.Series([*b.tolist(), *[None] * int(some.sum())], dtype="Int64"),
        "n": pd.Series([*[None] * len(a), *counts[some].tolist()], dtype="Int64"),
    })
