"""Near-duplicate documents by 64-bit SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.components import connected_components
from firmscope.llm.grouped import by_tile, spanning_links, split_hot_groups, whole_tiles
from firmscope.llm.scratch import Scratch

BITS = 64
TILE_ROWS = 4096
#: Groups up to this size are compared all at once by shifting the sorted column against itself.
SHIFTED = 32


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of a text: each bit is the majority of that bit over all shingle hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A shingle is
    ``shingle`` consecutive words joined by one space, repeats included; a shorter text is one
    shingle, and a text without words (or null) has fingerprint 0.  The hash is XXH64, seed 42.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, bits)`` for each row; ``bits`` is the fingerprint as a signed long."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([simhash(text, shingle) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(compute, "doc_id long, bits long")


def fingerprint_components(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, bits, component_id)``: documents whose fingerprints differ in at most ``max_bits``
    bits are linked, and ``component_id`` is the smallest id reachable over links.

    Equal fingerprints are one node, so a group of copies costs one row from there on.  The 64 bits
    are split into ``max_bits + 2`` blocks; two fingerprints within ``max_bits`` bits share at least
    two whole blocks, so each pair of blocks is a join key.  Fingerprints that share a key are
    compared exactly, and a task passes on only as many links as are needed to connect them.

    A null text counts as a text without words; those all have fingerprint 0 and are linked like any
    other equal fingerprints.  An empty table gives an empty result; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    marked = scratch.save(fingerprints(docs, shingle), "documents")
    nodes = scratch.save(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "nodes")
    links = scratch.save(close_fingerprints(nodes, max_bits, scratch), "links")
    groups = scratch.save(connected_components(links, scratch), "components")
    labelled = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(labelled, "bits").select("doc_id", "bits", "component_id")


def close_fingerprints(nodes: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Links ``(a, b)`` that connect all ``nodes(node, bits)`` within ``max_bits`` bits of each other."""
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(mask)) for i, mask in enumerate(_block_pairs(max_bits))))
    rows = nodes.where("node is not null").select("node", "bits", F.explode(keys).alias("key"))
    tiles = by_tile(split_hot_groups(rows, "key", "node", TILE_ROWS, scratch).select("tile", "half", "node", "bits"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            a, b = _close_pairs(*(batch[c].to_numpy() for c in ("tile", "half", "node")), batch["bits"].to_numpy().view(np.uint64), max_bits)
            yield pd.DataFrame({"a": a, "b": b})

    return tiles.mapInPandas(compare, "a long, b long").distinct()


def _block_pairs(max_bits: int) -> list[Column]:
    """A mask for every pair of the ``max_bits + 2`` blocks."""
    edges = np.linspace(0, BITS, max_bits + 3).round().astype(int)
    blocks = [((1 << int(high)) - 1) ^ ((1 << int(low)) - 1) for low, high in zip(edges, edges[1:])]
    return [F.lit(int(np.uint64(x | y).astype(np.int64))) for x, y in combinations(blocks, 2)]


def _close_pairs(tile, half, node, bits, max_bits) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
    sizes = np.diff(np.r_[starts, len(tile)])
    found_a, found_b = [], []
    small = np.repeat((sizes > 1) & (sizes <= SHIFTED), sizes)
    t, n, x = tile[small], node[small], bits[small]
    for shift in range(1, min(SHIFTED, len(t))):
        near = (t[shift:] == t[:-shift]) & (np.bitwise_count(x[shift:] ^ x[:-shift]) <= max_bits)
        found_a.append(n[shift:][near])
        found_b.append(n[:-shift][near])
    for start, size in zip(starts[sizes > SHIFTED], sizes[sizes > SHIFTED]):
        own = slice(start, start + size)
        h, n, x = half[own], node[own], bits[own]
        right = np.flatnonzero(h != 0)
        for part in range(0, size, 256):
            left = np.arange(part, min(part + 256, size))
            left = left[h[left] != 1]
            i, j = np.nonzero(np.bitwise_count(x[left][:, None] ^ x[right][None, :]) <= max_bits)
            a, b = spanning_links(n[left[i]], n[right[j]])
            found_a.append(a)
            found_b.append(b)
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return spanning_links(np.concatenate(found_a), np.concatenate(found_b))
