"""Exact removal of byte strings that occur earlier in the corpus, with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmscope.llm.grouped import by_tile, split_hot_groups, whole_tiles
from firmscope.llm.scratch import Scratch
from firmscope.operators.relational import broadcast_if_small

#: Bytes of the anchor that is picked in every string.
ANCHOR = 32
#: String starts that are looked at together; a longer text is read in parts.
PART = 1 << 20
#: Contexts of one anchor that a task compares at a time.
TILE_ROWS = 4096
#: Places to compare that are few enough to send to every executor.
BROADCAST_PLACES = 2_000_000
#: Size up to which the table of removed ranges is sent to every executor.
BROADCAST_BYTES = 32 << 20
#: Share of all repeated places from which on an anchor's rows are spread over all tasks.
HOT_SHARE = 0.001
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(23).integers(0, 1 << 64, 256, np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base)])


class Anchors:
    """Picks an anchor in every string of ``length`` bytes, from nothing but those bytes.

    The anchor is the ``ANCHOR``-byte substring with the smallest hash, so equal strings have equal
    anchors at equal offsets wherever they stand.  Neighbouring strings mostly share theirs.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        size = PART + length
        self.power, self.inverse = _powers(BASE, size), _powers(BASE_INVERSE, size)

    def find(self, text: bytes) -> np.ndarray:
        """Rows ``(anchor hash, context hash, start, end)``: strings that start in ``[start, end)``
        share an anchor, and their context is all bytes they cover."""
        parts = [self._find(text[at:at + PART + self.length - 1], at) for at in range(0, max(0, len(text) - self.length + 1), PART)]
        return np.concatenate([np.zeros((0, 4), np.int64), *parts])

    def _find(self, text: bytes, offset: int) -> np.ndarray:
        codes = BYTE_CODES[np.frombuffer(text, np.uint8)]
        sums = np.cumsum(np.r_[np.uint64(0), codes * self.power[:len(codes)]], dtype=np.uint64)
        hashes = self._hash(sums, np.arange(len(codes) - ANCHOR + 1), ANCHOR)
        place, low, span, width = np.arange(len(hashes), dtype=np.int32), hashes, 1, self.length - ANCHOR + 1
        while span < width:
            step = min(span, width - span)
            later = low[step:] < low[:-step]
            place, low = np.where(later, place[step:], place[:-step]), np.where(later, low[step:], low[:-step])
            span += step
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        ends = np.r_[starts[1:], len(place)]
        contexts = self._hash(sums, starts, ends - starts + self.length - 1)
        return np.stack([hashes[place[starts]].view(np.int64), contexts.view(np.int64), starts + offset, ends + offset], axis=1)

    def _hash(self, sums, starts, sizes) -> np.ndarray:
        keys = (sums[starts + sizes] - sums[starts]) * self.inverse[starts]
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return keys ^ (keys >> np.uint64(32))


def suffix_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix by its first ``depth`` bytes; equal ranks share all of them.

    Suffixes are sorted by eight bytes, and then refined: those still tied are sorted by the rank of
    the suffix as many bytes further on as the ranks cover already, so the depth doubles each time.
    """
    n = len(text)
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    rank = np.empty(n + depth, np.int64)
    rank[n:] = -1
    first = np.r_[True, key[order[1:]] != key[order[:-1]]][:n]
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    known = 8
    while known < depth:
        step = min(known, depth - known)
        tied = np.flatnonzero(~(first & np.r_[first[1:], True]))
        some = order[tied]
        further = rank[some + step]
        resorted = np.lexsort((further, rank[some]))
        some, further = some[resorted], further[resorted]
        order[tied] = some
        new = np.r_[True, (rank[some[1:]] != rank[some[:-1]]) | (further[1:] != further[:-1])][:len(some)]
        rank[some] = np.maximum.accumulate(np.where(new, tied, 0))
        first[tied] = new
        known += step
    return rank[:n]


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` for each row: its UTF-8 bytes without those
    that a string of ``length`` bytes covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one; overlaps count, and all
    strings are judged on the input.  ``n_spans`` counts maximal removed ranges.

    Every string has an anchor that depends on its bytes only, so equal strings meet under theirs.
    Anchors that occur once are done with.  If all bytes around an anchor are equal to those around
    an earlier one, its strings are all repeats.  What is left are the places where shared passages
    begin and end: their contexts are sharded by anchor, and suffix arrays over a shard show which
    strings in it are equal.  Anchors with very many different contexts are split into several
    shards such that any two contexts share one.

    A null text is empty.  Rows that repeat a ``doc_id`` are treated as copies of one another's
    positions, so keep ids unique.  Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    docs = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"))

    def anchor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors(length)
        for batch in batches:
            found = [anchors.find(text) for text in batch["bytes"]]
            rows = np.concatenate([np.zeros((0, 4), np.int64), *found])
            out = pd.DataFrame(rows, columns=["anchor", "context", "start", "end"])
            yield out.assign(doc_id=np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]))

    anchors = docs.where("doc_id is not null").mapInPandas(anchor, "anchor long, context long, start long, end long, doc_id long")
    repeated = scratch.save(anchors.groupBy("anchor").count().where("count > 1"), "repeated")
    hot = F.col("count") > F.lit((repeated.agg(F.sum("count")).first()[0] or 0) * HOT_SHARE)
    hot = scratch.save(repeated.where(hot).select("anchor"), "hot-anchors")
    places = _with_anchors(anchors, repeated, hot).select("anchor", "context", F.struct("doc_id", "start", "end").alias("place"))
    places = scratch.save(places, "places")
    firsts = scratch.save(places.groupBy("anchor", "context").agg(F.min("place").alias("first"), F.count("*").alias("n")), "firsts")
    copies = places.join(firsts.where("n > 1").select("anchor", "context", "first"), ["anchor", "context"]).where("place > first")
    copies = scratch.save(copies.select("place.*"), "copies")
    scratch.drop("repeated", "places")

    several = firsts.groupBy("anchor").agg(F.min("context").alias("low"), F.max("context").alias("high")).where("low < high")
    open_places = _with_anchors(firsts.select("anchor", "first.*"), several, hot).select("anchor", "doc_id", "start", "end")
    open_places = scratch.save(open_places, "open")
    scratch.drop("firsts", "hot-anchors")
    partial = scratch.save(_equal_strings(docs, open_places, length, scratch), "partial")
    scratch.drop("open", "contexts", "hot-keys")
    spans = _joined_ranges(copies.union(partial), length)
    removed = scratch.save(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "removed")
    scratch.drop("copies", "partial")
    joined = docs.join(broadcast_if_small(removed, BROADCAST_BYTES), "doc_id", "left")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_without(text, ranges, length) for text, ranges in zip(batch["bytes"], batch["ranges"])]
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"]).assign(doc_id=batch["doc_id"].to_numpy())

    return joined.mapInPandas(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def _joined_ranges(ranges: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, end)`` with one row for all ranges whose strings cover an unbroken run of bytes.

    A repeated passage has an anchor every few dozen bytes and so as many ranges."""
    order = Window.partitionBy("doc_id").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("start") >= reached + length)
    marked = ranges.withColumn("first", F.when(apart, F.col("start")))
    first = F.max("first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.withColumn("first", first).groupBy("doc_id", F.col("first").alias("start")).agg(F.max("end").alias("end"))


def _with_anchors(rows: DataFrame, wanted: DataFrame, hot: DataFrame) -> DataFrame:
    """``rows`` whose ``anchor`` is in ``wanted``.

    Anchors in ``hot``, of which there are at most ``1 / HOT_SHARE``, are looked up in a broadcast
    table.  Their rows then meet the other anchors under a random second key, which matches none, so
    no task reads all rows of one.
    """
    found = wanted.select("anchor", F.lit(True).alias("_found"))
    large = hot.join(found, "anchor", "left").select("anchor", F.coalesce("_found", F.lit(False)).alias("_large"))
    spread = F.when(F.col("_large").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 20)))
    # The second key of the others is always 0, but a constant would not count as a join key.
    small = found.select("anchor", F.col("anchor").bitwiseAND(F.lit(0)).alias("_spread"), F.col("_found").alias("_small"))
    spread_rows = rows.join(F.broadcast(large), "anchor", "left").withColumn("_spread", spread.cast("long"))
    return spread_rows.join(small, ["anchor", "_spread"], "left").where("_large or _small").select(rows.columns)


def _equal_strings(docs: DataFrame, places: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """``(doc_id, start, end)``: strings at ``places`` that start earlier at another of them."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("places"))
    wanted = F.broadcast(wanted) if places.count() <= BROADCAST_PLACES else wanted
    each = docs.join(wanted, "doc_id").select("doc_id", "bytes", F.explode("places").alias("at")).select("doc_id", "at.*", "bytes")
    context = F.substring("bytes", F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int") + length - 1)
    rows = scratch.save(each.select("anchor", F.xxhash64("doc_id", "start").alias("member"), "doc_id", "start", context.alias("bytes")), "contexts")
    tiles = by_tile(split_hot_groups(rows, "anchor", "member", TILE_ROWS, scratch).select("tile", "doc_id", "start", "bytes"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_tiles(batches):
            sizes = batch["bytes"].map(len).to_numpy()
            rank = suffix_ranks(np.frombuffer(b"".join(batch["bytes"]), np.uint8), length)
            row = np.repeat(np.arange(len(batch)), sizes)
            inside = np.arange(len(rank)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            whole = inside <= sizes[row] - length
            rank, row, start = rank[whole], row[whole], batch["start"].to_numpy()[row[whole]] + inside[whole]
            doc = batch["doc_id"].to_numpy()[row]
            order = np.lexsort((start, doc, rank))
            same = rank[order[1:]] == rank[order[:-1]]
            moved = (doc[order[1:]] != doc[order[:-1]]) | (start[order[1:]] != start[order[:-1]])
            again = _after_first(same, moved)
            some = order[1:][again]
            out = pd.DataFrame({"doc_id": doc[some], "start": start[some]}).drop_duplicates().sort_values(["doc_id", "start"], ignore_index=True)
            run = ((out["doc_id"].diff() != 0) | (out["start"].diff() != 1)).cumsum()
            merged = out.groupby(run).agg(doc_id=("doc_id", "first"), start=("start", "first"), end=("start", "last"))
            yield merged.assign(end=merged["end"] + 1)

    return tiles.mapInPandas(compare, "doc_id long, start long, end long")


def _after_first(same: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Which neighbours in a sorted list are equal to an element that stands at an earlier place.

    A context can be in a batch twice, as a hot anchor's shards overlap; that is no repeat.
    """
    steps = np.cumsum(moved & same)
    begin = np.maximum.accumulate(np.where(~same, np.arange(1, len(same) + 1), 0))
    base = np.r_[0, steps][begin]
    return same & (steps - base > 0)


def _without(text: bytes, ranges, length: int) -> tuple[bytes, int, int, int]:
    if ranges is None or not len(ranges):
        return text, len(text), 0, 0
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, [r["start"] for r in ranges], 1)
    np.add.at(change, [r["end"] + length - 1 for r in ranges], -1)
    gone = np.cumsum(change)[:-1] > 0
    spans = int((gone & ~np.r_[False, gone[:-1]]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans
