"""Removal of lines that repeat within or across documents, also with small changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmscope.llm.components import connected_components
from firmscope.llm.scratch import Scratch

#: Lines of a band that all its lines are compared with.
HEADS = 8
#: Smallest values that are kept of each line's hashes, and how many of them make a band each.
VALUES = 12
SINGLE_BANDS = 10
#: Bytes of a passage, and words of one.
PASSAGE_BYTES = 16
PASSAGE_WORDS = 3
#: Characters up to which a line is compared by its shingles, and from which on by its passages.
SHORT_LINE = 30
LONG_LINE = 24
#: Size in memory up to which a table is sent to every executor, and what a row takes besides its values.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 40


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, letters: int = 5, bands: int = 9, rows: int = 4) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)`` for each row, with one line kept of each group.

    Lines are equal if they are after lower-casing and white space; they are linked if their sets of
    ``letters``-long character shingles, one from each character on, have a Jaccard similarity of at
    least ``similarity``.  Of all lines connected by links, the one in the document with the smallest
    id, first in its text, stays.  Candidates share a band; each candidate is checked exactly.  Short lines share
    ``rows`` MinHash values of their shingles in one of ``bands`` bands, which finds 99 in 100 pairs at 0.8.
    Longer lines share a MinHash value of their passages, which are some words long: unrelated lines of a
    language share many shingles but few passages, so candidates do not multiply as the corpus grows.

    Blank lines stay and count as lines.  A null text stays null, with no lines.  Rows that repeat a
    ``doc_id`` are treated as one document whose line ``n`` is any of theirs.  Other columns are
    ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "fuzzy-lines")
    docs = docs.select("doc_id", "text")
    lines = _lines(docs)
    places = scratch.save(lines.select("doc_id", "number", "place", "line"), "places")
    links = similar_lines(_marked(lines, letters, bands, rows), lines, similarity, letters, scratch)
    groups = scratch.save(connected_components(links, scratch).withColumnsRenamed({"node": "line", "component": "group"}), "groups")

    distinct = places.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    grouped = distinct.join(_small(groups), "line", "left").select("line", "first", "last", F.coalesce("group", "line").alias("group"))
    grouped = scratch.save(grouped, "line-groups")
    keepers = grouped.groupBy("group").agg(F.min("first").alias("kept"), F.max("last").alias("last")).where("kept < last")
    repeated = scratch.save(grouped.select("line", "group").join(keepers, "group").select("line", "kept"), "repeated")
    gone = places.join(repeated, "line").where("place <> kept")
    gone = scratch.save(gone.groupBy("doc_id").agg(F.collect_set("number").alias("gone")), "gone")
    scratch.drop_all_but("gone")

    parts = F.split("text", "\n")
    none = F.array().cast("array<int>")
    marked = docs.join(_small(gone), "doc_id", "left").select("doc_id", "text", parts.alias("parts"), F.coalesce("gone", none).alias("gone"))
    stay = F.array_except(F.transform("parts", lambda _, i: i), F.col("gone"))
    text = F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(F.transform(stay, lambda i: F.get("parts", i)), "\n"))
    return marked.select("doc_id", text.alias("text"), F.coalesce(F.size("parts"), F.lit(0)).cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_removed"))


def _lines(docs: DataFrame) -> DataFrame:
    """Each line that is not blank, with a hash of its plain form, and its place as one number that
    sorts by document and line."""
    blank = F.lit(" \t\r")
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    lines = lines.where(F.ltrim("line", blank) != "")
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(11,0)") + F.col("number")
    lines = lines.select("doc_id", "number", place.cast("decimal(38,0)").alias("place"), F.lower(F.btrim("line", blank)).alias("plain"))
    return lines.withColumn("line", F.xxhash64("plain"))


def _marked(lines: DataFrame, letters: int, bands: int, rows: int) -> DataFrame:
    """``(line, kind, bands, value0, ...)``: the keys of each distinct line's bands, and the ``VALUES`` MinHash
    values behind them, for each kind of parts that the line is compared by.

    Kind 0 are runs of ``PASSAGE_WORDS`` words, for lines with words of usual length.  Kind 1 are runs of
    ``PASSAGE_BYTES`` bytes, for lines with few or long words, or none.  All other kinds are shingles, for
    short lines and those that repeat a few characters; each kind has hashes of its own and thus other bands.
    Limits overlap, so that every two similar lines have a kind in common.  Lines are marked where they are
    read and told apart afterwards, so texts are not shuffled."""
    size, words = F.octet_length("bytes"), F.size("words")
    in_kind = rows * (VALUES // rows)
    kinds = -(-bands * rows // in_kind)
    short = (F.char_length("plain") < SHORT_LINE) | (_repeats(F.substring("plain", 1, SHORT_LINE)) & _repeats(F.substring("plain", -SHORT_LINE, SHORT_LINE)))
    parts = [
        (0, (words >= PASSAGE_WORDS) & (size <= 14 * words) & (size >= LONG_LINE), words - (PASSAGE_WORDS - 1)),
        (1, (size >= LONG_LINE) & ((size >= 7 * words) | (size < 2 * LONG_LINE)), size - (PASSAGE_BYTES - 1)),
        *((2 + kind, F.col("short"), F.greatest(size - (letters - 1), F.lit(1))) for kind in range(kinds)),
    ]
    chosen = F.array_compact(F.array(*(F.when(fits, F.struct("line", F.lit(kind).alias("kind"), n.alias("n"))) for kind, fits, n in parts)))
    split = lines.select("line", F.col("plain").cast("binary").alias("bytes"), F.split("plain", " ").alias("words"), short.alias("short"))
    split = split.select("bytes", "words", F.inline(chosen))
    each = split.select("line", "kind", "bytes", "words", F.explode(F.sequence(F.lit(1), "n")).alias("at"))
    run = F.xxhash64(*(F.get("words", F.col("at") + (i - 1)) for i in range(PASSAGE_WORDS)))
    passage = F.xxhash64(F.substring("bytes", F.col("at"), F.lit(PASSAGE_BYTES)))
    shingle = F.xxhash64("kind", F.substring("bytes", F.col("at"), F.lit(letters)))
    hashed = each.select("line", "kind", F.when(F.col("kind") == 0, run).when(F.col("kind") == 1, passage).otherwise(shingle).alias("hash"))
    values = [f"value{i}" for i in range(VALUES)]
    least = hashed.groupBy("line", "kind").agg(*(F.min(_turned("hash", i)).alias(value) for i, value in enumerate(values)))

    single, joint = (F.array(*(_band(values, i, n) for i in range(0, end, n))) for n, end in ((1, SINGLE_BANDS), (rows, in_kind)))
    return least.select("line", "kind", F.when(F.col("kind") < 2, single).otherwise(joint).alias("bands"), *(F.hash(value).alias(value) for value in values))


def _band(values: list[str], first: int, n: int) -> Column:
    """The key of the band that ``n`` values from the ``first`` on make, and which ones these are."""
    key = F.xxhash64("kind", F.lit(first), *values[first:first + n])
    return F.struct(key.alias("band"), F.lit(first).alias("first"), F.lit(first + n).alias("end"))


def _repeats(text: Column) -> Column:
    """Whether five characters of ``text`` occur in it again, as they do in every part of a long line with few shingles."""
    return F.rlike(text, F.lit(r"(?s)(?=(.{5})).+\1"))


def _turned(name: str, i: int) -> Column:
    """The ``i``-th order of hashes.  Each starts at bits of its own, so that the smallest ones are independent."""
    bits, seed = (19 * i) % 64, (i + 1) * 0x9E3779B97F4A7C15 % (1 << 64) - (1 << 63)
    turned = F.shiftleft(name, bits).bitwiseOR(F.shiftrightunsigned(name, 64 - bits)) if bits else F.col(name)
    return turned.bitwiseXOR(F.lit(seed))


def shingle_hashes(text: Column, letters: int) -> Column:
    """Hashes of the ``letters`` characters from each character of a text on.  A shorter text is one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - letters, F.lit(0)) * 4 + 1, F.lit(4))

    def hashed(characters: Column) -> Column:
        return F.transform(starts, lambda at: F.xxhash64(F.substring(characters, at, F.lit(4 * letters))))

    # Characters of four bytes each are found by their place; as an element of an array the text is encoded only once.
    return F.get(F.transform(F.array(F.encode(text, "UTF-32")), hashed), F.lit(0))


def similar_lines(marked: DataFrame, lines: DataFrame, similarity: float, letters: int, scratch: Scratch) -> DataFrame:
    """Links ``(a, b)`` that connect all lines which share a band and are similar.

    In each band the lines are first compared with its ``HEADS`` smallest lines.  That covers small
    bands, and connects most of a large group of variants with a few comparisons a line.  Where a
    larger band then still has lines of several groups, links between those are looked for.
    Lines that agree in a single MinHash value are no candidates, which rules out most pairs inside the joins.
    """
    marked = scratch.save(marked, "marked")
    banded = marked.select("line", "kind", F.inline("bands"))
    shared = scratch.save(banded.groupBy("band").agg(F.count("*").alias("lines")).where("lines > 1"), "bands")
    members = scratch.save(banded.join(_small(shared), "band"), "members")
    members = scratch.save(members.join(marked.drop("bands"), ["line", "kind"]), "valued")
    scratch.drop("marked", "bands", "members")

    smallest = members.withColumn("rank", F.row_number().over(Window.partitionBy("band").orderBy("line"))).where(F.col("rank") <= HEADS)
    a, b = smallest.alias("a"), members.alias("b")
    agreeing = reduce(Column.__add__, ((F.col(f"a.value{i}") == F.col(f"b.value{i}")).cast("int") for i in range(VALUES)))
    near = (F.col("a.band") == F.col("b.band")) & (F.col("a.line") < F.col("b.line")) & (agreeing > 1)
    pairs = scratch.save(a.join(b, near).select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct(), "near-pairs")
    narrow = scratch.save(_narrow_bands(members.where(F.col("lines") > HEADS)), "narrow-bands")
    scratch.drop("valued")

    paired = scratch.save(pairs.select(F.explode(F.array("a", "b")).alias("line")).union(narrow.select("line")).distinct(), "paired")
    texts = lines.select("line", "plain").join(_small(paired), "line", "left_semi")
    texts = texts.groupBy("line").agg(F.first("plain").alias("plain"))
    texts = scratch.save(texts.withColumn("n", F.size(F.array_distinct(shingle_hashes(F.col("plain"), letters)))), "texts")
    links = scratch.save(_verified(pairs, texts, similarity, letters), "links")
    if narrow.isEmpty():
        return links
    groups = connected_components(links, scratch).withColumnsRenamed({"node": "line", "component": "group"})
    grouped = scratch.save(narrow.join(_small(groups), "line", "left").withColumn("group", F.coalesce("group", "line")), "grouped")
    several = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = scratch.save(grouped.join(several.select("band"), "band"), "rest")
    a, b = rest.alias("a"), rest.alias("b")
    apart = (F.col("a.band") == F.col("b.band")) & (F.col("a.group") < F.col("b.group"))
    between = a.join(b, apart).select(F.least("a.line", "b.line").alias("a"), F.greatest("a.line", "b.line").alias("b")).distinct()
    between = scratch.save(between.join(pairs, ["a", "b"], "left_anti"), "far-pairs")
    return links.union(_verified(between, texts, similarity, letters))


def _narrow_bands(members: DataFrame) -> DataFrame:
    """``(line, band)`` for lines that share another value besides their band's own, so that unrelated lines
    of a large band do not meet."""
    others = F.array_compact(F.array(*(
        F.when((F.lit(i) < F.col("first")) | (F.lit(i) >= F.col("end")), F.xxhash64("band", F.lit(i), f"value{i}")) for i in range(VALUES))))
    narrow = members.select("line", F.explode(others).alias("band"))
    return narrow.join(narrow.groupBy("band").count().where("count > 1").select("band"), "band").select("line", "band")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float, letters: int) -> DataFrame:
    """The ``pairs(a, b)`` whose lines are similar.  Their numbers of shingles rule out most others."""
    sizes = texts.select("line", "n")
    left, right = (_small(sizes.select(F.col("line").alias(side), F.col("n").alias(f"n_{side}"))) for side in "ab")
    pairs = pairs.join(left, "a").join(right, "b").where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
    left, right = (_small(texts.select(F.col("line").alias(side), F.col("plain").alias(f"text_{side}"))) for side in "ab")
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect(*(shingle_hashes(F.col(f"text_{side}"), letters) for side in "ab")))
    both = both.select("a", "b", common.alias("common"), (F.col("n_a") + F.col("n_b")).alias("together"))
    return both.where(F.col("common") >= similarity * (F.col("together") - F.col("common"))).select("a", "b")


def _small(table: DataFrame) -> DataFrame:
    """Ask for a broadcast if the table's values are small enough together; else the planner decides."""
    sizes = {"string": F.octet_length, "array<int>": lambda c: 4 * F.size(c)}
    row = sum((F.coalesce(sizes[kind](F.col(c)), F.lit(0)) if kind in sizes else F.lit(8) for c, kind in table.dtypes), F.lit(ROW_BYTES))
    return F.broadcast(table) if (table.agg(F.sum(row.cast("long"))).first()[0] or 0) <= BROADCAST_BYTES else table
