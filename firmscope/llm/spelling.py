"""Spelling variants: which frequent words are one edit apart, and which of them is the usual form.

The vocabulary is searched through suffix ranks.  One index reads words from their ends, its mirror
image from their beginnings; together they form a bidirectional FM-index.  A word with one edit
still has one half unchanged, so each half is matched exactly and extended across the other with one
error: rightwards from the first half, leftwards from the second.  Words are dealt to indexes by
their halves, so a word is only looked up where one of its halves occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in one index on average, and words with one half in common before they are split.
INDEX_WORDS = 60_000
HOT_WORDS = 20_000
#: Searches that run side by side; bounds memory, not results.
SEARCHES = 20_000
#: Letters from which on searches in one state are merged, as only very long words repeat states.
LONG = 64
END, BEGIN = 0, 1


def words_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each run of Latin letters in ``text``, with A to Z lower-cased."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return words.select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def code_points(words: Sequence[str]) -> np.ndarray:
    """The letters of all words in a row, as numbers above the signs for begin and end."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) + 2


def sizes(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words))


class SuffixIndex:
    """Suffix ranks over distinct words, each delimited by a begin and an end sign.

    The suffixes that start with some string have neighbouring ranks.  ``step`` maps such an interval
    to that of the string with one more letter in front: ``keys`` holds each suffix's preceding
    letter and its rank as one number, in order, so a step is two binary searches.
    """

    def __init__(self, words: Sequence[str]) -> None:
        size = sizes(words) + 2
        starts = np.cumsum(size) - size
        text = np.full(size.sum(), -1, np.int64)
        text[starts], text[starts + size - 1] = BEGIN, END
        text[text < 0] = code_points(words)
        places, after = np.arange(len(text)), np.repeat(starts + size, size)
        rank, reach = text, 1
        while reach < size.max():
            follows = np.where(places + reach < after, rank[np.minimum(places + reach, len(text) - 1)] + 1, 0)
            rank = np.unique(rank * (max(rank.max(), len(text)) + 2) + follows, return_inverse=True)[1]
            reach *= 2
        order = np.argsort(rank, kind="stable")
        self.size, self.words = len(text), len(words)
        self.before = np.where(text[order] == BEGIN, END, text[order - 1])
        by_letter = np.argsort(self.before, kind="stable")
        self.keys = self.before[by_letter] * self.size + by_letter
        self.letters = np.setdiff1d(text, [BEGIN, END])
        self.word = np.searchsorted(starts, order, side="right") - 1

    def step(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.keys, letter * self.size + low), np.searchsorted(self.keys, letter * self.size + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(interval, letter)`` for each letter that may stand before an interval's suffixes."""
        wide = high - low > len(self.letters)
        every, few = np.flatnonzero(wide), np.flatnonzero(~wide)
        count = (high - low)[few]
        place = np.repeat(low[few] - np.cumsum(count) + count, count) + np.arange(count.sum())
        seen = np.unique((np.repeat(few, count) << 32) | self.before[place])
        seen = seen[(seen & 0xFFFFFFFF) > BEGIN]
        return np.append(np.repeat(every, len(self.letters)), seen >> 32), np.append(np.tile(self.letters, len(every)), seen & 0xFFFFFFFF)


def one_edit_before(index: SuffixIndex, words: Sequence[str], half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(query, found)``: words of the index that end as ``words`` do from letter ``half`` on and
    differ by one edit before it.  A pair may come more than once.

    A search is a column: its query, how many letters are still to match, and its interval.
    """
    lengths = sizes(words)
    letters, starts = code_points(words), np.cumsum(lengths) - lengths
    exact = np.stack([np.arange(len(words)), lengths, np.zeros_like(lengths), np.full_like(lengths, index.words)])
    edited = exact[:, :0]
    found = []

    def with_error(search: np.ndarray) -> np.ndarray:
        query, left, low, high = search
        which, letter = index.letters_before(low, high)
        new = np.stack([query[which], left[which], *index.step(letter, low[which], high[which])])
        own = letters[np.maximum(starts[new[0]] + new[1] - 1, 0)]
        swapped = new[:, (new[1] > 0) & (letter != own)]
        return np.concatenate([new, swapped - [[0], [1], [0], [0]], (search - [[0], [1], [0], [0]])[:, left > 0]], axis=1)

    def onward(search: np.ndarray) -> np.ndarray:
        query, left, low, high = search[:, search[1] > 0]
        low, high = index.step(letters[starts[query] + left - 1], low, high)
        return np.stack([query, left - 1, low, high])[:, low < high]

    steps = 0
    while exact.size or edited.size:
        new = with_error(exact[:, exact[1] <= half[exact[0]]])
        edited = np.concatenate([edited, new[:, new[2] < new[3]]], axis=1)
        if steps > LONG:
            edited = np.unique(edited, axis=1)
        query, _, low, high = edited[:, edited[1] == 0]
        low, high = index.step(BEGIN, low, high)
        found.append((query[low < high], index.word[low[low < high]]))
        exact, edited, steps = onward(exact), onward(edited), steps + 1
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_words(queries: Sequence[str], words: Sequence[str], from_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(query, found)``: pairs one edit apart that share the query's first half (``from_start``) or
    its second."""
    if from_start:
        queries, words = [w[::-1] for w in queries], [w[::-1] for w in words]
    index, pairs = SuffixIndex(words), []
    for at in range(0, len(queries), SEARCHES):
        some = queries[at:at + SEARCHES]
        half = sizes(some) - sizes(some) // 2 if from_start else sizes(some) // 2
        query, found = one_edit_before(index, some, half)
        pairs.append(np.unique((query + at) * len(words) + found))
    both = np.concatenate(pairs)
    return both // len(words), both % len(words)


def _halves(*lengths: Column) -> Column:
    """The halves that a word of one of these lengths would share with ``word``, as keys."""
    first = [F.struct(F.lit(True).alias("from_start"), F.xxhash64(F.left("word", n.cast("int"))).alias("half")) for n in (F.floor(size / 2) for size in lengths)]
    second = [F.struct(F.lit(False).alias("from_start"), F.xxhash64(F.right("word", n.cast("int"))).alias("half")) for n in (F.ceil(size / 2) for size in lengths)]
    return F.explode(F.array_distinct(F.array(*first, *second)))


def near_pairs(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``words(word, n)`` that are exactly one edit apart."""
    size = F.char_length("word")
    keys = ["from_start", "half"]
    indexed = words.select("word", "n", _halves(size - 1, size, size + 1).alias("key")).select("word", "n", "key.*")
    asked = words.select("word", _halves(size).alias("key")).select("word", "key.*")
    hot = indexed.groupBy(*keys).count().where(F.col("count") > HOT_WORDS)
    hot = scratch.save(hot.select(*keys, F.ceil(F.col("count") / HOT_WORDS).cast("int").alias("slots")), "hot-halves")
    slots = F.coalesce("slots", F.lit(1))
    indexed = indexed.join(hot, keys, "left").withColumn("slot", F.pmod(F.xxhash64("word"), slots).cast("int")).drop("slots")
    asked = asked.join(hot, keys, "left").withColumn("slot", F.explode(F.sequence(F.lit(0), slots - 1))).drop("slots")
    parts = max(1, math.ceil(4 * words.count() / INDEX_WORDS))
    both = indexed.unionByName(asked, allowMissingColumns=True).repartition(parts, *keys, "slot")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b[["word", "n", "from_start"]] for b in batches if len(b)]
        for from_start, part in pd.concat(rows).groupby("from_start") if rows else ():
            known = part[part["n"].notna()].drop_duplicates("word")
            queries = part.loc[part["n"].isna(), "word"].drop_duplicates().to_numpy()
            if len(known) and len(queries):
                query, found = near_words(queries.tolist(), known["word"].tolist(), bool(from_start))
                for at in range(0, len(query), 100_000):
                    near = known.iloc[found[at:at + 100_000]]
                    yield pd.DataFrame({"word": queries[query[at:at + 100_000]], "near": near["word"].to_numpy(), "near_n": near["n"].to_numpy(np.int64)})

    return both.mapInPandas(search, "word string, near string, near_n long").distinct()


def spelling_variants(words: DataFrame, letters: int = 6, occurrences: int = 5, dominance: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word of ``words(word)`` with at least
    ``letters`` letters and ``occurrences`` rows.

    Words are near if one letter inserted, deleted or replaced makes them equal; ``n_near`` counts
    them.  A word's ``form`` is its near word with the most rows, of equals the first in code-point
    order, if it has at least ``dominance`` times the rows of the word itself; ``root`` is where the
    forms lead in the end, or the word.

    Null words are ignored, as are other columns; an empty table gives an empty result.
    """
    if dominance < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in circles")
    scratch = Scratch(words.sparkSession, "spelling")
    counted = words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences)
    counted = scratch.save(counted, "words")
    usual = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_pairs(counted, scratch).groupBy("word").agg(F.count("*").alias("n_near"), usual.alias("usual"))
    dominant = -F.col("usual.less") >= dominance * F.col("n")
    variants = counted.join(near, "word", "left").select(
        "word", F.when(dominant, F.col("usual.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(dominant, -F.col("usual.less")).alias("form_n"))
    variants = scratch.save(variants, "variants")
    roots = _roots(variants.where("form is not null").select("word", F.col("form").alias("root")), scratch)
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow ``(word, root)`` to the end; each pass doubles how far a root lies from its word."""
    roots = scratch.save(forms, "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
        moved = scratch.save(moved, "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")
