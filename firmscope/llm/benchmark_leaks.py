"""Benchmark questions that leaked into documents, also with other numbers, names or units."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch

TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,:]\d+)*|[.!?\n]|[,;:()\[\]\"“”]|[%$€£¥°]")
#: Words that are units when they follow a number.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degrees meter meters metre metres".split()
)
SYMBOLS = frozenset("%$€£¥°")
WORD, CAPITAL, NUMBER, SYMBOL, END, BREAK = range(6)
PLACEHOLDERS = {"<number>": NUMBER, "<name>": CAPITAL, "<unit>": SYMBOL}
#: Texts that are held against the benchmark's windows at a time.
TEXTS = 64
#: Size of each of the two tables of window hashes that documents are first held against, whatever the benchmark's size.
FILTER_BITS = 22
#: A window with fewer words that are not placeholders says too little, so it must be equal word by word.
LEAST_WORDS = 2
#: Words whose hashes a worker keeps at a time.
CACHED_WORDS = 500_000
WINDOW_SCHEMA = "window long, id long, place int, slots array<string>, exact boolean, length int"


class Templates:
    """Windows of a text in which numbers, names and units are typed placeholders."""

    def __init__(self, width: int, wanted: np.ndarray | None = None, lengths: Iterable[int] = ()) -> None:
        self.width, self.wanted, self.lengths = width, wanted, lengths
        self.known: dict[str, int] = {}
        self.hashes, self.kinds = np.zeros(2 * CACHED_WORDS, np.uint64), np.zeros(2 * CACHED_WORDS, np.int8)
        self.units = np.zeros(2 * CACHED_WORDS, bool)
        self.placeholder = {kind: self._hash(text) for text, kind in PLACEHOLDERS.items()}

    @staticmethod
    def _hash(word: str) -> int:
        return xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))

    def _describe(self, token: str) -> tuple[int, int]:
        if token in ".!?\n":
            return 0, END
        if token in ',;:()[]"“”':
            return 0, BREAK
        kind = NUMBER if token[0].isdigit() else SYMBOL if token in SYMBOLS else CAPITAL if token[0].isupper() else WORD
        return self._hash(token.lower()), kind

    def _look_up(self, tokens: list[str]) -> np.ndarray:
        """Where each token's hash and kind are kept."""
        known = self.known
        new = set(tokens).difference(known)
        if len(known) + len(new) > len(self.hashes):
            known.clear()
            new = set(tokens)
            if len(new) > len(self.hashes):
                self.hashes, self.kinds, self.units = (np.zeros(len(new), kind) for kind in (np.uint64, np.int8, bool))
        for token in new:
            at = known[token] = len(known)
            self.hashes[at], self.kinds[at] = self._describe(token)
            self.units[at] = token.lower() in UNITS
        return np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))

    def _read(self, tokens: list[str]) -> tuple[np.ndarray, ...]:
        """Each token's hash, that with placeholders for numbers and units, and whether it may be a name, is
        one for sure, is a word of any kind, and is a number or unit."""
        described = self._look_up(tokens)
        words, kinds = self.hashes[described], self.kinds[described]
        hashes = words.copy()
        before = np.r_[END, kinds[:-1]][: len(tokens)]
        capital = kinds == CAPITAL
        sentence = np.cumsum(kinds == END)
        mixed = np.bincount(sentence, kinds == WORD)[sentence] > 0 if tokens else capital
        unit = (kinds == SYMBOL) | (before == NUMBER) & (kinds == WORD) & self.units[described]
        for mask, kind in ((unit, SYMBOL), (kinds == NUMBER, NUMBER)):
            hashes[mask] = self.placeholder[kind]
        return words, hashes, capital, capital & (before != END) & mixed, kinds < END, unit | (kinds == NUMBER)

    def _keys(self, name: np.ndarray, words: np.ndarray, hashes: np.ndarray, inside: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each window's hash and whether it is exact; and where its words start, and which of them are slots."""
        on = _continues(name)
        first = np.flatnonzero(inside & ~on)
        slot = (name | other)[first]
        if len(first) < self.width:
            return np.zeros(0, np.int64), np.zeros(0, bool), first, slot
        keys = _combine(np.where(name, self.placeholder[CAPITAL], hashes)[first].astype(np.uint64), self.width)
        exact = self._sums(slot) > self.width - LEAST_WORDS
        within = np.arange(len(words)) - first[np.maximum(np.cumsum(inside & ~on) - 1, 0)]
        literal = np.add.reduceat(words * (2 * within + 1).astype(np.uint64), first)
        return np.where(exact, _combine(literal, self.width, 1), keys), exact, first, slot

    def _is_wanted(self, keys: np.ndarray) -> np.ndarray:
        high, low = _cells(keys)
        return self.wanted[0][high] & self.wanted[1][low]

    def may_match(self, texts: list[str | None]) -> np.ndarray:
        """Which texts can have a wanted window.  They are read as one, a line each, which takes a fraction
        of the time; a window that spans two texts can only add a text that has none."""
        tokens = [[*TOKEN.findall(text or ""), "\n"] for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(found) for found in tokens])
        words, hashes, capital, sure, inside, other = self._read([token for found in tokens for token in found])
        matches = np.zeros(len(texts), bool)
        spoken, speaker = words[inside], owner[inside]
        for length in self.lengths:
            if length <= len(spoken):
                matches[speaker[np.flatnonzero(self._is_wanted(_combine(spoken, length, 1 + length)))]] = True
        for name in (capital, sure):
            keys, _, first, _ = self._keys(name, words, hashes, inside, other)
            matches[owner[first[np.flatnonzero(self._is_wanted(keys))]]] = True
        return matches

    def windows(self, text: str | None, item: bool = False) -> Iterator[tuple[int, int, list[str], bool, int]]:
        """Hash, place and slot values of each window, whether it is exact, and 0.

        Windows of hardly anything but placeholders are exact: their hash is that of their words.
        An ``item`` too short for a window is exact as a whole and comes with its number of words;
        other texts are cut into pieces of each of ``lengths`` to meet such items.

        A run of capitalised words is one name, whose value is its last word.  A capital that opens a
        sentence may be a name or not, and so may those of a sentence all in capitals: windows with
        such words come in both readings, under one place.  In an ``item``, an opening word that is
        no name elsewhere gets a value of its own at each place, so that it need not stay the same.
        """
        tokens = TOKEN.findall(text) if text else []
        words, hashes, capital, sure, inside, other = self._read(tokens)
        names = {tokens[i].lower() for i in np.flatnonzero(sure)} if item else ()
        number = np.cumsum(inside & ~_continues(capital)) - 1
        spoken = words[inside]
        short = 0 < len(spoken) and number[-1] + 1 < self.width
        for length in ([len(spoken)] if short else []) if item else self.lengths:
            if length <= len(spoken):
                keys = np.unique(_combine(spoken, length, 1 + length))
                yield from ((key, 0, [], True, length) for key in (keys if item else keys[self._is_wanted(keys)]).tolist())
        if item and short:
            return
        for name in (capital, sure):
            keys, exact, first, slot = self._keys(name, words, hashes, inside, other)
            n = len(keys)
            if not n:
                continue
            on = _continues(name)
            last = np.flatnonzero(inside & ~np.r_[on[1:], False][: len(on)])
            use = np.ones(n, bool)
            if name is sure:
                use = self._sums((capital & ~sure)[first]) > 0
            yield from self._rows(keys, use, exact, slot, tokens, number[first], last, capital & ~sure, names, item)

    def _sums(self, mask: np.ndarray) -> np.ndarray:
        """How many words of each window are in ``mask``."""
        sums = np.cumsum(np.r_[0, mask])
        return sums[self.width:] - sums[:-self.width]

    def _rows(self, keys, use, exact, slot, tokens, places, last, unsure, names, item) -> Iterator[tuple[int, int, list[str], bool, int]]:
        if self.wanted is not None:
            use = use & self._is_wanted(keys)
        for i in np.flatnonzero(use).tolist():
            values = []
            for j in (i + np.flatnonzero(slot[i:i + self.width])).tolist():
                value = tokens[last[j]].lower()
                values.append(f"{value} {places[j]}" if item and unsure[last[j]] and value not in names else value)
            yield int(keys[i]), int(places[i]), values, bool(exact[i]), 0


def _continues(name: np.ndarray) -> np.ndarray:
    """Which words go on with the name before them."""
    return name & np.r_[False, name[:-1]][: len(name)]


def _combine(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash for each ``width`` consecutive ones."""
    n = len(hashes) - width + 1
    keys = np.full(n, seed, np.uint64)
    for i in range(width):
        keys = (keys ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _cells(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest and the lowest bits of each hash."""
    return (windows.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64), windows & ((1 << FILTER_BITS) - 1)


def _list_windows(texts: DataFrame, width: int, wanted=None, lengths: Iterable[int] = ()) -> DataFrame:
    """``texts(id, text)`` as windows with their slot values; with ``wanted``, only those whose cell is set there."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates(width, None if wanted is None else wanted.value, lengths)
        for batch in batches:
            if wanted is not None:
                texts = batch["text"].tolist()
                parts = [templates.may_match(texts[i:i + TEXTS]) for i in range(0, len(texts), TEXTS)]
                batch = batch[np.concatenate([np.zeros(0, bool), *parts])]
            rows = [(window, key, *rest) for key, text in zip(batch["id"], batch["text"])
                    for window, *rest in templates.windows(text, item=wanted is None)]
            yield pd.DataFrame(rows, columns=["window", "id", "place", "slots", "exact", "length"])

    return texts.where("id is not null").mapInPandas(cut, WINDOW_SCHEMA)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, share)``: documents that hold at least ``share`` of an item's windows.

    Windows of ``width`` words match if they are equal once numbers, names and units are replaced by
    placeholders.  Matches at the same distance between document and item are one alignment; it
    counts only if its slots are consistent, that is if every value of the item stands for one value
    in the document.  So a question with new numbers is found, and a text
    that happens to use the same phrases with unrelated values is not.

    Windows with too few words besides the placeholders, and items too short for a window, match
    word by word only.  The share is that of all windows or of those that allow other values,
    whichever is larger.

    Documents are first held against two tables of the benchmark's window hashes of fixed size, which
    saves most rows of the join and never decides a match.  Texts without words match nothing,
    repeated items each get their own rows under one id, other columns are ignored, and an empty
    table on either side gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "leaks")
    items = _list_windows(benchmark.select(F.col("item_id").cast("long").alias("id"), "text"), width)
    items = scratch.save(items.select("window", F.col("id").alias("item_id"), F.col("place").alias("item_place"), F.col("slots").alias("item_slots"), "exact", "length").distinct(), "items")
    wanted = np.zeros((2, 1 << FILTER_BITS), bool)
    for table, cell in zip(wanted, (F.shiftrightunsigned("window", 64 - FILTER_BITS), F.col("window").bitwiseAND((1 << FILTER_BITS) - 1))):
        table[[row[0] for row in items.select(cell).distinct().collect()]] = True
    lengths = [row[0] for row in items.where("length > 0").select("length").distinct().collect()]
    found = _list_windows(docs.select(F.col("doc_id").alias("id"), "text"), width, spark.sparkContext.broadcast(wanted), lengths).drop("exact", "length")
    pairs = found.join(items, "window").where(F.size("slots") == F.size("item_slots"))
    values = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))))
    aligned = pairs.groupBy("id", "item_id", (F.col("place") - F.col("item_place")).alias("distance")).agg(
        values.alias("values"), F.collect_set("item_place").alias("places"), F.collect_set(F.when(~F.col("exact"), F.col("item_place"))).alias("free"))
    consistent = F.size("values") == F.size(F.array_distinct("values.item_slots"))
    count = lambda places: F.size(F.array_distinct(F.flatten(F.collect_list(places))))
    held = aligned.where(consistent).groupBy("id", "item_id").agg(count("places").alias("held"), count("free").alias("held_free"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_place").alias("windows"), F.countDistinct(F.when(~F.col("exact"), F.col("item_place"))).alias("free"))
    most = F.greatest(F.col("held") / F.col("windows"), F.try_divide("held_free", "free"))
    shares = held.join(sizes, "item_id").select(F.col("id").alias("doc_id"), "item_id", most.alias("share"))
    return shares.where(F.col("share") >= share)
