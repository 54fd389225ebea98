"""Packing tokenised documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch

#: Words whose token ids a worker keeps at a time.
CACHED_WORDS = 900_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int, end_id: int) -> DataFrame:
    """Each document's token ids, cut into pieces of at most ``window``.

    Returns ``(doc_id, start, length, doc_tokens, ids)``: ``ids`` holds the piece's ids as unsigned
    32-bit little-endian numbers, ``start`` is the number of the document's ids before it and
    ``doc_tokens`` counts all of them, ``end_id`` at the end included.  A null text is an empty one
    and yields a piece that is ``end_id`` alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _word_encoder(shared.value)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * window
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + end
                rows += ((doc_id, at // 4, len(ids[at:at + step]) // 4, len(ids) // 4, ids[at:at + step]) for at in range(0, len(ids), step))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


@lru_cache(maxsize=1)
def _word_encoder(definition: str) -> _WordEncoder:
    """One encoder a worker process, so that its tasks share the words it knows."""
    return _WordEncoder(definition)


class _WordEncoder:
    """Token ids of a text, taken word by word where the tokenizer never looks across white space."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added) or r"(?!)", re.IGNORECASE)
        self.spelling: dict[str, str] = {}
        self.known: dict[bytes, bytes] = {}
        self.letters_alone = False
        self.by_word = self._encode("One two,\n 3") == b"".join(map(self._encode, ("One", "two,", "3")))
        self.letters_alone = self.by_word and all(self._letters(word) == self._encode(word) for word in ("probes", "één", "s"))

    def __call__(self, text: str) -> bytes:
        if not self.by_word or self.special.search(text):
            return self._encode(text)
        words, known = text.encode("utf-8", "replace").lower().split(), self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))

    def _word(self, word: bytes) -> bytes:
        """Ids of a new word; a full stop or comma behind letters is a token of its own."""
        text = word.decode()
        if not self.letters_alone:
            return self._encode(text)
        stem = text[:-1] if text[-1] in ".," else text
        stem = stem if stem.isascii() else self.tokenizer.normalizer.normalize_str(stem)
        if not stem.isalpha():
            return self._encode(text)
        if text[-1] not in ".,":
            return self._letters(stem)
        mark = word[-1:]
        if mark not in self.known:
            self.known[mark] = self._encode(text[-1])
        return (self.known.get(word[:-1]) or self._letters(stem)) + self.known[mark]

    def _letters(self, word: str) -> bytes:
        """Ids of normalised letters, straight from the model, which knows each under its own spelling."""
        for letter in set(word).difference(self.spelling):
            self.spelling[letter] = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        spelled = word if word.isascii() else "".join(map(self.spelling.__getitem__, word))
        return np.array([token.id for token in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@dataclass
class Mix:
    """A way to fill a sequence: how many pieces of each size class, and how many such sequences."""

    classes: dict[int, int]
    repeats: int = field(default=0)


def plan_mixes(histogram: np.ndarray, passes: int = 400) -> list[Mix]:
    """Mixes that use every piece counted in ``histogram`` (by size class, 0 unused) exactly once.

    The last class fills a sequence.  All mixes of up to three pieces that fill one are candidates;
    non-negative least squares finds how often to repeat each so that together they use up the
    histogram.  The repeats are rounded down to what is there, and the pieces left over are packed
    greedily, largest first.
    """
    full = len(histogram) - 1
    first, second = np.meshgrid(np.arange(1, full + 1), np.arange(full), indexing="ij")
    third = full - first - second
    fits = (first >= second) & (second >= third) & (third >= 0)
    parts = np.stack([first[fits], second[fits], third[fits]], axis=1)
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    mixes = []
    repeats = _least_squares(parts, left.astype(float), passes)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 0.5:
            break
        sizes, counts = np.unique(parts[i][parts[i] > 0], return_counts=True)
        n = int(min(round(repeats[i]), (left[sizes] // counts).min()))
        if n:
            left[sizes] -= n * counts
            mixes.append(Mix(dict(zip(sizes.tolist(), counts.tolist())), n))
    while left.any():
        room, mix = full, {}
        while room and (fitting := np.flatnonzero(left[:room + 1])).size:
            size = int(fitting[-1])
            mix[size] = int(min(room // size, left[size]))
            room -= size * mix[size]
            left[size] -= mix[size]
        sizes, counts = np.array(list(mix)), np.array(list(mix.values()))
        more = int((left[sizes] // counts).min())
        left[sizes] -= more * counts
        mixes.append(Mix(mix, 1 + more))
    return mixes


def _least_squares(parts: np.ndarray, target: np.ndarray, passes: int) -> np.ndarray:
    """Non-negative ``x`` for which the repeated ``parts`` come close to ``target``.

    Multiplicative steps keep ``x`` non-negative and never raise the squared error.
    """
    used = (parts > 0).astype(float)
    wanted = (target[parts] * used).sum(axis=1)
    x = np.full(len(parts), target.sum() / max(1, len(parts)))
    for _ in range(passes):
        made = np.bincount(parts.ravel(), (used * x[:, None]).ravel(), len(target))
        x *= wanted / np.maximum((made[parts] * used).sum(axis=1), 1e-12)
    return x


def pack(pieces: DataFrame, window: int, unit: int = 8) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``window``); other columns are kept.
    Lengths are rounded up to multiples of ``unit`` to plan on a histogram of ``window / unit``
    classes, which is all that reaches the driver.  Each piece then finds its place from its rank
    in its class, counted within partitions and added up over them, so a frequent length does not
    meet in one task.  Offsets have no gaps, so rounding only costs space at a sequence's end.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    size = F.ceil(F.col("length") / unit).cast("int")
    pieces = scratch.save(pieces.withColumns({"_size": size, "_part": F.spark_partition_id()}), "pieces")
    counts = scratch.save(pieces.groupBy("_size", "_part").agg(F.count("*").alias("_n")), "counts")
    histogram = np.zeros(window // unit + 1, np.int64)
    for row in counts.groupBy("_size").agg(F.sum("_n").alias("n")).collect():
        histogram[row["_size"]] = row["n"]
    before = F.sum("_n").over(Window.partitionBy("_size").orderBy("_part")) - F.col("_n")
    local = F.row_number().over(Window.partitionBy("_part", "_size").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("_local", local).join(counts.select("_size", "_part", before.alias("_before")), ["_size", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("_local"))
    places = F.broadcast(pieces.sparkSession.createDataFrame(_places(plan_mixes(histogram)), PLACES))
    found = (F.col("_size") == places["_class"]) & (F.col("_rank") >= places["_from"]) & (F.col("_rank") < places["_to"])
    nth = F.col("_rank") - F.col("_from")
    placed = ranked.join(places, found).withColumns({
        "sequence_id": F.col("_sequence") + F.floor(nth / F.col("_each")),
        "_slot": F.col("_slot") + nth % F.col("_each"),
    })
    inside = Window.partitionBy("sequence_id").orderBy("_slot")
    placed = placed.withColumn("offset", F.sum("length").over(inside) - F.col("length"))
    return placed.select(*(c for c in pieces.columns if c not in ("_size", "_part")), "sequence_id", "offset")


PLACES = "_class int, _from long, _to long, _each long, _slot long, _sequence long"


def _places(mixes: list[Mix]) -> list[tuple[int, ...]]:
    """For ranks of each class: pieces a sequence, their first slot there, and the first sequence."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for mix in mixes:
        slot = 0
        for size, each in sorted(mix.classes.items(), reverse=True):
            begin = used.get(size, 0)
            used[size] = begin + each * mix.repeats
            rows.append((size, begin, used[size], each, slot, sequence))
            slot += each
        sequence += mix.repeats
    return rows
