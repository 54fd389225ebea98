"""Removal of passages that repeat within or across documents, found as runs of whole sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch

#: A sentence or clause with the marks and white space behind it; a text is the sum of its matches.
SENTENCE = re.compile(r"[^,.;:!?\n]*[,.;:!?\n]+\s*|[^,.;:!?\n]+")
#: Clauses with more characters are cut further, behind one word in ``PIECE_WORDS``.
LONG_CLAUSE = 200
PIECE_WORDS = 16
#: A word with the white space before it; ideographs and kana are words of their own.
WORD = re.compile(r"\s*(?:[\u3040-\u30ff\u3400-\u9fff]|[^\s\u3040-\u30ff\u3400-\u9fff]+)|\s+")
#: Base of the rolling hash over sentences, and its inverse modulo 2 ** 64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def split_sentences(text: str | None) -> list[str]:
    """Sentences and clauses that join to the whole text again.

    Clauses count as sentences of their own, so a passage that starts or ends inside a long sentence
    still holds whole ones.  Very long clauses are cut behind words chosen by their hash, which are
    the same in each copy of a passage.
    """
    clauses = SENTENCE.findall(text) if text else []
    if all(len(clause) <= LONG_CLAUSE for clause in clauses):
        return clauses
    return [piece for clause in clauses for piece in (_cut(clause) if len(clause) > LONG_CLAUSE else (clause,))]


def _cut(clause: str) -> Iterator[str]:
    piece = []
    for word in WORD.findall(clause):
        piece.append(word)
        if xxhash.xxh3_64_intdigest(word.strip().lower().encode("utf-8", "replace")) % PIECE_WORDS == 0:
            yield "".join(piece)
            piece = []
    if piece:
        yield "".join(piece)


def span_runs(sentences: list[str], run: int, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and end of the run that starts at each sentence.

    A run takes ``run`` consecutive sentences, and more until it has ``letters`` characters, so equal
    passages have equal runs wherever they stand.  Case and outer white space don't count.  Starts
    too near the end of the text for a whole run have none; a text too short for any is one run.
    """
    plain = [sentence.strip().lower() for sentence in sentences]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(s.encode("utf-8", "replace")) for s in plain), np.uint64, len(plain))
    sizes = np.cumsum([0, *map(len, plain)])
    ends = np.maximum(np.searchsorted(sizes, sizes[:-1] + letters), np.arange(len(plain)) + run)
    ends = ends[ends <= len(plain)]
    if not len(ends) and any(plain):
        ends = np.array([len(plain)])
    power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(plain), BASE)])
    inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(ends), BASE_INVERSE)])
    sums = np.cumsum(np.r_[np.uint64(0), hashes * power[:-1]], dtype=np.uint64)
    return ((sums[ends] - sums[:len(ends)]) * inverse[:len(ends)]).view(np.int64), ends


def remove_repeated_spans(docs: DataFrame, run: int = 2, letters: int = 100) -> DataFrame:
    """``(doc_id, text, n_sentences, n_removed)`` for each row, without repeated passages.

    Every run of consecutive sentences (at least ``run`` of them, and ``letters`` characters, as
    shorter phrases repeat by chance) is hashed and joined over all documents; a shorter text is
    hashed as a whole.  The first place of a
    run is the one in the document with the smallest id, earliest in its text; at every other place
    the sentences it covers are removed.

    A null text counts as empty and stays null.  Rows that repeat a ``doc_id`` are one document for
    this purpose.  Other columns are ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "sentence-spans")
    docs = docs.select("doc_id", "text")

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [np.unique(span_runs(split_sentences(text), run, letters)[0]) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(k) for k in keys])
            yield pd.DataFrame({"span": np.concatenate([np.zeros(0, np.int64), *keys]), "doc_id": ids})

    runs = docs.where("doc_id is not null").mapInPandas(list_runs, "span long, doc_id long")
    first = runs.groupBy("span").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    first = scratch.save(first.where("first < last").select("span", "first"), "repeated")
    later = runs.join(first, "span").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    later = scratch.save(later, "later")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                sentences = split_sentences(text)
                gone = _covered(*span_runs(sentences, run, letters), spans, len(sentences))
                kept = "".join(s for s, out in zip(sentences, gone) if not out) if gone.any() else text
                rows.append((doc_id, kept, len(sentences), int(gone.sum())))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_sentences", "n_removed"])

    schema = "doc_id long, text string, n_sentences long, n_removed long"
    return docs.join(later, "doc_id", "left").mapInPandas(remove, schema)


def _covered(keys: np.ndarray, ends: np.ndarray, known: np.ndarray | None, n: int) -> np.ndarray:
    """Which sentences a run covers that is known from elsewhere or came earlier in this text."""
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    if known is not None:
        again |= np.isin(keys, known)
    starts = np.flatnonzero(again)
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends[starts], minlength=n + 1)
    return np.cumsum(change)[:n] > 0
