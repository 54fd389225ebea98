"""Language identification by unigram pieces, summed over all segmentations of each word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch

UNDETERMINED = "und"
#: Runs of letters; a longer run is scored in parts, which keeps its probability above underflow.
WORD = re.compile(r"[^\W\d_]{1,40}")
WORD_START = "▁"
#: Probability of a letter that the vocabulary lacks, the same in every language.
UNKNOWN_LETTER = 1e-7
#: Words whose scores a worker keeps at a time.
CACHED_WORDS = 400_000
#: Letters of text that are split into words at a time.
SPLIT_LETTERS = 1 << 21
TABLE_BITS = 20
CHUNK_WORDS = 1 << 13


def words_in(text: str) -> list[str]:
    """Lower-cased runs of letters; number signs such as ½ and ², which the pattern lets pass, end one."""
    words = WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return [part for word in words for part in "".join(c if c.isalpha() else " " for c in word).split()]


class Pieces:
    """A fixed vocabulary of pieces, looked up for all substrings of many words at once."""

    def __init__(self, pieces: list[str]) -> None:
        self.size, self.longest = len(pieces), max(map(len, pieces), default=1)
        letters = _letters(pieces, self.longest)
        keys = np.zeros(self.size, np.uint64)
        for i in range(self.longest):
            keys = np.where(letters[:, i] > 0, _extend(keys, letters[:, i]), keys)
        self.keys, left, self.tables = np.append(keys, 0), np.arange(self.size), []
        while len(left):
            table = np.full(1 << TABLE_BITS, self.size, np.int32)
            table[self._slot(keys[left], len(self.tables))] = left
            left = left[table[self._slot(keys[left], len(self.tables))] != left]
            self.tables.append(table)

    def find(self, keys: np.ndarray, missing: int) -> np.ndarray:
        """The piece of each key, ``missing`` where there is none."""
        found = np.full(keys.shape, missing, np.int32)
        for i, table in enumerate(self.tables):
            held = table[self._slot(keys, i)]
            found = np.where(self.keys[held] == keys, held, found)
        return found

    @staticmethod
    def _slot(keys: np.ndarray, table: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15 + 2 * table * 0x632BE59BD9B4E019 & (1 << 64) - 1) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of each word, padded with zeros."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _extend(keys: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Keys of strings that are one letter longer."""
    return (keys + letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


@dataclass
class LanguageModel:
    """Piece probabilities: ``probability[piece, language]``.

    Two rows follow the pieces': a letter that the vocabulary lacks, and any longer string it lacks.
    """

    languages: list[str]
    pieces: Pieces
    probability: np.ndarray


class Lattice:
    """Every way to cut a list of words into vocabulary pieces.

    ``found[k][word, start]`` is the piece of ``k + 1`` letters there.  Weights given to the methods
    map such pieces to their probabilities.
    """

    def __init__(self, words: list[str], pieces: Pieces) -> None:
        self.length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.width = int(self.length.max(initial=0)) + 1
        letters = _letters([WORD_START + word for word in words], self.width)
        keys, self.found = np.zeros(letters.shape, np.uint64), []
        for size in range(1, min(pieces.longest, self.width - 1) + 1):
            keys = _extend(keys[:, :self.width - size], letters[:, size - 1:self.width - 1])
            self.found.append(pieces.find(keys, pieces.size + (size > 1)))

    def forward(self, weight: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``[position, word, ...]``: probability of all segmentations of the letters before it."""
        first = np.ones_like(weight(self.found[0][:, 0]))
        total = np.zeros((self.width, *first.shape))
        total[0] = first
        for end in range(1, self.width):
            for size in range(1, min(len(self.found), end) + 1):
                total[end] += total[end - size] * weight(self.found[size - 1][:, end - size])
        return total

    def backward(self, weight: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The same for the letters from a position to the word's end."""
        total = np.zeros((self.width, len(self.length)))
        total[self.length, np.arange(len(self.length))] = 1
        for start in range(self.width - 2, -1, -1):
            for size in range(1, min(len(self.found), self.width - 1 - start) + 1):
                total[start] += total[start + size] * weight(self.found[size - 1][:, start])
        return total

    def probability(self, weight: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return self.forward(weight)[self.length, np.arange(len(self.length))]

    def expected(self, weight: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pieces at each place of the words, with the share of segmentations that use them there."""
        before, after = self.forward(weight), self.backward(weight)
        whole = np.maximum(after[0], 1e-300)
        for size, found in enumerate(self.found, 1):
            for start in range(found.shape[1]):
                yield found[:, start], before[start] * weight(found[:, start]) * after[start + size] / whole


def load_pieces(path: str) -> Pieces:
    """The pieces of a SentencePiece vocabulary file that can occur in lower-case words."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    kept = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    words = dict.fromkeys(p for p in kept if p == p.lower() and (p == WORD_START or WORD.fullmatch(p.removeprefix(WORD_START))))
    return Pieces(list(words))


def fit_language_model(
    labelled: DataFrame, pieces: Pieces, documents_per_language: int = 1500, passes: int = 3, smoothing: float = 0.05
) -> LanguageModel:
    """Fit each language's piece probabilities by expectation maximisation.

    ``labelled(doc_id, text, lang)`` is sampled to ``documents_per_language`` documents of each
    language, chosen by a hash of their ids; that bounds the cost of fitting whatever the corpus
    size.  Each pass counts pieces over all segmentations of the sample's words, weighted by their
    probability under the last pass.  Rows with a null text or language are left out.  With no
    labelled row at all the model knows no language.
    """
    spark = labelled.sparkSession
    scratch = Scratch(spark, "language-model")
    usable = labelled.where("text is not null and lang is not null")
    # Each task first picks among its own documents, so a frequent language does not meet in one; texts
    # are only read for the ids that are left.
    chosen = usable.select("doc_id", "lang", F.spark_partition_id().alias("part"))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents_per_language)
    chosen = scratch.save(chosen.select("doc_id", "lang").distinct(), "chosen")
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch.assign(word=[words_in(text) for text in batch["text"]])[["lang", "word"]].explode("word").dropna()
            yield words.groupby(["lang", "word"], as_index=False).size().rename(columns={"size": "n"})

    words = sample.select("lang", "text").mapInPandas(split, "lang string, word string, n long")
    words = scratch.save(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    languages = sorted(row[0] for row in words.select("lang").distinct().collect())
    model = LanguageModel(languages, pieces, np.full((pieces.size + 2, len(languages)), 1 / pieces.size))
    model.probability[-2:] = [[UNKNOWN_LETTER], [0]]
    for _ in range(passes if languages else 0):
        counts = np.full((pieces.size, len(languages)), smoothing)
        for lang, piece, n in _expected_pieces(spark, words, model).collect():
            counts[piece, languages.index(lang)] += n
        model.probability = np.vstack([counts / counts.sum(axis=0), model.probability[-2:]])
    scratch.drop("words")
    return model


def _expected_pieces(spark: SparkSession, words: DataFrame, model: LanguageModel) -> DataFrame:
    """Expected uses of each piece in each language's words, at most pieces times languages rows."""
    shared = spark.sparkContext.broadcast(model)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        column = {lang: i for i, lang in enumerate(model.languages)}
        total = np.zeros_like(model.probability)
        for batch in batches:
            batch = batch.sort_values("word", key=lambda words: words.str.len())
            for part in range(0, len(batch), CHUNK_WORDS):
                some = batch.iloc[part:part + CHUNK_WORDS]
                lang, n = some["lang"].map(column).to_numpy(), some["n"].to_numpy()
                for piece, share in Lattice(some["word"].tolist(), model.pieces).expected(lambda found: model.probability[found, lang]):
                    np.add.at(total, (piece, lang), share * n)
        piece, lang = np.nonzero(total[:-2])
        yield pd.DataFrame({"lang": [model.languages[i] for i in lang], "piece": piece, "n": total[piece, lang]})

    counts = words.mapInPandas(expect, "lang string, piece int, n double")
    return counts.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for each row, from its whole text alone.

    A text's probability in a language is the product of its words' probabilities, each summed over
    all segmentations; ``score`` is the share of the best language among all languages.  A text that
    is null or has no letters gets ``und`` and score 0, and so does every text if the model knows no
    language.  Ties go to the language first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = _WordScores(shared.value)
        for batch in batches:
            languages, scores = scorer.best(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


class _WordScores:
    """Log probabilities of the words seen so far in each language."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.place: dict[str, int] = {}
        self.scores = np.empty((CACHED_WORDS, len(model.languages)))

    def best(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        total, n_words = np.zeros((len(texts), len(self.model.languages))), np.zeros(len(texts), np.int64)
        words, owners, letters = [], [], 0
        for i, text in enumerate(texts):
            for part in range(0, len(text or ""), SPLIT_LETTERS):
                found = words_in(text[part:part + SPLIT_LETTERS])
                words.append(found)
                owners.append(i)
                n_words[i] += len(found)
                letters += min(len(text) - part, SPLIT_LETTERS)
                if letters >= SPLIT_LETTERS:
                    self._add(total, words, owners)
                    words, owners, letters = [], [], 0
        self._add(total, words, owners)
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.model.languages[k] if n else UNDETERMINED for k, n in zip(total.argmax(axis=1), n_words)]
        return names, np.where(n_words > 0, share, 0.0).tolist()

    def _add(self, total: np.ndarray, words: list[list[str]], owners: list[int]) -> None:
        distinct = set().union(*words)
        new = [word for word in distinct if word not in self.place]
        if len(self.place) + len(new) > CACHED_WORDS:
            self.place.clear()
            new = list(distinct)
        if len(new) > CACHED_WORDS:
            half = len(words) // 2
            if half:
                self._add(total, words[:half], owners[:half])
                self._add(total, words[half:], owners[half:])
            else:
                middle = len(words[0]) // 2
                self._add(total, [words[0][:middle]], owners)
                self._add(total, [words[0][middle:]], owners)
            return
        new.sort(key=len)
        for part in range(0, len(new), CHUNK_WORDS):
            some, known = new[part:part + (CHUNK_WORDS)], len(self.place)
            probability = Lattice(some, self.model.pieces).probability(self.model.probability.__getitem__)
            self.scores[known:known + len(some)] = np.log(np.maximum(probability, 1e-300))
            self.place.update(zip(some, range(known, known + len(some))))
        for i, found in zip(owners, words):
            if found:
                total[i] += self.scores[list(map(self.place.__getitem__, found))].sum(axis=0)
