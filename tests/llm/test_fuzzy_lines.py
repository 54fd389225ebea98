"""How many pairs of similar made-up lines are found, by the length of the lines."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firmscope.llm.fuzzy_lines import remove_repeated_lines, shingle_hashes
from firmscope.llm.scratch import Scratch


def test_short_and_long_pairs_are_found(spark):
    rng = random.Random(41)
    texts, lengths = [], {}
    for shingles in (10, 20, 60):
        for _ in range(250):
            line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=shingles + 4))
            # Each letter changed at the end costs one shingle of each line: a similarity of 9 / 11.
            other = line[:-(shingles // 10)] + "".join(rng.choices("0123456789", k=shingles // 10))
            lengths[len(texts) + 1] = shingles
            texts += [line, other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"] for r in remove_repeated_lines(docs).where("n_removed > 0").collect()}
    assert found <= set(lengths)
    for shingles in (10, 20, 60):
        ids = [i for i, n in lengths.items() if n == shingles]
        assert sum(i in found for i in ids) >= 0.95 * len(ids)


def test_shingles_are_hashed_as_columns_of_characters(spark):
    texts = ["hello world", "ab", "aé漢😀bcdefé", "漢"]
    numbered = spark.createDataFrame(list(enumerate(texts)), "i int, text string").orderBy("i")
    hashes = [r[0] for r in numbered.select(shingle_hashes(F.col("text"), 5)).collect()]
    shingles = [text[i:i + 5].encode("utf-32-be") for text in texts for i in range(max(len(text) - 4, 1))]
    rows = spark.createDataFrame([(i, bytearray(s)) for i, s in enumerate(shingles)], "i int, shingle binary")
    assert sum(hashes, []) == [r[0] for r in rows.orderBy("i").select(F.xxhash64("shingle")).collect()]
    assert [sum(map(len, hashes[:i])) for i in range(len(texts))] == [0, 7, 8, 14]


def test_lines_are_compared_without_python(spark, monkeypatch):
    plans, save = [], Scratch.save

    def explained(scratch, df, name):
        plans.append(df._jdf.queryExecution().toString())
        return save(scratch, df, name)

    monkeypatch.setattr(Scratch, "save", explained)
    text = "one line that two texts have in common but for its end"
    docs = spark.createDataFrame([(1, text), (2, text + "s")], "doc_id long, text string")
    result = remove_repeated_lines(docs)
    assert {r["doc_id"]: r["n_removed"] for r in result.collect()} == {1: 0, 2: 1}
    plans.append(result._jdf.queryExecution().toString())
    assert not [plan for plan in plans if "InPandas" in plan or "InArrow" in plan or "EvalPython" in plan]


def test_separators_of_any_length_are_one_line(spark):
    docs = spark.createDataFrame(list(enumerate(["-" * 7, "-" * 20, "-" * 90, "=-" * 5, "=-" * 60])), "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_lines(docs).collect()} == {0: 0, 1: 1, 2: 1, 3: 0, 4: 1}


def test_texts_of_lines_unlike_all_others_are_not_written(spark, monkeypatch):
    written, save = [], Scratch.save

    def measured(scratch, df, name):
        table = save(scratch, df, name)
        written.extend(Path(file.removeprefix("file:")).stat().st_size for file in table.inputFiles())
        return table

    monkeypatch.setattr(Scratch, "save", measured)
    rng = random.Random(43)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(20_000)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert remove_repeated_lines(docs).where("n_removed > 0").count() == 0
    assert sum(written) < sum(len(text.encode()) for text in texts) / 2


def test_unrelated_lines_of_a_language_are_no_candidates(spark, monkeypatch):
    counts, save = {}, Scratch.save

    def counted(scratch, df, name):
        table = save(scratch, df, name)
        counts[name] = max(table.count(), counts.get(name, 0))
        return table

    monkeypatch.setattr(Scratch, "save", counted)
    rng = random.Random(47)
    parts = "tion the and er ing en ou th in or es re on at".split()
    texts = ["".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(150)) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert remove_repeated_lines(docs).where("n_removed > 0").count() == 0
    assert counts["members"] < len(texts) / 2
