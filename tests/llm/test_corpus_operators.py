"""The corpus operators against brute force on small rows that are made up here, odd ones included."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from firmscope.llm.benchmark_leaks import FILTER_BITS, Templates, _cells, find_leaks
from firmscope.llm.components import connected_components
from firmscope.llm.fingerprints import fingerprint_components, simhash
from firmscope.llm.fuzzy_lines import remove_repeated_lines
from firmscope.llm.language import fit_language_model, identify_language, load_pieces
from firmscope.llm.licences import scan_licences
from firmscope.llm.packing import pack, plan_mixes, token_pieces
from firmscope.llm.page_text import extract_main_text
from firmscope.llm.repeated_bytes import _joined_ranges, remove_repeated_bytes, suffix_ranks
from firmscope.llm.scratch import Scratch
from firmscope.llm.sentence_spans import remove_repeated_spans
from firmscope.llm.vectors import close_vectors

DOCS = "doc_id long, text string, component string, line int, span int, label string, size int"


def docs_of(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, text, "x", 1, 2, "y", 3) for i, text in texts], DOCS)


def words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)]


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(7, 7), (900, 901), (901, 902), (902, 900)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    got = {r["node"]: r["component"] for r in found.collect()}
    want = components({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n in got} and set(want) - set(got) == set()
    assert connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test")).count() == 0


def test_fingerprints_link_within_four_bits(spark):
    rng = random.Random(4)
    base = [words(rng, 120) for _ in range(8)]
    texts = [(i, " ".join(w if rng.random() > 0.01 else "zz" for w in base[i % 8])) for i in range(80)]
    texts += [(100, None), (101, ""), (102, " \t\n"), (103, "one two"), (104, "ONE two"), (105, texts[0][1])]
    got = {r["doc_id"]: r for r in fingerprint_components(docs_of(spark, texts)).collect()}
    bits = {i: simhash(text, 4) for i, text in texts}
    links = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 4]
    assert {i: r["component_id"] for i, r in got.items()} == components(bits, links)
    assert all(np.int64(r["bits"]).astype(np.uint64) == bits[i] for i, r in got.items())
    assert bits[103] == xxhash.xxh64_intdigest(b"one two", 42) and bits[100] == 0


def test_vectors_link_by_label_and_cosine(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 16))
    rows = [(i, i % 2, (centres[i % 6] + rng.standard_normal(16) * 0.08).tolist()) for i in range(120)]
    rows += [(200, 0, rows[0][2]), (201, 1, rows[0][2]), (202, None, rows[0][2]), (203, 0, None), (204, 0, [0.0] * 16),
             (205, 0, [float("nan")] + [1.0] * 15), (206, 0, [None] + [1.0] * 15), (207, 0, [3 * x for x in rows[0][2]])]
    got = {r["vec_id"]: r for r in close_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, label, v in rows if i < 203 or i == 207}
    label = {i: own for i, own, _ in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] is not None and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    n = defaultdict(int)
    for link in links:
        for end in link:
            n[end] += 1
    want = components([r[0] for r in rows], links)
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (n[i], want[i], want[i] == i) for i in want}
    assert len(links) > 100


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(6)
    passage, other = " ".join(words(rng, 60)), " ".join(words(rng, 40))
    texts = [(i, " ".join([*words(rng, 20), passage[rng.randint(0, 90):rng.randint(200, 380)], *words(rng, 9)])) for i in range(30)]
    texts += [(40, None), (41, ""), (42, "a" * 350), (43, other + "é" + other), (44, "a" * 99), (45, texts[3][1]), (46, "x" * 100)]
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs_of(spark, texts)).collect()}
    seen = set()
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        row = got[i]
        assert (bytes(row["kept"]), row["n_bytes"], row["n_removed"], row["n_spans"]) == (
            bytes(c for c, g in zip(data, gone) if not g), len(data), sum(gone), spans)


def test_ranges_of_an_unbroken_run_of_bytes_are_joined(spark):
    rows = [(1, 0, 5), (1, 5, 9), (1, 18, 20), (1, 30, 31), (1, 18, 19), (2, 3, 50), (2, 4, 6), (2, 59, 60), (2, 59, 60), (3, 7, 8)]
    ranges = spark.createDataFrame(rows, "doc_id long, start long, end long").repartition(5)
    got = sorted(map(tuple, _joined_ranges(ranges, 10).select("doc_id", "start", "end").collect()))
    assert got == [(1, 0, 20), (1, 30, 31), (2, 3, 60), (3, 7, 8)]


def test_repeated_bytes_of_missing_and_repeated_ids(spark):
    text = " ".join(words(random.Random(8), 50))
    docs = docs_of(spark, [(None, text), (1, text), (1, text), (2, text), (3, text + text)])
    got = sorted((r["doc_id"] or 0, r["n_removed"], r["n_spans"]) for r in remove_repeated_bytes(docs).collect())
    n = len(text)
    assert got == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, n, 1), (3, 2 * n, 1)]


def test_suffix_ranks_follow_the_first_bytes():
    text = np.frombuffer(b"banana bandana " * 20, np.uint8)
    rank, raw = suffix_ranks(text, 20), text.tobytes()
    keys = [raw[i:i + 20] for i in range(len(raw))]
    inner = range(len(raw) - 20)
    assert all((rank[i] == rank[j]) == (keys[i] == keys[j]) and (rank[i] < rank[j]) == (keys[i] < keys[j]) for i in inner for j in inner)


def test_repeated_passages_go_and_unique_text_stays(spark):
    rng = random.Random(7)
    sentence = lambda: " ".join(words(rng, 11)) + ". "
    passage = "".join(sentence() for _ in range(8))
    texts = [(1, sentence() + passage + sentence()), (2, "".join(sentence() for _ in range(9))), (3, "cut off, " + passage + "end"), (4, None), (5, "")]
    got = {r["doc_id"]: r for r in remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert [got[i]["text"] for i in (1, 2, 4, 5)] == [texts[0][1], texts[1][1], None, ""]
    assert got[3]["text"] == "cut off, end" and got[3]["n_removed"] == 8


def test_copies_of_short_texts_and_of_text_without_punctuation_go(spark):
    rng = random.Random(12)
    passage, ideographs = " ".join(words(rng, 300)), "".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=400)))
    clause = " ".join(words(rng, 25))
    texts = [(1, "Short. Text."), (2, "short. text."), (3, clause), (4, clause), (5, passage), (6, passage), (7, "Short."), (8, " "), (9, " "),
             (10, " ".join([*words(rng, 40), passage])), (11, ideographs), (12, ideographs)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_spans(docs_of(spark, texts)).collect()}
    assert {i: got[i] for i in got if i != 10} == {i: "" if i in (2, 4, 6, 12) else text for i, text in texts if i != 10}
    assert len(got[10]) < 0.5 * len(passage)


def test_one_line_of_each_group_stays(spark):
    rng = random.Random(8)
    line = words(rng, 90)
    variants = [" ".join(line[:i] + ["changed"] + line[i + 1:]) for i in (3, 20, 33)]
    unique = " ".join(words(rng, 30))
    texts = [(1, f"{variants[0]}\n\n{unique}"), (2, f"{variants[1].upper()}\nown line"), (3, variants[2]), (4, None), (5, "own line \nown line"), (6, "")]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs_of(spark, texts)).collect()}
    assert got == {1: texts[0][1], 2: "own line", 3: "", 4: None, 5: "", 6: ""}


def test_many_variants_of_a_line_match_brute_force(spark):
    rng = random.Random(10)
    base = words(rng, 100)
    texts = []
    for i in range(90):
        line = list(base)
        for at in rng.sample(range(100), rng.choice((1, 2, 3, 8, 15))):
            line[at] = words(rng, 1)[0]
        texts.append((i, " ".join(line)))
    sets = {i: {text[at:at + 5] for at in range(len(text) - 4)} for i, text in texts}
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    first = components(sets, links)
    assert 10 < len(set(first.values())) < 80
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs_of(spark, texts)).collect()}
    assert got == {i: text if first[i] == i else "" for i, text in texts}


def test_small_changes_in_short_lines_and_unspaced_text(spark):
    rng = random.Random(11)
    line = " ".join(words(rng, 20))
    ideographs = "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 80)))
    link = "https://example.org/" + "".join(rng.choices("abcdefghij", k=80))
    pairs = [
        (line, line[:60] + "#" + line[61:]), (ideographs, ideographs[:40] + "x" + ideographs[41:]),
        ("internationalisation departments everywhere", "internationalisation departments everywhere!"), ("aaaaaa", "aaaaaaa"),
    ]
    apart = [(link, link[:30] + link[:29:-1]), ("abcd", "abce")]
    texts = [(2 * i + j, text) for i, pair in enumerate(pairs + apart) for j, text in enumerate(pair)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs_of(spark, texts)).collect()}
    assert got == {i: "" if i % 2 and i < 2 * len(pairs) else text for i, text in texts}


def test_leaks_with_new_numbers_and_names(spark):
    question = "A farmer sells 12 apples to Maria and 30 pears to Tom. How many of the 12 apples does Maria still need to pay for?"
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    again = question.replace("12", "55").replace("Maria", "Olga").replace("Tom", "Ivan")
    mixed = question.replace("12", "55", 1).replace("Maria", "Olga", 1)
    texts = [(1, f"Intro text here. {question} The end."), (2, again), (3, mixed), (4, "A farmer sells apples."), (5, None)]
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs_of(spark, texts), items).collect()}
    assert got == {(1, 7), (2, 7)}


def test_leaks_with_names_that_open_sentences(spark):
    question = "Maria buys 12 apples. Maria gives 5 to Tom and 3 to Ann. How many apples does Maria have left?"
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    texts = [
        (1, question.replace("Maria", "Olga")), (2, question.replace("Maria", "Olga Petrova").replace("5", "4").replace("3", "4")),
        (3, f"Question: {question}"), (4, question.replace("Maria gives", "Olga gives")), (5, f"So {question}"), (6, question.upper()),
    ]
    assert {r["doc_id"] for r in find_leaks(docs_of(spark, texts), items).collect()} >= {1, 2, 3, 5}
    assert 4 not in {r["doc_id"] for r in find_leaks(docs_of(spark, texts), items).collect()}


def test_verbatim_leaks_of_short_items_and_of_numbers(spark):
    items = [(1, "What is 12 + 35 - 7?"), (2, "Capital of Peru?"), (3, "Add 4, 8, 15, 16, 23 and 42.")]
    texts = [(i, f"Some text before. {text} And some after.") for i, text in items] + [(4, "What is 13 + 35 - 7? The capital of Chile.")]
    found = find_leaks(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["share"]) for r in found} == {(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 1, 1.0)}


def test_main_text_of_pages(spark):
    page = ('<html><head><title>t</title><script>x="</p>"</script></head><body><nav><a>Menu</a></nav><div class="cookie-notice">Accept</div>'
            "<article><h1>Head %d</h1><p>First&amp;  <b>bold</b><br>line.<p>Second</p></article><section class='comments'>No!</section><footer>Foot</footer>")
    plain = "<body><div class=menu>Menu</div><div class=story><p>Long story %d about things</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page % i) for i in range(5)] + [(10 + i, f"http://b.example/{i}", plain % i) for i in range(4)]
    rows += [(20, "http://a.example/x", None), (21, None, ""), (22, None, "<article>cut &lt;off")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Head {i} First& bold line. Second" for i in range(5)}, **{10 + i: f"Long story {i} about things" for i in range(4)}, 20: "", 21: "", 22: "cut <off"}


def test_pieces_round_trip_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(9)
    texts = [(i, " ".join(words(rng, rng.randint(1, 90)))) for i in range(60)] + [(70, None), (71, "Été, d'accord. x<|endoftext|>y 3,5"), (72, "w " * 700)]
    got = pack(token_pieces(docs_of(spark, texts), path, 256, 2), 256).toPandas()
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        own = got[got["doc_id"] == i].sort_values("start")
        assert b"".join(own["ids"]) == ids and set(own["doc_tokens"]) == {len(ids) // 4}
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 256


def test_plan_uses_each_piece_once():
    histogram = np.random.default_rng(1).integers(0, 50, 65)
    used = np.zeros(65, int)
    for mix in plan_mixes(histogram):
        assert sum(size * n for size, n in mix.classes.items()) <= 64
        for size, n in mix.classes.items():
            used[size] += n * mix.repeats
    assert (used[1:] == histogram[1:]).all()


def test_language_of_held_out_texts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = fit_language_model(docs.where("doc_id % 2 = 0"), pieces, documents_per_language=60)
    held = docs.where("doc_id % 2 = 1 and lang is not null")
    pairs = identify_language(held, model).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in pairs) >= 0.97 * len(pairs)
    odd = identify_language(docs_of(spark, [(1, None), (2, ""), (3, "12 !? ½ ² Ⅷ ①"), (4, "x" * 5000)]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and odd[3]["lang_pred"] in model.languages


@pytest.mark.parametrize("operator", [
    fingerprint_components, remove_repeated_bytes, remove_repeated_spans, remove_repeated_lines, scan_licences])
def test_empty_table(spark, operator):
    assert operator(docs_of(spark, [])).count() == 0


def test_texts_read_together_match_as_they_do_alone():
    """Questions and texts are made up for the test."""
    items = ["A train leaves Paris at 7 and travels 90 km in 2 hours.", "Name the capital."]
    windows = [w for item in items for w in Templates(5).windows(item, item=True)]
    wanted = np.zeros((2, 1 << FILTER_BITS), bool)
    for table, cells in zip(wanted, _cells(np.array([w[0] for w in windows], np.int64))):
        table[cells] = True
    texts = ["", None, "Nothing of the kind is asked in this text.", "Then a train leaves Rome at 9 and travels 70 km in 3 hours",
             "NAME", "Please name the capital", "the river", "12", "\n"]
    templates = Templates(5, wanted, {w[4] for w in windows if w[4]})
    alone = [bool(list(templates.windows(text))) for text in texts]
    assert templates.may_match(texts).tolist() == alone and alone == [i in (3, 5) for i in range(len(texts))]
