"""Repairs of made-up conversations against a search through all edits."""

import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

from firmscope.llm.dialogue_repair import plan_repairs, repaired_digests, repaired_turns

LEGAL = re.compile(r"(s?(ua)+)?\Z")
TURNS = "conv_id long, turn long, role string, text string, place string, letter int"


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(rows):
    """The least ``(cost, edits)`` and the repaired turns, by trying every edit at every turn."""
    faults = faults_of(rows)

    def initials(done, initial):
        """Whether some legal conversation begins like this; ``done`` is s, u, a or empty."""
        return (done, initial) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    @lru_cache(None)
    def rest(at, done, inserts):
        options = []
        if at == len(rows) and done in ("", "a"):
            options.append((0, "", ()))
        if inserts < 3:
            for role in ("user", "assistant"):
                if initials(done, role[0]):
                    cost, edits, turns = rest(at, role[0], inserts + 1)
                    options.append((cost + 3, "I" + edits, ((role, ""), *turns)))
        if at < len(rows):
            role, text = rows[at]
            cost, edits, turns = rest(at + 1, done, 0)
            options.append((cost + 4, "D" + edits, turns))
            if faults[at] in (None, "truncated"):
                for new, price, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                    if initials(done, new[:1]):
                        cost, edits, turns = rest(at + 1, new[:1], 0)
                        options.append((cost + price + (3 if faults[at] else 0), edit + edits, ((new, text), *turns)))
        return min(options, default=(10**9, "", ()))

    return rest(0, "", 0)


def rows_of(rng, n):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    return [(rng.choice(roles), rng.choice(["Yes.", "No!", "so", "", " \t", "Well? ", "é.", f"t{i}.", f"u{i}"])) for i in range(n)]


def check(spark, conversations, **kwargs):
    rows = [(conv, turn, role, text, "x", 1) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    report, edits = plan_repairs(turns, **kwargs)
    got = {r["conv_id"]: r for r in report.collect()}
    digests = dict(map(tuple, repaired_digests(turns, edits).collect()))
    fixed = sorted(repaired_turns(turns, edits).collect(), key=lambda r: (r["conv_id"], r["place"], r["number"]))
    fixed = {conv: [(r["role"], r["text"]) for r in group] for conv, group in groupby(fixed, lambda r: r["conv_id"])}
    assert set(got) == set(conversations)
    for conv, turns in conversations.items():
        cost, audit, want = cheapest(tuple(turns))
        faults = faults_of(turns)
        initials = "".join((role or "o")[0] for role, _ in turns)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        r = got[conv]
        assert (r["cost"], r["audit"]) == (cost, audit), turns
        assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"]) == (0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal)
        assert fixed.get(conv, []) == list(want) and LEGAL.match("".join(role[0] for role, _ in want))
        assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in want).encode()).hexdigest()


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    rng = random.Random(11)
    check(spark, {i: rows_of(rng, rng.randint(1, 9)) for i in range(400)})


def test_long_conversations_are_solved_in_blocks(spark):
    rng = random.Random(12)
    check(spark, {0: rows_of(rng, 150), 1: rows_of(rng, 3), 2: [("user", "Same.")] * 60, 3: rows_of(rng, 90)}, block=7)


def test_odd_turns(spark):
    # Made-up rows: nulls everywhere, equal turn numbers, gaps and exact repeats.
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes."), (7, None, None, None), (7, 9, "user", "Go."), (7, 4, "assistant", "Ok."),
            (8, 3, "user", "A."), (8, 3, "user", "A."), (8, 5, "assistant", "B."), (9, None, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, edits = plan_repairs(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {None: (0, 0, 0, 0, 0, 0, "KK"), 7: (4, 1, 0, 0, 1, 10, "DIKKI"), 8: (1, 0, 1, 0, 1, 4, "KDK"), 9: (0, 1, 0, 0, 0, 4, "D")}
    assert repaired_turns(turns, edits).count() == 8
    report, edits = plan_repairs(turns.limit(0))
    assert report.count() == 0 and repaired_digests(turns.limit(0), edits).count() == 0
