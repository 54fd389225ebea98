"""Cheapest repair of conversations into an optional system turn and whole user-assistant exchanges.

Each turn is reduced to a letter for its role and fault, and each conversation to blocks of letters.
Letters that often stand next to each other become symbols of one grammar for the whole corpus
(Re-Pair, many pairs a pass).  A symbol has a min-plus matrix: for each state in which its turns may
begin and end, the least cost of editing them and the way there.  Matrices are multiplied once per
symbol, from the letters up, and shared by all conversations in which the symbol occurs.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch

SPACE = " \t\n\x0b\x0c\r"
#: A turn's letter is LETTERS[4 * role + fault].
LETTERS = "abcdefghijklmnop"
SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: What the repaired turns so far are: none, a system turn only, up to a user's, up to an assistant's.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
#: The state after one more user or assistant turn.
FOLLOWING = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
REROLE, DELETE, INSERT, COMPLETE = 3, 4, 3, 3
NEVER = 1 << 40
#: Inserts that end a conversation properly from each state, and their cost.
ENDINGS = ("", "IJ", "J", "")
ENDING_COSTS = np.array([INSERT * len(e) for e in ENDINGS])
#: In ways, inserted and reroled assistant turns have letters of their own (J, S) beside I and R.
PLAIN = ("JS", "IR")


@dataclass
class Matrices:
    """``cost[x, s, t]`` of editing symbol ``x`` from state ``s`` to ``t``; the state between its two
    parts on the way (``via``); and the place of that way among those from ``s`` (``rank``).

    Ways from one state end in different states only if their edits differ, and none is the
    beginning of another, as each ends with the edit of the same last turn.  So the ranks of two
    parts give the rank of the whole, and no edits are spelled out to break ties.
    """

    cost: np.ndarray
    via: np.ndarray
    rank: np.ndarray

    def products(self, left: np.ndarray, right: np.ndarray) -> Matrices:
        first, second = self.cost[left], self.cost[right]
        total = first[:, :, :, None] + second[:, None]
        cost = np.minimum(total.min(axis=2), NEVER)
        order = np.where(total == total.min(axis=2)[:, :, None], self.rank[left][:, :, :, None], len(STATES))
        via = order.argmin(axis=2)
        among = np.take_along_axis(self.rank[left], via, 2) * len(STATES)
        among = among + self.rank[right][np.arange(len(left))[:, None, None], via, np.arange(len(STATES))]
        among = np.where(cost < NEVER, among, len(STATES) ** 2)
        return Matrices(cost, via, among.argsort(axis=2, kind="stable").argsort(axis=2))

    def extended(self, left: np.ndarray, right: np.ndarray) -> Matrices:
        new = self.products(left, right)
        return Matrices(*(np.concatenate([getattr(self, part), getattr(new, part)]) for part in ("cost", "via", "rank")))


def turn_ways(letter: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits of one turn, after any inserts, from each state to each other."""
    role, fault = divmod(letter, 4)
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state, cost, edits = start, 0, ""
        for _ in range(3):
            after = FOLLOWING[state]
            options = [(state, DELETE, "D")]
            if fault in (SOUND, TRUNCATED):
                extra = COMPLETE if fault == TRUNCATED else 0
                options.append((after, REROLE + extra, "R" if after == AFTER_USER else "S"))
                if (role, after) in ((USER, AFTER_USER), (ASSISTANT, AFTER_ASSISTANT)):
                    options.append((after, extra, "K"))
                if role == SYSTEM and state == NOTHING:
                    options.append((AFTER_SYSTEM, extra, "K"))
            for end, price, edit in options:
                way = (cost + price, edits + edit)
                if (start, end) not in best or _plain(way) < _plain(best[start, end]):
                    best[start, end] = way
            edits += "I" if after == AFTER_USER else "J"
            state, cost = after, cost + INSERT
    return best


def _plain(way: tuple[int, str]) -> tuple[int, str]:
    return way[0], way[1].translate(str.maketrans(*PLAIN))


TURN_WAYS = [turn_ways(letter) for letter in range(len(LETTERS))]


def turn_matrices() -> Matrices:
    cost = np.full((len(LETTERS), 4, 4), NEVER)
    rank = np.zeros_like(cost)
    for letter, ways in enumerate(TURN_WAYS):
        for (start, end), (price, _) in ways.items():
            cost[letter, start, end] = price
        for start in STATES:
            rank[letter, start] = np.argsort(np.argsort([_plain(ways.get((start, end), (0, "~")))[1] for end in STATES], kind="stable"))
    return Matrices(cost, np.zeros_like(cost), rank)


class Grammar:
    """Pairs of symbols by pass; letters are the first symbols, and each pair is a further one."""

    def __init__(self) -> None:
        self.left = self.right = np.zeros(0, np.int64)
        self.passes: list[tuple[np.ndarray, np.ndarray]] = []
        self.matrices = turn_matrices()

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        first = len(self.matrices.cost)
        codes = (left << 32) | right
        order = np.argsort(codes)
        self.passes.append((codes[order], first + order))
        self.matrices = self.matrices.extended(left, right)
        self.left, self.right = np.append(self.left, left), np.append(self.right, right)

    def compress(self, sequences: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """``(symbols, owner)``: the symbols of all sequences in a row, each with its sequence."""
        symbols = np.frombuffer("".join(sequences).encode(), np.uint8).astype(np.int64) - ord(LETTERS[0])
        owner = np.repeat(np.arange(len(sequences)), sequences.str.len())
        for codes, names in self.passes:
            pairs = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(codes, pairs), len(codes) - 1)
            found = (codes[at] == pairs) & (owner[:-1] == owner[1:])
            found = every_other(found)
            symbols[:-1][found] = names[at[found]]
            keep = np.append(True, ~found) if len(symbols) else found
            symbols, owner = symbols[keep], owner[keep]
        return symbols, owner


def every_other(found: np.ndarray) -> np.ndarray:
    """The first, third and so on of each run of neighbouring pairs, which overlap."""
    places = np.arange(len(found))
    start = np.maximum.accumulate(np.where(found & ~np.append(False, found[:-1])[: len(found)], places, 0)) if len(found) else places
    return found & ((places - start) % 2 == 0)


def learn_grammar(sequences: DataFrame, least_uses: int = 8, pairs_a_pass: int = 2048) -> Grammar:
    """Name the most frequent neighbours in ``sequences(sequence)``, pass by pass, as long as any
    pair occurs ``least_uses`` times.  Rarer pairs stay as they are, so both numbers only bound the
    grammar's size and change no result."""
    grammar = Grammar()
    while True:
        def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                symbols, owner = grammar.compress(batch["sequence"])
                same = owner[:-1] == owner[1:]
                pairs, uses = np.unique(((symbols[:-1] << 32) | symbols[1:])[same], return_counts=True)
                yield pd.DataFrame({"pair": pairs, "uses": uses})

        counted = sequences.mapInPandas(count_pairs, "pair long, uses long").groupBy("pair").agg(F.sum("uses").alias("uses"))
        frequent = counted.where(F.col("uses") >= least_uses).orderBy(F.desc("uses"), "pair").limit(pairs_a_pass).collect()
        if not frequent:
            return grammar
        pairs = np.array([r["pair"] for r in frequent])
        grammar.add(pairs >> 32, pairs & 0xFFFFFFFF)


def solve(sequences: pd.Series, grammar: Grammar) -> pd.DataFrame:
    """For each sequence, costs, ranks and edits by first and last state, and the best last state if
    it is a whole conversation."""
    symbols, owner = grammar.compress(sequences)
    matrices, left, right = grammar.matrices, grammar.left, grammar.right
    while len(symbols) > len(sequences):
        first = np.append(True, owner[1:] != owner[:-1])
        place = np.arange(len(symbols))
        odd = (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 1
        seconds = np.flatnonzero(odd)
        pairs, which = np.unique((symbols[seconds - 1] << 32) | symbols[seconds], return_inverse=True)
        symbols[seconds - 1] = len(matrices.cost) + which
        symbols, owner = symbols[~odd], owner[~odd]
        matrices = matrices.extended(pairs >> 32, pairs & 0xFFFFFFFF)
        left, right = np.append(left, pairs >> 32), np.append(right, pairs & 0xFFFFFFFF)
    spelled: dict[tuple[int, int, int], str] = {}

    def edits(symbol: int, start: int, end: int) -> str:
        if symbol < len(LETTERS):
            return TURN_WAYS[symbol][start, end][1]
        key = (symbol, start, end)
        if key not in spelled:
            via, pair = int(matrices.via[key]), symbol - len(LETTERS)
            spelled[key] = edits(int(left[pair]), start, via) + edits(int(right[pair]), via, end)
        return spelled[key]

    cost, rank = matrices.cost[symbols], matrices.rank[symbols]
    total = cost[:, NOTHING] + ENDING_COSTS
    last = np.where(total == total.min(axis=1)[:, None], rank[:, NOTHING], len(STATES)).argmin(axis=1)
    ways = [[edits(int(x), s, t) if matrices.cost[x, s, t] < NEVER else None for s in STATES for t in STATES] for x in symbols]
    return pd.DataFrame({"sequence": sequences.to_numpy(), "costs": list(cost.reshape(-1, 16)), "ranks": list(rank.reshape(-1, 16)), "ways": ways, "last": last})


def choose_states(blocks: pd.DataFrame) -> pd.DataFrame:
    """First and last states of the blocks of one long conversation on its cheapest way."""
    blocks = blocks.sort_values("first", ignore_index=True)
    costs = np.stack(blocks["costs"].to_numpy()).reshape(-1, 4, 4)
    ranks = np.stack(blocks["ranks"].to_numpy()).reshape(-1, 4, 4)
    onward = [ENDING_COSTS]
    for cost in costs[::-1]:
        onward.append((cost + onward[-1]).min(axis=1))
    state, starts, ends = NOTHING, [], []
    for cost, rank, rest in zip(costs, ranks, onward[-2::-1]):
        total = cost[state] + rest
        starts.append(state)
        state = int(np.where(total == total.min(), rank[state], len(STATES)).argmin())
        ends.append(state)
    return pd.DataFrame({"first": blocks["first"], "start": starts, "end": ends, "before": blocks["sequence"].str[-1].shift(1), "final": blocks.index == len(blocks) - 1})


def _identity(role: Column, text: Column) -> Column:
    return F.xxhash64(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))


def _marked(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """``(conv_id, turn, digest, place, letter)``; places rise along each conversation."""
    text = F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    initial = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    narrow = turns.select("conv_id", "turn", _identity(F.col("role"), F.col("text")).alias("digest"), role.alias("role"), fault.alias("fault"))
    order = ["conv_id", "turn", "digest"]
    placed = narrow.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = scratch.save(placed, "places")
    seen = placed.groupBy(F.col("conv_id").alias("conv"), F.col("digest").alias("same")).agg(F.min("place").alias("seen"), F.count("*").alias("copies"))
    seen = seen.where("copies > 1")
    marked = placed.join(seen, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("digest") == F.col("same")), "left")
    fault = F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("seen")), DUPLICATE).otherwise(F.col("fault"))
    return marked.select(*order, "place", F.substring(F.lit(LETTERS), F.col("role") * 4 + fault + 1, F.lit(1)).alias("letter"))


def plan_repairs(turns: DataFrame, block: int = 4096) -> tuple[DataFrame, DataFrame]:
    """``(report, edits)`` for ``turns(conv_id, turn, role, text)``.

    A conversation's turns are taken by ``turn``, nulls first, equal numbers in a fixed order of
    their contents.  A turn is blank, or repeats the role and text of an earlier one, or is truncated
    (does not end in ``.``, ``!`` or ``?``).  Edits keep a turn, give it the role of user or
    assistant (cost 3), delete it (4; blank and repeated turns must go) or insert an empty user or
    assistant turn (3); a truncated turn that stays costs 3.  The result has at most a system turn,
    then exchanges of user and assistant.  Of equally cheap repairs, the first in the alphabet of
    their edits is taken.

    ``report``: per conversation the numbers of missing ``gaps`` in ``turn``, of ``blank``,
    ``duplicate`` and ``truncated`` turns, of ``illegal`` neighbours, the ``cost`` and the edits in
    order as ``audit`` (``K``, ``R``, ``D``, ``I``).  ``edits``: per turn what to do there, for
    ``repaired_turns`` and ``repaired_digests``.

    Long conversations are cut into blocks of ``block`` turns that are solved apart and joined by
    their states, so one conversation may be any part of the table.  Null roles and texts are empty
    ones, a null ``conv_id`` is a conversation of its own, other columns are ignored and an empty
    table gives empty results.
    """
    scratch = Scratch(turns.sparkSession, "dialogue-repair")
    marked = _marked(turns, scratch)
    rows = F.array_sort(F.collect_list(F.struct("place", "turn", "digest", "letter")))
    blocks = marked.groupBy("conv_id", F.floor(F.col("place") / block).alias("block")).agg(rows.alias("rows"))
    sequence = F.array_join(F.col("rows.letter"), "")
    blocks = scratch.save(blocks.select("conv_id", F.col("rows")[0]["place"].alias("first"), "rows", sequence.alias("sequence")), "blocks")

    sequences = scratch.save(blocks.select("sequence").distinct(), "sequences")
    grammar = learn_grammar(sequences)
    kinds = "sequence string, costs array<long>, ranks array<long>, ways array<string>, last long"
    solved = scratch.save(sequences.mapInPandas(lambda batches: (solve(b["sequence"], grammar) for b in batches if len(b)), kinds), "solved")

    several = blocks.groupBy("conv_id").count().where("count > 1").select(F.col("conv_id").alias("conv"))
    long = blocks.join(several, F.col("conv_id").eqNullSafe(F.col("conv")), "left_semi").select("conv_id", "first", "sequence")
    long = long.join(solved.select("sequence", "costs", "ranks"), "sequence")
    states = long.groupBy("conv_id").applyInPandas(choose_states, "first long, start long, end long, before string, final boolean")

    chosen = blocks.join(solved, "sequence").join(states, "first", "left")
    chosen = chosen.withColumns({"start": F.coalesce("start", F.lit(NOTHING)), "end": F.coalesce("end", "last"), "final": F.coalesce("final", F.lit(True))})
    at = (F.col("start") * 4 + F.col("end")).cast("int")
    ending = F.when(F.col("final"), F.get(F.array(*map(F.lit, ENDINGS)), F.col("end").cast("int"))).otherwise("")
    way = F.concat(F.get("ways", at), ending)
    cost = F.get("costs", at) + INSERT * F.length(ending)
    chosen = scratch.save(chosen.select("conv_id", "first", "rows", "sequence", "before", way.alias("way"), cost.alias("cost")), "chosen")

    steps = F.regexp_extract_all("way", F.lit(r"([IJ]*[DKRS](?:[IJ]+\z)?)"), F.lit(1))
    edits = chosen.select("conv_id", F.explode(F.arrays_zip("rows", steps.alias("step"))).alias("row"))
    edits = edits.select("conv_id", "row.rows.turn", "row.rows.digest", "row.rows.place", "row.step")
    return _report(chosen, marked.select("conv_id", "turn").distinct()), edits


def _report(chosen: DataFrame, numbers: DataFrame) -> DataFrame:
    letters = F.concat(F.coalesce("before", F.lit("")), "sequence")
    roles = F.translate(letters, LETTERS, "ssssuuuuaaaaoooo")
    pairs = F.regexp_count(roles, F.lit("(?=(?:su|ua|au))"))

    def with_fault(fault: int) -> Column:
        return F.regexp_count("sequence", F.lit(f"[{LETTERS[fault::4]}]"))

    parts = chosen.select("conv_id", "first", F.translate("way", *PLAIN).alias("way"), "cost", with_fault(BLANK).alias("blank"), with_fault(DUPLICATE).alias("duplicate"),
                          with_fault(TRUNCATED).alias("truncated"), (F.length(letters) - 1 - pairs).alias("illegal"))
    both = parts.unionByName(numbers, allowMissingColumns=True)
    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    ways = F.array_sort(F.collect_list(F.when(F.col("way").isNotNull(), F.struct("first", "way"))))
    return both.groupBy("conv_id").agg(missing.cast("long").alias("gaps"), *(F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
                                       F.array_join(ways["way"], "").alias("audit"))


def _with_texts(turns: DataFrame, edits: DataFrame, *keys: str) -> DataFrame:
    """Edits and the turns that they are for, next to each other; each text is moved once."""
    texts = turns.select("conv_id", "turn", _identity(F.col("role"), F.col("text")).alias("digest"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    both = edits.unionByName(texts, allowMissingColumns=True)
    return both.repartition(*keys).sortWithinPartitions("conv_id", "turn", "digest", F.asc_nulls_last("place"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conv_id, place, number, edit, role, text)`` of each turn that stays or is new, and one row
    with no edit for each that goes."""
    waiting: deque[tuple[int, str]] = deque()
    for batch in batches:
        for conv, place, step, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "step", "role", "text"))):
            if step is not None:
                waiting.append((place, step))
                continue
            place, step = waiting.popleft()
            for number, edit in enumerate(step):
                if edit in "IJ":
                    yield conv, place, number, "I", "user" if edit == "I" else "assistant", ""
                elif edit == "D":
                    yield conv, place, number, None, None, None
                else:
                    yield conv, place, number, "K" if edit == "K" else "R", {"K": role, "R": "user", "S": "assistant"}[edit], text


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv_id, place, number, edit, role, text)``: the repaired conversations, in the order of
    ``place`` and ``number``, from the same ``turns`` that ``plan_repairs`` had."""
    conv = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv}, place long, number int, edit string, role string, text string"
    names = [part.split()[0] for part in schema.split(", ")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        rows: list[tuple] = []
        size = 0
        for row in _edited(_noting_type(batches, found := [])):
            types = types or [found[0], pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]
            if row[3] is not None:
                rows.append(row)
                size += len(row[5])
            if size > 1 << 24 or len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return _with_texts(turns, edits, "conv_id", "turn", "digest").mapInArrow(apply, schema)


def repaired_digests(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: a digest of each repaired conversation, its turns written as
    ``role:text`` and joined by line breaks.  Texts pass through in order and are not gathered."""
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, state, begun, seen = None, hashlib.sha256(), False, False
        found: list[pa.DataType] = []
        for conv, _, _, edit, role, text in _edited(_noting_type(batches, found)):
            if seen and conv != current:
                done.append((current, state.hexdigest()))
                state, begun = hashlib.sha256(), False
            current, seen = conv, True
            if edit is not None:
                state.update((("\n" if begun else "") + f"{role}:{text}").encode())
                begun = True
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (found[0], pa.string()))], ["conv_id", "repaired_sha256"])
                done = []
        if seen:
            done.append((current, state.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (found[0], pa.string()))], ["conv_id", "repaired_sha256"])

    return _with_texts(turns, edits, "conv_id").mapInArrow(digest, schema)


def _noting_type(batches: Iterator[pa.RecordBatch], found: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """The batches; ``found`` gets the type of ``conv_id``."""
    for batch in batches:
        if not found:
            found.append(batch.schema.field("conv_id").type)
        yield batch
