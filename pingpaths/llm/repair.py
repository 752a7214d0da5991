"""Repairing the turn structure of conversations with the cheapest edits.

A good conversation is empty, or one or more pairs of a user and an assistant turn, after a system turn or without one.
Turns without text and repeated turns are deleted. Every other turn is kept, given the other role or deleted,
and empty turns are inserted, so that the total cost is least; of equally cheap repairs, the one whose audit, the
initials of its edits, comes first in the alphabet is taken.

Conversations of any length are cut into segments that are solved at once. In a segment, the cost of every way
through is found from its last turn back. The audits along the cheapest ways are ranked by their first edits, then by
twice as many, and so on; the same doubled steps later lead along the way that was chosen.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingpaths.config import checkpointed
from pingpaths.llm.rows import sized

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE = " \t\n\x0b\x0c\r"
#: What came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may be written next after each of them, and what is missing at the end.
NEXT = (USER, USER, ASSISTANT, USER)
MISSING = (0, 2, 1, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Codes of turns: the role's initial, plus 4 if the turn must go, plus 8 if its text is cut off. 12 fills up segments.
INITIALS, MUST_GO, CUT_OFF, FILL = "-sua", 4, 8, 12
FAULTS = {"blank": MUST_GO, "duplicate": MUST_GO, "truncated": CUT_OFF}
SEGMENT_TURNS = 1 << 10
_NEVER = 1 << 40
#: Turns of all segments that are solved at once, fill included.
_BATCH_TURNS = 1 << 15


def _edits(code: int, state: int) -> Iterator[tuple[int, str, int]]:
    """Cost, audit and new state of every way to pass a turn, with up to two turns inserted before it."""
    if code == FILL:
        yield 0, "", state
        return
    kind, flaw = code % 4, TRUNCATED if code & CUT_OFF else 0
    for inserted in range(3):
        cost, audit = inserted * INSERT, "I" * inserted
        yield cost + DELETE, audit + "D", state
        if not code & MUST_GO:
            yield cost + flaw + RENAME, audit + "R", NEXT[state]
            if kind == NEXT[state] or (kind, state) == (SYSTEM, START):
                yield cost + flaw, audit + "K", kind
        state = NEXT[state]


_WAYS = [(code, state, *way) for code in range(FILL + 1) for state in range(4) for way in _edits(code, state)]
AUDITS = sorted({audit for *_, audit, _ in _WAYS})
#: Of each code, state and next state: the least cost, with the place of the audit behind it.
_STEP = np.full((FILL + 1, 4, 4), _NEVER * len(AUDITS))
for _code, _state, _cost, _audit, _new in _WAYS:
    _STEP[_code, _state, _new] = min(_STEP[_code, _state, _new], _cost * len(AUDITS) + AUDITS.index(_audit))


class Segments:
    """Segments of equal length, given as codes, with the cheapest ways from every first to every last state.

    `costs` and `ranks` have a value for each segment, first and last state. Ranks put the audits of a segment in
    alphabetical order.
    """

    def __init__(self, codes: np.ndarray):
        many, turns = codes.shape
        cost = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, _NEVER), (many, 4, 4))
        audits = np.zeros((turns + 1, many, 4, 4), np.int64)
        states = np.zeros((turns + 1, many, 4, 4), np.int64)
        states[turns] = np.arange(4)[:, None]
        for i in range(turns - 1, -1, -1):
            ways = _STEP[codes[:, i]][:, :, :, None] + cost[:, None] * len(AUDITS)
            states[i] = ways.argmin(axis=2)
            cost, audits[i] = np.divmod(ways.min(axis=2), len(AUDITS))
            cost = np.minimum(cost, _NEVER)
        self.costs, self.audits = cost, audits
        # `jumps[k]` leads from each turn and state over 2**k turns, or to the end.
        ranks, self.jumps = audits, [states]
        segment, last = np.arange(many)[:, None, None], np.arange(4)
        while 1 << len(self.jumps) - 1 < turns:
            there = np.minimum(np.arange(turns + 1) + (1 << len(self.jumps) - 1), turns)[:, None, None, None]
            states = self.jumps[-1]
            ahead = ranks[there, segment, states, last]
            ranks = np.unique(ranks * (ahead.max() + 1) + ahead, return_inverse=True)[1].reshape(ranks.shape)
            self.jumps.append(self.jumps[-1][there, segment, states, last])
        self.ranks = ranks[0]

    def way(self, segment: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """The state before each turn, and the place of each turn's audit."""
        turns = len(self.audits) - 1
        states = np.zeros(turns + 1, np.int64)
        states[0] = first
        for k in range(len(self.jumps) - 1, -1, -1):
            at = np.arange(0, turns, 2 << k)
            at = at[at + (1 << k) < turns]
            states[at + (1 << k)] = self.jumps[k][at, segment, states[at], last]
        return states[:turns], self.audits[np.arange(turns), segment, states[:turns], last]


def _solved(all_codes: Sequence[np.ndarray]) -> Iterator[tuple[int, Segments, int]]:
    """Each segment's number, with the batch in which it was solved and its place there."""
    order = sorted(range(len(all_codes)), key=lambda i: len(all_codes[i]))
    while order:
        size = len(all_codes[order[-1]])
        some = [order.pop() for _ in range(min(len(order), max(1, _BATCH_TURNS // size)))]
        codes = np.full((len(some), size), FILL)
        for row, i in enumerate(some):
            codes[row, :len(all_codes[i])] = all_codes[i]
        segments = Segments(codes)
        yield from ((i, segments, row) for row, i in enumerate(some))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and ranks of the ways through each segment."""
    for batch in batches:
        found = {i: (part.costs[row].ravel(), part.ranks[row].ravel())
                 for i, part, row in _solved([np.array(c.as_py()) for c in batch["codes"]])}
        columns = ([found[i][j] for i in range(len(found))] for j in range(2))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["segment"], *(pa.array(c, pa.list_(pa.int64())) for c in columns)],
            ["id", "segment", "costs", "ranks"])


def chained(segments: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """First and last state of each segment of a conversation, from the costs and ranks of its segments."""
    left, choices = np.array(MISSING) * INSERT, []
    for costs, ranks in reversed(segments):
        total = costs.reshape(4, 4) + left
        choices.append(np.lexsort((ranks.reshape(4, 4), total), axis=1)[:, 0])
        left = total.min(axis=1)
    states = [START]
    for choice in reversed(choices):
        states.append(int(choice[states[-1]]))
    return list(itertools.pairwise(states))


def _by_id(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns), strict=True))
    return itertools.groupby(rows, key=lambda row: row[0])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states between the segments of each conversation, whose segments follow each other."""
    for conversation, rows in _by_id(batches, "id", "segment", "costs", "ranks"):
        parts = [(segment, np.array(costs), np.array(ranks)) for _, segment, costs, ranks in rows]
        ways = chained([part[1:] for part in parts])
        yield pa.RecordBatch.from_arrays(
            [pa.array([conversation] * len(parts), pa.int64()), pa.array([part[0] for part in parts], pa.int64()),
             *(pa.array(states, pa.int32()) for states in zip(*ways, strict=True)),
             pa.array([False] * (len(parts) - 1) + [True])], ["id_", "segment_", "first", "last", "ends"])


_STEPS = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())]))


def _steps(audit: str, state: int) -> tuple[dict, ...]:
    """The edits of one turn, with the role of turns that are written or renamed."""
    out = []
    for edit in audit:
        out.append({"edit": edit, "role": ROLES[NEXT[state]] if edit in "IR" else None})
        state = NEXT[state] if edit in "IR" else state
    return tuple(out)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits at each turn. Turns missing at the end are added to the last one."""
    known = {(audit, state): _steps(AUDITS[audit], state) for audit in range(len(AUDITS)) for state in range(4)}
    for batch in batches:
        places = batch["places"].to_pylist()
        first, last, ends = (batch[c].to_pylist() for c in ("first", "last", "ends"))
        for i, part, row in _solved([np.array(c.as_py()) for c in batch["codes"]]):
            states, audits = part.way(row, first[i], last[i])
            steps = [known[a, s] for a, s in zip(audits.tolist(), states.tolist(), strict=True)][:len(places[i])]
            if ends[i]:
                steps[-1] += _steps("I" * MISSING[last[i]], last[i])
            yield pa.RecordBatch.from_arrays([pa.array(places[i], pa.int64()), pa.array(steps, _STEPS)], ["place", "steps"])


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, kept turns included.

    A turn's first fault counts: `blank` (only white space), `duplicate` (role and text came before) or `truncated`
    (the last character is none of `.!?`). Blank and duplicate turns are deleted. Renaming costs 3, deleting 4,
    inserting 3, and a truncated turn that stays 3.

    Returns the id, `place` and `step` (the order of the edits), `edit` (K keep, R rename, D delete, I insert), `role` and
    `text` after it, and of the given turn, unless the edit is I, the turn column, `given_role` and `fault`.

    Turns are put in order by number, then role, then text; nulls come first. Repeated rows are turns of their own. Null
    roles and texts count as empty, and an empty role can't be kept. Null ids form one conversation.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    order = ["id", "turn", "role", "text", "copy"]
    bare = F.rtrim(F.col("text"), F.lit(WHITE))
    rows = checkpointed(
        turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), text("role"), text("text"))
        .withColumn("copy", F.monotonically_increasing_id())  # parts long runs of equal rows
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("digest", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    repeated = checkpointed(rows.groupBy("id", "digest").agg(F.min("place").alias("first_place"), F.count(F.lit(1)).alias("n"))
                            .where("n > 1").drop("n").withColumnRenamed("id", "id_"))
    fault = (F.when(bare == "", "blank").when(F.col("place") > F.col("first_place"), "duplicate")
             .when(~F.substring(bare, -1, 1).isin(*".!?"), "truncated"))
    faults = checkpointed(
        rows.select("id", "place", "digest", F.substring("role", 1, 1).alias("initial"),
                    F.substring(bare, -1, 1).alias("text"))
        .join(sized(repeated), F.col("id").eqNullSafe(F.col("id_")) & (rows["digest"] == repeated["digest"]), "left")
        .select("id", "place", "initial", fault.alias("fault")))
    kind = F.greatest(F.instr(F.lit(INITIALS), F.col("initial")) - 1, F.lit(0))
    code = F.when(F.col("initial") == "", 0).otherwise(kind) + sum(
        F.when(F.col("fault") == name, flag).otherwise(0) for name, flag in FAULTS.items())
    segments = checkpointed(
        faults.groupBy("id", F.floor(F.col("place") / segment_turns).alias("segment"))
        .agg(F.sort_array(F.collect_list(F.struct("place", code.cast("int").alias("code")))).alias("turns"))
        .select("id", "segment", F.col("turns.code").alias("codes"), F.col("turns.place").alias("places")))
    ways = (segments.select("id", "segment", "codes")
            .mapInArrow(_measure, "id long, segment long, costs array<long>, ranks array<long>")
            .repartition("id").sortWithinPartitions("id", "segment")
            .mapInArrow(_choose, "id_ long, segment_ long, first int, last int, ends boolean"))
    edits = (segments.join(ways, F.col("id").eqNullSafe(F.col("id_")) & (F.col("segment") == F.col("segment_")))
             .select("codes", "places", "first", "last", "ends")
             .mapInArrow(_edit, "place long, steps array<struct<edit string, role string>>"))
    given = lambda name: F.when(F.col("done.edit") != "I", F.col(name))
    return (rows.drop("digest").join(faults.select("place", "fault"), "place").join(edits, "place")
            .select("*", F.posexplode("steps").alias("step", "done"))
            .select(F.col("id").alias(id_col), "place", "step", "done.edit",
                    F.coalesce("done.role", "role").alias("role"),
                    F.when(F.col("done.edit") == "I", "").otherwise(F.col("text")).alias("text"),
                    given("turn").alias(turn_col), given("role").alias("given_role"), given("fault").alias("fault")))


def repair_reports(repaired: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row for each conversation of `repaired_turns`: what was wrong, and what the repair did.

    Returns the id, `gaps` (numbers missing between the first and the last turn), the turns with each fault, `illegal`
    (neighbours whose roles don't follow each other), `cost`, `audit` (the initials of all edits) and
    `repaired_sha256` (of role, colon and text of the turns that remain, joined by newlines).
    """
    columns = [id_col, "edit", "role", "text", turn_col, "given_role", "fault"]
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, edits in _by_id(batches, *columns):
            out = dict.fromkeys(numbers, 0) | {id_col: conversation}
            text, audit, joint, before, least, seen = hashlib.sha256(), [], b"", None, None, None
            for _, edit, role, content, turn, given, fault in edits:
                audit.append(edit)
                out["cost"] += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit]
                if edit != "D":
                    text.update(joint + f"{role}:{content}".encode())
                    joint = b"\n"
                    out["cost"] += TRUNCATED if fault == "truncated" else 0
                if edit == "I":
                    continue
                if fault:
                    out[fault] += 1
                out["illegal"] += before is not None and before + given[:1] not in ("su", "ua", "au")
                before = given[:1]
                if turn is not None:
                    out["gaps"] += 0 if seen is None else max(turn - seen - 1, 0)
                    seen = turn
            yield pa.RecordBatch.from_pylist([out | {"audit": "".join(audit), "repaired_sha256": text.hexdigest()}], schema=schema)

    schema = pa.schema([(id_col, pa.int64()), *((n, pa.int64()) for n in numbers), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])
    return (repaired.select(*columns, "place", "step").repartition(id_col).sortWithinPartitions(id_col, "place", "step")
            .mapInArrow(report, f"{id_col} long, {', '.join(f'{n} long' for n in numbers)}, audit string, repaired_sha256 string"))
