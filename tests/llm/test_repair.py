"""Conversation repairs against a plain search that compares whole audits, on made-up conversations."""

import hashlib
import random
import re
from functools import cache

import pytest

from pingpaths.llm.repair import repair_reports, repaired_turns

WHITE = " \t\n\x0b\x0c\r"


def _plain(rows):
    """Report of one conversation, given as (turn, role, text)."""
    rows = sorted(((t is not None, t or 0), r or "", x or "") for t, r, x in rows)
    turns = [t for (known, t), *_ in rows if known]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] or "-" for _, role, _ in rows]

    @cache
    def best(i, before, inserted=0):
        """Cost, audit and lines of the best repair from row i on, after a turn with the initial `before`."""
        options = [(0, "", ())] if i == len(rows) and before in ("", "a") else []
        after = "a" if before == "u" else "u"
        name = {"u": "user", "a": "assistant"}[after]

        def option(cost, edit, lines, rest):
            options.append((cost + rest[0], edit + rest[1], lines + rest[2]))

        if i < len(rows):
            _, role, text = rows[i]
            flaw = 3 if faults[i] == "truncated" else 0
            option(4, "D", (), best(i + 1, before))
            if faults[i] not in ("blank", "duplicate"):
                option(3 + flaw, "R", (f"{name}:{text}",), best(i + 1, after))
                if before + initials[i] in ("s", "u", "su", "ua", "au"):
                    option(flaw, "K", (f"{role}:{text}",), best(i + 1, initials[i]))
        if inserted < 3:
            option(3, "I", (f"{name}:",), best(i, after, inserted + 1))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = best(0, "")
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def _conversations(n, most, seed=5):
    draw = random.Random(seed)
    for i in range(n):
        for turn in range(draw.randint(1, most)):
            turn = draw.choice([turn, turn, turn, turn + 3, turn - 1, None])
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            yield i, turn, role, draw.choice(["Yes.", "No!", "So? \n", "cut off", " \t", "", None, f"{turn}."])


@pytest.mark.parametrize("segment_turns", [1, 3, 1024])
def test_repairs_are_the_cheapest(spark, segment_turns):
    rows = list(_conversations(300, 9))
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, id string")
    repaired = repaired_turns(turns, segment_turns=segment_turns)
    found = {r["conv_id"]: r.asDict() for r in repair_reports(repaired).collect()}
    assert len(found) == 300
    for i in found:
        assert found[i] == {"conv_id": i} | _plain([r[1:] for r in rows if r[0] == i]), [r for r in rows if r[0] == i]


def test_repaired_conversations_are_good(spark):
    turns = spark.createDataFrame(list(_conversations(3, 400)), "conv_id long, turn long, role string, text string")
    rows = repaired_turns(turns, segment_turns=50).orderBy("conv_id", "place", "step").collect()
    for i in range(3):
        kept = "".join(r["role"][0] for r in rows if r["conv_id"] == i and r["edit"] != "D")
        assert re.fullmatch("(s?(ua)+)?", kept)
    assert sum(r["edit"] != "I" for r in rows) == turns.count()


def test_empty_table_and_null_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hm?"), (None, 2, "user", "Hm?")],
                                  "conv_id long, turn long, role string, text string")
    assert repair_reports(repaired_turns(turns.limit(0))).collect() == []
    [found] = repair_reports(repaired_turns(turns)).collect()
    assert (found["conv_id"], found["audit"], found["cost"]) == (None, "KDI", 7)
