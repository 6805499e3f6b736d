"""Conversation repair against every possible edit of small made-up conversations."""

import hashlib
import itertools
import os
import random
import re

from deptrail.llm.turn_repair import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
TEXTS = ["Fine.", "Why?", "and then", "", " \t", None, "So. "]
ROLES = ["user", "assistant", "system", "tool", None, "user", "assistant"]


def _faults(turns):
    """(role, text, first fault) of each turn in order."""
    seen, found = set(), []
    for _, role, text in sorted((((t is not None, t or 0), r or " ", x if x is not None else " ") for t, r, x in turns)):
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def _brute(turns):
    """The cheapest edits, the first in the alphabet of those with equal cost, by trying all."""
    faults, inserts = _faults(turns), ["", "u", "a"]
    best = None
    for ways in itertools.product("DKua", repeat=len(faults)):
        if any(w != "D" and f in ("blank", "duplicate") for w, (_, _, f) in zip(ways, faults)):
            continue
        for added in itertools.product(*[inserts] * len(faults), [*inserts, "ua", "au"]):
            cost, audit, made = 0, "", []
            for more, way, (role, text, fault) in itertools.zip_longest(added, ways, faults, fillvalue=("",) * 3):
                cost += 2 * len(more)
                audit += "I" * len(more)
                made += [({"u": "user", "a": "assistant"}[m], "") for m in more]
                if isinstance(way, tuple):
                    continue
                cost += {"D": 3, "K": 0}.get(way, 2) + (way != "D" and fault == "truncated")
                audit += way if way in "DK" else "R"
                if way != "D":
                    made.append(({"u": "user", "a": "assistant"}.get(way, role), text))
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in made)):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in made)
    return best


def test_edits_are_the_cheapest_of_all(spark):
    rng = random.Random(3)
    chats = {i: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(1 + i % 3)]
             for i in range(150)}
    rows = [(i, *turn, "x") for i, turns in chats.items() for turn in turns]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(chats)
    for i, turns in chats.items():
        cost, audit, text = _brute(turns)
        row, faults = found[i], [f for *_, f in _faults(turns)]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest(), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        numbers = {t for t, *_ in turns if t is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [r[:1] for r, *_ in _faults(turns)]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_long_conversations_spill_and_give_the_same(spark, tmp_path):
    rng = random.Random(4)
    rows = [(None, i, rng.choice(ROLES), f"{i} {rng.choice(TEXTS)}", None) for i in range(30000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    in_memory, spilled = (repair_report(turns, memory=m).collect() for m in (1 << 30, 1 << 10))
    assert in_memory == spilled and len(spilled) == 1
    made = repaired_turns(turns, memory=1 << 10).orderBy("turn").collect()
    assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in made))
    text = "\n".join(f"{r.role}:{r.text}" for r in made)
    assert spilled[0].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert not [f for d, _, names in os.walk(folder) if "turn-repair" in d for f in names]


def test_conversations_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "", None)], SCHEMA)
    expected = spark.createDataFrame([(1,), (2,), (None,), (2,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(turns, expected).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert set(found) == {1, 2, None} and found[2][1:] == found[None][1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert (found[1].blank, found[1].cost, found[1].audit, found[1].repaired_sha256) == (1, 3, "D", empty)
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0
