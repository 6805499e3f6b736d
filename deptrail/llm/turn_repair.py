"""Repair of damaged conversations by the cheapest edits of their turns.

All turns of a conversation meet in one task, sorted, and are read as a stream.
A dynamic program keeps the best edits for each place in the expected order of
roles: an optional system turn, then pairs of user and assistant. Its state is
so small that each distinct step is worked out once and then looked up, and a
step's number is all that a turn leaves behind as its backpointer. Once a
conversation ends, the backpointers are followed from its end and the edits
applied to its turns from the start. What a giant conversation leaves behind
beyond a bounded amount of memory goes to files in the shared folder.
"""

from __future__ import annotations

import hashlib
import pickle
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deptrail.llm.rows import map_rows
from deptrail.session import work_dir

#: What counts as white space in a text.
SPACE = " \t\n\x0b\x0c\r"
#: Costs of the edits; a kept or changed turn that breaks off costs `BROKEN` more.
RENAME, DELETE, INSERT, BROKEN = 2, 3, 2, 1
#: The places in the order of roles, named by the initial of the last turn; nothing yet is START.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Edits can lead from any place to any other for this cost, so dearer ways never win.
SLACK = RENAME + DELETE + INSERT
#: Turns in a block, and bytes of a conversation held in memory before blocks go to files.
BLOCK_TURNS, MEMORY = 4096, 64 << 20
REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


class Turn(NamedTuple):
    """What a turn's edits depend on: its role's initial, whether it must go, whether it breaks off."""
    initial: str
    useless: bool
    broken: bool


class Step(NamedTuple):
    """One turn's effect: the best ways `after` it, cheapest 0, as {place: (cost, rank)}, what the
    cheapest has cost more than before, and each place's way `back`: the place before and the edits."""
    after: tuple[tuple[str, int, int], ...]
    cost: int
    back: dict[str, tuple[str, str]]


BEGINNING = ((START, 0, 0),)


def following(place: str) -> str:
    """The role that comes next."""
    return ASSISTANT if place == USER else USER


def choices(place: str, turn: Turn) -> Iterator[tuple[int, str, str]]:
    """(cost, edits, new place) of each way to treat a turn, inserted turns before it included."""
    yield DELETE, "D", place
    if turn.useless:
        return
    for inserted in range(3):
        cost, edits, role = INSERT * inserted + BROKEN * turn.broken, "I" * inserted, following(place)
        if turn.initial == role or (turn.initial == SYSTEM and place == START):
            yield cost, edits + "K", turn.initial
        yield cost + RENAME, edits + "R", role
        place = role


def step(before: tuple[tuple[str, int, int], ...], turn: Turn) -> Step:
    """Of ways with equal cost, the one whose edits come first in the alphabet is best.

    No way's edits begin another's, as each ends with the edit of the same
    turn. So ways compare by their rank before this turn, then by what it adds.
    """
    best: dict[str, tuple[int, int, str, str]] = {}
    for place, cost, rank in before:
        for more, edits, new in choices(place, turn):
            way = (cost + more, rank, edits, place)
            best[new] = min(way, best.get(new, way))
    least = min(way[0] for way in best.values())
    best = {new: way for new, way in best.items() if way[0] <= least + SLACK}
    order = sorted(best, key=lambda new: best[new][1:3])
    return Step(tuple((new, best[new][0] - least, order.index(new)) for new in sorted(best)), least,
                {new: (way[3], way[2]) for new, way in best.items()})


class Steps:
    """Every step met so far, each worked out once and known by its number."""

    def __init__(self):
        self.numbers, self.steps = {}, []

    def number(self, ways: tuple[tuple[str, int, int], ...], turn: Turn) -> int:
        if (ways, turn) not in self.numbers:
            self.numbers[ways, turn] = len(self.steps)
            self.steps.append(step(ways, turn))
        return self.numbers[ways, turn]


def ending(ways: tuple[tuple[str, int, int], ...]) -> tuple[int, str, str]:
    """(cost, place, turns inserted at the end) of the best way to a complete conversation."""
    missing = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
    cost, _, end, place = min((cost + INSERT * len(missing[place]), rank, missing[place], place)
                              for place, cost, rank in ways)
    return cost, place, end


class Blocks:
    """Blocks of bytes in order; those beyond `memory` bytes are files in `folder`."""

    def __init__(self, folder: str, memory: int):
        self.folder, self.memory, self.blocks = folder, memory, []

    def add(self, block: bytes) -> None:
        if len(block) <= self.memory:
            self.memory -= len(block)
            self.blocks.append(block)
            return
        files, base = fs.FileSystem.from_uri(self.folder)
        files.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}"
        with files.open_output_stream(path) as file:
            file.write(block)
        self.blocks.append(path)

    def read(self, backwards: bool = False) -> Iterator[bytes]:
        """Every block, once; its file is deleted after that."""
        for block in self.blocks[::-1] if backwards else self.blocks:
            if isinstance(block, str):
                files, _ = fs.FileSystem.from_uri(self.folder)
                with files.open_input_stream(block) as file:
                    content = file.read()
                files.delete_file(block)
                yield content
            else:
                yield block


class Conversation:
    """Reads the turns of one conversation; then gives its faults, edits and repaired turns."""

    def __init__(self, turns: Iterable[tuple], known: Steps, folder: str, memory: int):
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        numbers, first, last, previous = 0, None, None, None
        ways, steps = BEGINNING, known.steps
        pointers, self.texts = Blocks(folder, memory // 2), Blocks(folder, memory // 2)
        waiting, passed = [], array("H")
        size = 0
        for number, role, text, repeated in turns:
            if number is not None and number != last:
                first, last, numbers = number if first is None else first, number, numbers + 1
            content = text.rstrip(SPACE)
            broken = content[-1:] not in (".", "!", "?")
            self.blank += not content
            self.duplicate += bool(content and repeated)
            self.truncated += bool(content and not repeated and broken)
            self.illegal += previous is not None and previous + role[:1] not in ("su", "ua", "au")
            previous = role[:1]
            turn = Turn(previous if previous in ("s", "u", "a") else "-", not content or repeated, broken)
            passed.append(known.number(ways, turn))
            ways, more, _ = steps[passed[-1]]
            self.cost += more
            waiting.append((role, text))
            size += len(text)
            if len(waiting) == BLOCK_TURNS or size > memory // 8:
                pointers.add(passed.tobytes())
                self.texts.add(pickle.dumps(waiting))
                waiting, passed, size = [], array("H"), 0
        pointers.add(passed.tobytes())
        self.texts.add(pickle.dumps(waiting))
        self.gaps = last - first + 1 - numbers if numbers else 0

        more, place, end = ending(ways)
        self.cost += more
        edits = [end]
        for block in pointers.read(backwards=True):
            for number in reversed(array("H", block)):
                place, edit = steps[number].back[place]
                edits.append(edit)
        self.audit = "".join(reversed(edits))

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of each turn that the repaired conversation has; can be read once."""
        turns = (turn for block in self.texts.read() for turn in pickle.loads(block))
        place = START
        for edit in self.audit:
            role, text = ("", "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            if edit == "K":
                place = role[:1]
            else:
                place = following(place)
                role = ROLES[place]
            yield edit, role, text


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and `repeated` (an equal turn came before), a task for each conversation."""
    blank = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"),
                        F.coalesce("text", blank).alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (rows.withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))


def _conversations(rows: Iterator[tuple], folder: str, memory: int) -> Iterator[tuple[object, Conversation]]:
    known = Steps()
    for key, turns in groupby(rows, key=lambda row: row[0]):
        yield key, Conversation((turn[1:] for turn in turns), known, folder, memory)


def repair_report(turns: DataFrame, expected: DataFrame | None = None, memory: int = MEMORY) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and a digest of what they give.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    are taken by number, nulls first, and those with one number by role and
    text. A null role or text is one space. Each turn counts for its first
    fault: `blank` (no text), `duplicate` (role and text came before) or
    `truncated` (does not end with a full stop, exclamation or question mark).
    `gaps` counts missing turn numbers, `illegal` neighbours whose roles do
    not follow each other. `audit` has a letter for each edit in order: Keep,
    Rename the role, Delete, Insert an empty turn. `repaired_sha256` is the
    digest of the repaired turns, `role:text` joined by line feeds.

    Conversations of `expected` (a column conv_id) that have no turns get a
    row with zeros and an empty audit. An empty table gives an empty result.
    """
    folder = work_dir(turns.sparkSession, "turn-repair")

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, found in _conversations(rows, folder, memory):
            digest, between = hashlib.sha256(), b""
            for _, role, text in found.repaired():
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield (key, found.gaps, found.blank, found.duplicate, found.truncated, found.illegal,
                   found.cost, found.audit, digest.hexdigest())

    kind = turns.schema["conv_id"].dataType.simpleString()
    made = map_rows(_sorted_turns(turns), report, REPORT.format(id=kind))
    if expected is None:
        return made
    wanted = expected.select(F.col("conv_id").alias("wanted")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (wanted.join(made, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("wanted").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def repaired_turns(turns: DataFrame, memory: int = MEMORY) -> DataFrame:
    """The turns of every repaired conversation: conv_id, turn (from 0), role, text and `edit`.

    The rules are those of `repair_report`. A conversation of which nothing is
    left has no rows.
    """
    folder = work_dir(turns.sparkSession, "turn-repair")

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, found in _conversations(rows, folder, memory):
            for turn, (edit, role, text) in enumerate(found.repaired()):
                yield key, turn, role, text, edit

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_rows(_sorted_turns(turns), repaired,
                    f"conv_id {kind}, turn long, role string, text string, edit string")
