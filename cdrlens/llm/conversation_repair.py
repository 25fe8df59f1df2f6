"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn, then user and assistant turns in alternation, ending
with the assistant; it may also be empty. Edits lead there: keep (K) a turn, delete (D) it, give it
another role (R), or insert (I) an empty one. A cost table over the turns, filled from the last one,
finds the cheapest edits. Where several ways cost the same, the one whose letters come first in the
alphabet is taken: edits on cheapest ways are ranked by their next 1, 2, 4, ... letters, each step
joining two ranks through a pointer that jumps twice as far, and the ranks choose the way.

A conversation takes one byte a turn while its edits are sought. Texts are only streamed in order,
so a conversation may have any number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
LETTERS = " DIKR"

# A turn's role, which is also the state of a conversation after it. State 0 is the beginning.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = ["", "system", "user", "assistant"]
FOLLOWING = [USER, USER, ASSISTANT, USER]
ALLOWED = {(OTHER, SYSTEM), (OTHER, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
SOUND_PAIRS = [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]

# A turn's code is its role plus four times its fault.
FAULTLESS, BLANK, DUPLICATE, TRUNCATED = range(4)

BLOCK_TURNS = 4096
BATCH_TURNS = 1 << 16

# Costs from each state to the end of a conversation once all turns are passed, and the inserts this takes.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
END_LETTERS = ["", "II", "I", ""]

REPAIR_TYPE = "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIR_SCHEMA = pa.schema(
    [("conversation", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())]
)
TURN_TYPE = "conversation long, role string, text string"
TURN_SCHEMA = pa.schema([("conversation", pa.int64()), ("role", pa.string()), ("text", pa.string())])


@cache
def edits(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, tuple]:
    """The cheapest edits at a turn, given the costs from each state after it.

    Returns the costs from each state before the turn, less the lowest one; the lowest one; and for each
    state the cheapest edits in the order of their letters, as (letter, whether it passes the turn, state).
    """
    role, fault = code % 4, code // 4
    extra = TRUNCATED_COST * (fault == TRUNCATED)
    ways = []
    for state, following in enumerate(FOLLOWING):
        found = {1: (DELETE_COST + after[state], 1, state)}
        if fault not in (BLANK, DUPLICATE):
            found[4] = (REROLE_COST + extra + after[following], 1, following)
            if (state, role) in ALLOWED:
                found[3] = (extra + after[role], 1, role)
        ways.append(found)
    passing = [min(found.values())[0] for found in ways]
    # An insert leads to a state of the same turn; two in a row may pay, more never do.
    costs = [min(passing[s], INSERT_COST + passing[n], 2 * INSERT_COST + passing[FOLLOWING[n]]) for s, n in enumerate(FOLLOWING)]
    for state, following in enumerate(FOLLOWING):
        ways[state][2] = (INSERT_COST + costs[following], 0, following)
    best = tuple(tuple((letter, *way[1:]) for letter, way in sorted(found.items()) if way[0] == costs[state]) for state, found in enumerate(ways))
    lowest = min(costs)
    return tuple(cost - lowest for cost in costs), lowest, best


def least_ways(blocks: list[list[tuple]]) -> list[list[tuple[str, int]]]:
    """For each block of turns and each state before it, the letters of the first of the cheapest ways
    through the block in alphabetical order, and the state after it. A block has each turn's cheapest edits."""
    # A node is a state before a turn or after the last one, where a way ends with letter 0.
    ends = tuple(((0, 0, state),) for state in range(4))
    nodes = [ways for block in blocks for turn in (*block, ends) for ways in turn]
    first = np.cumsum([0, *map(len, nodes)])
    letter, passes, state = np.array([edit for ways in nodes for edit in ways]).T
    node = np.repeat(np.arange(len(nodes)), np.diff(first))
    target = (node // 4 + passes) * 4 + state

    def leading(rank: np.ndarray) -> np.ndarray:
        """The edit of lowest rank at each node."""
        return np.lexsort([rank, node])[first[:-1]]

    rank, pointers = letter, [leading(letter)[target]]
    longest = 3 * max(map(len, blocks)) + 1
    while 1 << len(pointers) < 2 * longest:
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointers[-1]], return_inverse=True)
        pointers.append(pointers[-1][pointers[-1]])

    starts = 4 * np.cumsum([0, *(len(block) + 1 for block in blocks[:-1])])
    way = leading(rank)[(starts[:, None] + np.arange(4)).ravel()][:, None]
    for pointer in pointers:
        if not letter[way[:, -1]].any():
            break
        way = np.hstack([way, pointer[way]])
    written = np.frombuffer(LETTERS.encode(), np.uint8)[letter[way]]
    found = [(row.tobytes().decode().rstrip(), int(last)) for row, last in zip(written, state[way[:, -1]])]
    return [found[i : i + 4] for i in range(0, len(found), 4)]


def cheapest_audits(conversations: list[bytes]) -> list[tuple[int, str]]:
    """For each conversation, given as its turns' codes, the lowest cost and the first audit in alphabetical order."""
    costs, blocks, owners = [], [], []
    audits = [""] * len(conversations)
    states = [0] * len(conversations)

    def flush() -> None:
        for owner, ways in zip(owners, least_ways(blocks) if blocks else []):
            letters, states[owner] = ways[states[owner]]
            audits[owner] += letters
        blocks.clear()
        owners.clear()

    for owner, codes in enumerate(conversations):
        # From the last turn to the first; only the costs after each block are kept.
        after, total, marks = END_COSTS, 0, []
        for i in range(len(codes) - 1, -1, -1):
            if (i + 1) % BLOCK_TURNS == 0 or i == len(codes) - 1:
                marks.append(after)
            after, lowest, _ = edits(codes[i], after)
            total += lowest
        costs.append(total + after[0])
        for start, costs_after in zip(range(0, len(codes), BLOCK_TURNS), reversed(marks)):
            block = []
            for code in reversed(codes[start : start + BLOCK_TURNS]):
                costs_after, _, best = edits(code, costs_after)
                block.append(best)
            if blocks and (len(blocks) + 1) * max(len(block), *map(len, blocks)) > BATCH_TURNS:
                flush()
            blocks.append(block[::-1])
            owners.append(owner)
    flush()
    return [(cost, audit + END_LETTERS[state]) for cost, audit, state in zip(costs, audits, states)]


def _filled(name: str) -> Column:
    return F.coalesce(F.col(f"`{name}`"), F.lit(""))


def _turns(table: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The table's turns under fixed names, with a digest (``same``) that equal roles and texts share."""
    turns = table.select(
        F.col(f"`{conversation}`").cast("long").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"), _filled(role).alias("role"), _filled(text).alias("text")
    )
    return turns.withColumn("same", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))


# Spark sorts nulls first.
ORDER = ["conversation", "turn", "same"]


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Rows of sorted batches, one conversation after the other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, size = [], 0
    for conversation, rows in _by_conversation(batches):
        codes, low, high, distinct = bytearray(), None, None, 0
        for _, turn, code in rows:
            codes.append(code)
            if turn is not None and turn != high:
                low, high, distinct = turn if low is None else low, turn, distinct + 1
        found.append((conversation, high - low + 1 - distinct if distinct else 0, bytes(codes)))
        size += len(codes)
        if size > BATCH_TURNS:
            yield _repairs(found)
            found, size = [], 0
    if found:
        yield _repairs(found)


def _repairs(found: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
    rows = []
    for (conversation, gaps, codes), (cost, audit) in zip(found, cheapest_audits([codes for *_, codes in found])):
        code = np.frombuffer(codes, np.uint8)
        faults, roles = np.bincount(code // 4, minlength=4), code % 4
        illegal = int((~np.isin(roles[:-1] * 4 + roles[1:], SOUND_PAIRS)).sum())
        rows.append((conversation, gaps, *faults[1:].tolist(), illegal, cost, audit))
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), REPAIR_SCHEMA)], schema=REPAIR_SCHEMA)


def conversation_repairs(table: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's faults and cheapest repair.

    Turns are taken in ascending order, those without a number first; rows that share a number are
    taken in a fixed order. A null role or text is an empty one. ``gaps`` counts the numbers missing
    between the first and the last turn. Each turn's first fault counts: ``blank`` (white space only),
    ``duplicate`` (an earlier turn has the same role and text) or ``truncated`` (the text does not end
    with ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose roles do not follow each other.
    Roles are told by their first letter. Blank and duplicate turns must be deleted; a truncated one
    costs more if it stays. ``cost`` and ``audit`` are those of the cheapest edits.
    """
    turns = _turns(table, conversation, turn, role, text)
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    short = turns.select("conversation", "turn", "same", kind.alias("kind"), blank.alias("blank"), ended.alias("ended"))
    repeated = F.row_number().over(Window.partitionBy("conversation", "same").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), BLANK).when(repeated, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(FAULTLESS)
    coded = short.select("conversation", "turn", "same", (F.col("kind") + 4 * fault).cast("int").alias("code"))
    ordered = coded.repartition("conversation").sortWithinPartitions(*ORDER)
    return ordered.select("conversation", "turn", "code").mapInArrow(_summaries, REPAIR_TYPE)


def _edited(rows: Iterable[tuple], audit: str) -> Iterator[tuple[str, str]]:
    """The repaired turns of one conversation."""
    letters, state = iter(audit), OTHER
    for role, text in rows:
        while (letter := next(letters)) == "I":
            state = FOLLOWING[state]
            yield ROLE_NAMES[state], ""
        if letter == "R":
            state = FOLLOWING[state]
            yield ROLE_NAMES[state], text
        elif letter == "K":
            state = next(i for i, name in enumerate(ROLE_NAMES) if name[:1] == role[:1])
            yield role, text
    for _ in letters:
        state = FOLLOWING[state]
        yield ROLE_NAMES[state], ""


def _apply_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    written, size = [], 0
    for conversation, rows in _by_conversation(batches):
        audit = next(rows)[2]
        for role, text in _edited((row[1:] for row in rows), audit):
            written.append((conversation, role, text))
            size += len(text) + 50
            if size > 1 << 22:
                yield pa.record_batch([*map(pa.array, zip(*written))], schema=TURN_SCHEMA)
                written, size = [], 0
    if written:
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*written), TURN_SCHEMA)], schema=TURN_SCHEMA)


def repaired_turns(table: DataFrame, repairs: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """All conversations after their repairs: ``conversation``, ``role`` and ``text``, in order within each partition.

    ``repairs`` is what :func:`conversation_repairs` found for the same table. A conversation stays
    within one partition.
    """
    turns = _turns(table, conversation, turn, role, text).withColumn("is_turn", F.lit(True))
    # A conversation's audit comes before its turns, as a row of its own.
    audits = repairs.select("conversation", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = turns.unionByName(audits.withColumns({"same": F.lit(b""), "is_turn": F.lit(False)}))
    ordered = both.repartition("conversation").sortWithinPartitions(ORDER[0], "is_turn", *ORDER[1:])
    return ordered.select("conversation", "role", "text").mapInArrow(_apply_audits, TURN_TYPE)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as lines ``role:text``, for turns ordered as by :func:`repaired_turns`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conversation, rows in _by_conversation(batches):
            hashed, separator = hashlib.sha256(), ""
            for _, role, text in rows:
                hashed.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            found.append((conversation, hashed.hexdigest()))
        if found:
            yield pa.record_batch([pa.array([k for k, _ in found], pa.int64()), pa.array([d for _, d in found])], ["conversation", "sha256"])

    return turns.mapInArrow(digest, "conversation long, sha256 string")
