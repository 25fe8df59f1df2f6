import hashlib
import random

import pytest

from cdrlens.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, same string"
# Made-up turns for the tests.
TEXTS = ["Fine.", "Why?", "Go on", " \t\n", "", "No!  \n", None, " "]
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", None]


def faults(turns):
    """Each turn's first fault, compared with all turns before it."""
    found = []
    for i, turn in enumerate(turns):
        text = turn[1].strip(" \t\n\v\f\r")
        found.append("blank" if not text else "duplicate" if turn in turns[:i] else "" if text[-1] in ".!?" else "truncated")
    return found


def cheapest(turns):
    """All edits that lead to a sound conversation, tried one by one: the lowest cost and the first audit in alphabetical order."""
    found = faults(turns)
    best = (3 * len(turns), "D" * len(turns), [])

    def go(i, last, cost, audit, kept):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and last in ("", "a"):
            best = min(best, (cost, audit, kept))
        following = {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        go(i, following[0], cost + 2, audit + "I", kept + [(following, "")])
        if i == len(turns):
            return
        role, text = turns[i]
        go(i + 1, last, cost + 3, audit + "D", kept)
        if found[i] in ("blank", "duplicate"):
            return
        extra = found[i] == "truncated"
        go(i + 1, following[0], cost + 2 + extra, audit + "R", kept + [(following, text)])
        if role[:1] == following[0] or (role[:1], last) == ("s", ""):
            go(i + 1, role[0], cost + extra, audit + "K", kept + [(role, text)])

    go(0, "", 0, "", [])
    return best


def plain_repair(turns):
    found, (cost, audit, kept) = faults(turns), cheapest(turns)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    return (*(found.count(name) for name in ("blank", "duplicate", "truncated")), illegal, cost, audit), digest


def repaired(table):
    names = ["conv_id", "turn", "role", "text"]
    repairs = cr.conversation_repairs(table, *names).persist()
    digests = cr.conversation_digests(cr.repaired_turns(table, repairs, *names))
    found = {row[0]: tuple(row[1:]) for row in repairs.collect()}
    sums = dict(map(tuple, digests.collect()))
    return found, sums


def test_repairs_equal_a_search_through_all_edits(spark):
    rng = random.Random(12)
    conversations = {k: [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 6))] for k in [None, *range(250)]}
    rows = [(k, 2 * i + (i > 2), *turn, "x") for k, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    found, digests = repaired(spark.createDataFrame(rows, SCHEMA))
    assert len(found) == len(conversations)
    for key, turns in conversations.items():
        expected, digest = plain_repair([(role or "", text or "") for role, text in turns])
        gaps = len(turns) - 1 + (len(turns) > 3)
        assert found[key] == (gaps, *expected), turns
        assert digests.get(key, hashlib.sha256(b"").hexdigest()) == digest


def test_blocks_do_not_change_repairs(monkeypatch):
    rng = random.Random(4)
    conversations = [bytes(rng.choice([1, 2, 3, 0, 6, 7, 9, 14, 15]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    whole = cr.cheapest_audits(conversations)
    monkeypatch.setattr(cr, "BLOCK_TURNS", 7)
    monkeypatch.setattr(cr, "BATCH_TURNS", 100)
    assert cr.cheapest_audits(conversations) == whole


def test_turns_without_numbers_come_first_and_equal_numbers_stay_together(spark):
    rows = [(1, 5, "assistant", "Yes.", ""), (1, None, "user", "Hm?", ""), (1, 5, "assistant", "Yes.", ""), (2, None, "user", "A.", "")]
    found, _ = repaired(spark.createDataFrame(rows, SCHEMA))
    assert found == {1: (0, 0, 1, 0, 1, 3, "KKD"), 2: (0, 0, 0, 0, 0, 2, "KI")}
    found, digests = repaired(spark.createDataFrame([], SCHEMA))
    assert not found and not digests
