import random

import numpy as np
import pytest

from cdrlens.operators import influence
from cdrlens.operators.influence import subscriber_influence
from cdrlens.plans import landed


def solved(calls):
    """The influence of every subscriber as the solution of the linear equations."""
    names = sorted({name for call in calls for name in call})
    place = {name: i for i, name in enumerate(names)}
    n = np.zeros((len(names), len(names)))
    for caller, receiver in calls:
        n[place[receiver], place[caller]] += 1
    made = n.sum(axis=0)
    step = np.where(made > 0, n / np.maximum(made, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    return {name: (made[i], n[i].sum(), exact[i]) for name, i in place.items()}


def compare(rows, calls):
    expected = solved(calls)
    assert {row["phone_num"] for row in rows} == set(expected) and len(rows) == len(expected)
    for name, made, received, influence in rows:
        assert (made, received) == expected[name][:2]
        assert influence == pytest.approx(expected[name][2], rel=1e-4)
    assert sum(row["influence"] for row in rows) == pytest.approx(1)


RNG = random.Random(4)
NETWORKS = {
    "random": [(f"s{RNG.randint(0, 30)}", f"s{RNG.randint(20, 60)}") for _ in range(200)],
    "everybody calls one, who calls one back": [(f"s{i}", "hub") for i in range(40)] + [("hub", "s0")],
    "chain": [(f"s{i:02}", f"s{i + 1:02}") for i in range(30)],
    "pairs that only call each other": [("a", "b"), ("b", "a"), ("c", "a")],
}


@pytest.mark.parametrize("name", NETWORKS)
def test_influence_solves_the_equations(spark, name):
    calls = NETWORKS[name]
    other = [("VOICE", "z", "z"), ("SMS", "x", "y")]
    history = spark.createDataFrame([("VOICE", *call) for call in calls] + other, "call_type string, caller_num string, receiver_num string")
    compare(subscriber_influence(history).collect(), [call for call in calls if call[0] != call[1]])


def test_only_callers_take_part_in_the_repeated_steps(spark, monkeypatch):
    sizes, stored = {}, influence.stored

    def counted(table, name):
        result = stored(table, name)
        sizes[name] = result.count()
        return result

    monkeypatch.setattr(influence, "stored", counted)
    calls = [("VOICE", "a", f"s{i}") for i in range(20)] + [("VOICE", "b", "a"), ("VOICE", "a", "b")]
    subscriber_influence(spark.createDataFrame(calls, "call_type string, caller_num string, receiver_num string")).collect()
    assert sizes["subscribers"] == 22
    assert sizes.get("caller-weights") == 2


def test_no_calls_give_no_rows(spark):
    history = spark.createDataFrame([], "call_type string, caller_num string, receiver_num string")
    assert subscriber_influence(history).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence_from_landed_deliveries(spark, data_root, folder):
    calls = landed.call_history(spark, f"{data_root}/{folder}").where("call_type = 'VOICE' AND caller_num <> receiver_num")
    compare(landed.subscriber_influence(spark, f"{data_root}/{folder}").collect(), [tuple(c) for c in calls.select("caller_num", "receiver_num").collect()])
