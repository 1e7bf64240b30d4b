"""The reach plan against choosing publishers one after another in plain Python, on made-up requests."""

import random

import pytest

from ctrlab.operators.reach import reach_plan


def expected_plan(rows, steps):
    users = {}
    for publisher, user in rows:
        if publisher is not None and user is not None:
            users.setdefault(publisher, set()).add(user)
    everyone, reached, plan = set().union(*users.values()) if users else set(), set(), []
    while len(plan) < steps and reached < everyone:
        name = min(users, key=lambda p: (-len(users[p] - reached), p))
        new = len(users[name] - reached)
        reached |= users[name]
        plan.append((len(plan) + 1, name, len(users[name]), new, len(reached), len(reached) / len(everyone)))
    return plan


@pytest.mark.parametrize("first_compared", [1, 3, 500])
def test_plan_equals_plain_greedy_choice(spark, first_compared):
    rng = random.Random(first_compared)
    names = ["", None, "Ünited", "zz", *(f"p{k}" for k in range(12))]
    rows = [(rng.choice(names[:rng.randint(1, len(names))]), rng.choice([None, "", *map(str, range(60))])) for _ in range(300)]
    got = reach_plan(spark.createDataFrame(rows * 2, "publisher string, user string"), 8, first_compared=first_compared)
    assert [tuple(row) for row in got.collect()] == expected_plan(rows, 8)


def test_plan_ends_when_everyone_is_reached(spark):
    rows = [("b", "1"), ("a", "1"), ("c", None), (None, "2")]
    assert [tuple(row) for row in reach_plan(spark.createDataFrame(rows, "publisher string, user string")).collect()] == [
        (1, "a", 1, 1, 1, 1.0)]
    assert reach_plan(spark.createDataFrame([], "publisher string, user string")).count() == 0
