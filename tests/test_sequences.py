"""Steps that users reach, against a walk over each user's events."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from emporium.operators.sequences import step_losses, steps_reached
from emporium.plans.catalog import purchase_path
from emporium.streaming.sessions import EVENTS
from tests.conftest import data_dir
from tests.helpers import as_bag


def walked(events, steps):
    """(user, step, event id) for (id, time, user, type) tuples."""
    at = {}
    for number, moment, user, kind in sorted((e for e in events if None not in e[:3]), key=lambda e: (e[1], e[0])):
        step = at.get(user, 0)
        if step < len(steps) and kind == steps[step]:
            at[user] = step + 1
            yield user, step + 1, number


def found(reached):
    return as_bag([(r.user_id, r.step, r.event_id) for r in reached.collect()])


def test_ties_repeated_steps_and_gaps(spark):
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    events = [
        (rng.choice([None, *range(900)]) if i % 50 == 0 else 1000 + i, start + timedelta(minutes=rng.randrange(40)), rng.choice([None, 1, 1, 1, *range(30)]), rng.choice(["a", "b", "c", None]))
        for i in range(400)
    ]
    events += [(5000, None, 1, "a"), (5001, start, 99, "c")]
    frame = spark.createDataFrame([(*e, None, None) for e in events], EVENTS)
    for steps in (["a", "b", "c"], ["a", "a", "b", "a"], ["x", "a"]):
        reached = steps_reached(frame, steps)
        expected = list(walked(events, steps))
        assert found(reached) == as_bag(expected)
        counts = [sum(step == number for _, step, _ in expected) for number in range(1, len(steps) + 2)]
        losses = {r.step: r for r in step_losses(reached).collect()}
        assert {n: (r.n_users, r.n_stopped) for n, r in losses.items()} == {
            n: (counts[n - 1], counts[n - 1] - counts[n]) for n in range(1, len(steps) + 1) if counts[n - 1]
        }
        assert all(r.pct_of_first == round(100 * r.n_users / counts[0], 2) for r in losses.values())


def test_sample(spark):
    sample = str(data_dir() / "sf0.001")
    events = [(r.event_id, r.ts, r.user_id, r.event_type) for r in spark.read.parquet(f"{sample}/events.parquet").collect()]
    expected = list(walked(events, ("signup", "view", "click", "purchase")))
    assert expected
    assert found(purchase_path(spark, sample)) == as_bag(expected)
