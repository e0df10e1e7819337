"""User visits from a stream equal those worked out event by event."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

from emporium.plans.catalog import stream_user_visits
from emporium.streaming.sessions import EVENTS, run_user_visits
from tests.conftest import data_dir
from tests.helpers import as_bag

START = datetime(2024, 1, 1)
GAP, DELAY = timedelta(minutes=30), timedelta(hours=2)


def expected_visits(events):
    """(user, start, end, events) for (user, time) pairs."""
    visits = []
    for user, moment in sorted(events, key=lambda e: (e[0] is None, e[0] or 0, e[1])):
        if visits and visits[-1][0] == user and moment - visits[-1][2] < GAP:
            visits[-1][2:] = [moment, visits[-1][3] + 1]
        else:
            visits.append([user, moment, moment, 1])
    return [tuple(v) for v in visits]


def append(spark, source, events):
    rows = [(i, moment, user, "view", 1.0, None) for i, (user, moment) in enumerate(events)]
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(f"{source}/events.parquet")


def visits_of(rows, *status):
    return as_bag([(r.user_id, r.started_at, r.ended_at, r.n_events) for r in rows if r.status in status])


def test_sample_in_one_batch(spark):
    sample = str(data_dir() / "sf0.001")
    events = [(r.user_id, r.ts) for r in spark.read.parquet(f"{sample}/events.parquet").collect()]
    rows = stream_user_visits(spark, sample).collect()
    assert visits_of(rows, "closed", "open") == as_bag(expected_visits(events))
    assert visits_of(rows, "late") == []


def test_batches_late_events_and_bounded_state(spark, scratch):
    rng = random.Random(5)
    source, job = f"{scratch}/source", f"{scratch}/job"
    taken, late, latest = [], Counter(), None
    for number in range(4):
        # User 1 is busy, user None unknown; some events come up to five hours late.
        moments = [START + timedelta(hours=6 * number, minutes=rng.randrange(360) - rng.choice([0, 0, 60, 300])) for _ in range(150)]
        events = [(rng.choice([1, 1, 1, 2, 3, None]), moment) for moment in moments] + [(2, None)]
        append(spark, source, events)
        for user, moment in events:
            if moment is None or latest and moment < latest - DELAY:
                late[user] += 1
            else:
                taken.append((user, moment))
        latest = max([m for m in moments] + [latest or START])
        rows = run_user_visits(spark, source, job).collect()
        assert visits_of(rows, "closed", "open") == as_bag(expected_visits(taken))
        counted = Counter()
        for row in rows:
            if row.status == "late":
                counted[row.user_id] += row.n_events
        assert counted == late
        still_open = [r for r in rows if r.status == "open"]
        assert all(r.ended_at + GAP + DELAY > latest for r in still_open)
    assert late[1] > 0
    assert os.path.exists(f"{job}/open")


def test_visits_at_the_borders(spark, scratch):
    source, job = f"{scratch}/source", f"{scratch}/job"
    almost = timedelta(minutes=30) - timedelta(microseconds=1)
    append(spark, source, [(1, START), (1, START + almost), (1, START + almost + GAP), (2, START), (2, START)])
    rows = run_user_visits(spark, source, job).collect()
    assert visits_of(rows, "open") == as_bag([(1, START, START + almost, 2), (1, START + almost + GAP, START + almost + GAP, 1), (2, START, START, 2)])
