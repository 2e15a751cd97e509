"""Rolling viewers, catalog entries in force and peaks of viewers on made-up records."""

import datetime as dt
import random

from lessonlens.operators import joins
from lessonlens.plans import viewing
from lessonlens.plans.viewing import peak_viewers, rolling_viewers, with_catalog_entry

D, T = dt.date, dt.datetime
SCHEMA = "uid bigint, course_id bigint, lesson_id bigint, duration bigint, start_time timestamp_ntz, day date"


def view(uid, course, start, seconds, day=None):
    return (uid, course, None, seconds, start, day or start.date())


def test_rolling_viewers_equal_plain_counts(spark):
    rng = random.Random(1)
    first = D(2017, 1, 1)
    days = [rng.choice([0, 1, 2, 5, 9, 30, 31, 64, 70]) for _ in range(60)] + [0, 90]
    rows = [(rng.choice([None, 1, 2, 3, 4, 5]), first + dt.timedelta(days=d)) for d in days]
    activity = spark.createDataFrame(rows, "uid long, day date")
    for width in (1, 28):
        got = dict(map(tuple, rolling_viewers(activity, width).collect()))
        calendar = [first + dt.timedelta(days=d) for d in range(91)]
        assert got == {d: len({u for u, seen in rows if u and d - dt.timedelta(days=width) < seen <= d}) for d in calendar}
    assert rolling_viewers(activity.limit(0)).collect() == []


def test_the_newest_earlier_catalog_entry_counts(spark):
    snapshots = spark.createDataFrame([
        (1, 3, "b ", 1, 1, D(2017, 2, 1)), (1, 2, "b ", 2, 1, D(2017, 2, 1)), (1, None, None, 1, 1, D(2017, 2, 1)),
        (1, None, None, 1, 1, D(2017, 3, 1)), (2, 1, "a", 1, 1, D(2017, 3, 1)),
    ], "course_id bigint, term_id int, subject string, play_type int, commodity_status int, day date")
    at = lambda course, *day: view(1, course, T(*day), None)
    rows = [at(1, 2017, 1, 31), at(1, 2017, 2, 1), at(1, 2017, 2, 28), at(1, 2017, 2, 28), at(1, 2017, 3, 2), at(2, 2017, 2, 1), at(3, 2017, 3, 9)]
    found = with_catalog_entry(spark.createDataFrame(rows, SCHEMA), snapshots)
    assert found.columns[:6] == [c.split(" ")[0] for c in SCHEMA.split(", ")]
    none, old = (None,) * 4, (D(2017, 2, 1), [2, 3], ["b "], True)
    assert sorted((r["course_id"], r["day"], tuple(r)[6:]) for r in found.collect() if r["snapshot_day"]) == [
        (1, D(2017, 2, 1), old), (1, D(2017, 2, 28), old), (1, D(2017, 2, 28), old), (1, D(2017, 3, 2), (D(2017, 3, 1), [], [], False))]
    assert sorted((r["course_id"], tuple(r)[6:]) for r in found.collect() if not r["snapshot_day"]) == [(1, none), (2, none), (3, none)]


def test_peaks_by_hand(spark):
    """Repeated views count once, ends don't count, and views pass midnight."""
    rows = [
        view(1, 7, T(2017, 5, 1, 10), 3600), view(1, 7, T(2017, 5, 1, 10, 30), 3600), view(1, 7, T(2017, 5, 1, 10), 3600),
        view(2, 7, T(2017, 5, 1, 11, 30), 60),                        # begins when user 1 has gone
        view(3, 7, T(2017, 5, 1, 23), 7200), view(4, 7, T(2017, 5, 2, 0, 30), 60),
        view(5, 8, T(2017, 5, 1, 12), 2 * 86400), view(6, 8, T(2017, 5, 1, 12), 43200),  # the second ends at midnight
        view(None, 9, T(2017, 5, 1), 60), view(1, 9, T(2017, 5, 1), 0), view(1, 9, T(2017, 5, 1), None),
    ]
    got = sorted(map(tuple, peak_viewers(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert got == [
        (7, D(2017, 5, 1), 1, T(2017, 5, 1, 10)), (7, D(2017, 5, 2), 2, T(2017, 5, 2, 0, 30)),
        (8, D(2017, 5, 1), 2, T(2017, 5, 1, 12)), (8, D(2017, 5, 2), 1, T(2017, 5, 2)), (8, D(2017, 5, 3), 1, T(2017, 5, 3))]


def test_peaks_of_a_popular_course(spark):
    """One course has a third of the made-up views; each day is walked in few or many pieces."""
    rng = random.Random(2)
    rows = [view(rng.randrange(40), rng.choice([1, 1, 2, 3, 4]), T(2017, 5, 1) + dt.timedelta(seconds=rng.randrange(3 * 86400)), rng.choice([5, 900, 9000])) for _ in range(600)]
    want = {}
    spans = [(c, u, s, s + dt.timedelta(seconds=n)) for u, c, _, n, s, _ in rows]
    for course in (1, 2, 3, 4):
        own = [x[1:] for x in spans if x[0] == course]
        instants = {s for _, s, _ in own} | {T(2017, 5, d) for d in range(1, 6)}
        for at in sorted(instants):
            n = len({u for u, s, e in own if s <= at < e})
            if n > want.get((course, at.date()), (0,))[0]:
                want[course, at.date()] = (n, at)
    for slots in (1, 96):
        got = peak_viewers(spark.createDataFrame(rows, SCHEMA), slots).collect()
        assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def test_tasks_grow_with_the_records(spark, monkeypatch):
    """A task's share stays bounded: more records are dealt to more tasks, in every step of the peaks."""
    assert joins.task_count(spark.range(5000), rows=100) == 50
    monkeypatch.setattr(viewing, "task_count", lambda df: 37)
    plan = peak_viewers(spark.createDataFrame([view(1, 7, T(2017, 5, 1, 10), 3600)], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [course_id") >= 4 and plan.count("], 37") >= 4
