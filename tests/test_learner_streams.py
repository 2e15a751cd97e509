"""Sessions and stalls from made-up records that arrive in several files, late and in any order within a day."""

import datetime as dt
import random

import pytest

from lessonlens.streaming import learners

D, T = dt.date, dt.datetime
SCHEMA = "uid bigint, course_id bigint, lesson_id bigint, duration bigint, start_time timestamp_ntz, day date"
JOBS = [learners.viewing_sessions_stream, learners.stalled_learners_stream]


def made_views(seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(900):
        start = T(2017, 3, 1) + dt.timedelta(minutes=rng.randrange(40 * 1440))
        late = rng.choice([0, 0, 0, 0, 1, 3, 5, 6])
        rows.append((rng.choice([None, *range(60)]), rng.randrange(4), rng.choice([None, 1, 2]), rng.choice([None, -5, 60, 1800, 90000]), start, start.date() + dt.timedelta(days=late)))
    return rows + rows[:40]


def land(spark, rows, folder, parts):
    """Write records day by day, dealt to files without splitting their order."""
    days = sorted({r[5] for r in rows})
    for k in range(parts):
        chosen = set(days[len(days) * k // parts:len(days) * (k + 1) // parts])
        yield lambda: spark.createDataFrame([r for r in rows if r[5] in chosen], SCHEMA).repartition(1).write.mode("append").parquet(f"{folder}/course_activity.parquet")


@pytest.mark.parametrize("job", JOBS)
def test_batches_and_restarts_change_nothing(spark, tmp_path, job):
    rows = made_views(4)
    for write in land(spark, rows, tmp_path / "whole", 1):
        write()
    want = sorted(map(tuple, job(spark, str(tmp_path / "whole")).collect()))
    random.Random(1).shuffle(rows)
    for write in land(spark, rows, tmp_path / "parts", 4):  # each part arrives after a run has stopped
        write()
        got = sorted(map(tuple, job(spark, str(tmp_path / "parts"), work=str(tmp_path / "work")).collect()))
    assert got == want and len(want) > 20
    assert sorted(map(tuple, job(spark, str(tmp_path / "parts"), work=str(tmp_path / "work")).collect())) == want


def run(spark, tmp_path, job, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(f"{tmp_path}/course_activity.parquet")
    return sorted(tuple(r)[1:] for r in job(spark, str(tmp_path), work=f"{tmp_path}/work").collect())


def test_a_late_view_joins_two_sessions(spark, tmp_path):
    view = lambda day, hour, minute, seconds, load=None: (1, hour, 5, seconds, T(2017, 3, day, hour, minute), D(2017, 3, load or day))
    at = lambda *x: T(2017, 3, *x)
    first = run(spark, tmp_path, JOBS[0], [view(1, 8, 0, 600), view(1, 9, 0, 600), view(1, 9, 40, 0)])
    assert first == [(at(1, 8), at(1, 8, 10), 1, 1, 600), (at(1, 9), at(1, 9, 10), 1, 1, 600), (at(1, 9, 40), at(1, 9, 40), 1, 1, 0)]  # exactly 30 idle minutes part
    second = run(spark, tmp_path, JOBS[0], [view(1, 8, 25, 60, load=6), view(1, 8, 40, 60, load=7)])  # the last is too late
    assert second[0] == (at(1, 8), at(1, 8, 26), 2, 1, 660) and len(second) == 3
    assert run(spark, tmp_path, JOBS[0], [view(1, 8, 45, 60, load=6)])[0] == (at(1, 8), at(1, 9, 10), 4, 2, 1320)


def test_open_state_is_dropped(spark, tmp_path):
    lesson = lambda day: (1, 1, day, 60, T(2017, 3, day, 8), D(2017, 3, day))
    for day in (1, 2, 28):
        run(spark, tmp_path, JOBS[0], [lesson(day)])
    kept = [spark.read.parquet(f"{tmp_path}/work/open-{k}").count() for k in (0, 1)]
    assert kept == [1, 2]  # batches 2 and 1


def test_a_stall_is_put_off_by_a_late_lesson_and_fires_once(spark, tmp_path):
    lesson = lambda day, load=None: (1, 1, day, 60, T(2017, 3, day, 8), D(2017, 3, load or day))
    stall = lambda day: (T(2017, 3, day, 8), T(2017, 3, day + 7, 8), day)
    assert run(spark, tmp_path, JOBS[1], [lesson(1), lesson(12)]) == []        # the 8th may still get late rows
    assert run(spark, tmp_path, JOBS[1], [lesson(8, load=12)]) == []           # and does: begun just within the week
    assert run(spark, tmp_path, JOBS[1], [lesson(24)]) == [stall(12)]
    assert run(spark, tmp_path, JOBS[1], [lesson(30)]) == [stall(12)]
