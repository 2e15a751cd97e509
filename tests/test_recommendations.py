"""Recommendations from similar users against a plain computation, and their backtest by hand."""

import random
from collections import defaultdict
from statistics import correlation, mean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lessonlens.operators import similarity
from lessonlens.plans.recommendations import backtest, recommend_teachers, watched_together

SCHEMA = "uid long, teacher_id long, completion double"


def made_ratings(seed, users=60, teachers=12):
    """Made-up ratings: repeated pairs, missing values, users with equal values, one teacher whom most had."""
    rng = random.Random(seed)
    rows = [(u, 0, rng.choice([0.2, 0.5, 0.9])) for u in range(users) if u % 5]
    rows += [(rng.randrange(users), rng.randrange(teachers), rng.choice([None, 0.1, 0.3, 0.3, 0.7, 1.0])) for _ in range(users * 5)]
    return rows + [(u, t, 0.3) for u in (900, 901) for t in range(4)] + rows[:20]


def plain_scores(rows):
    values, had = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    for u, t, c in rows:
        had[u].add(t)
        if c is not None:
            values[u][t].append(c)
    means = {u: {t: mean(c) for t, c in own.items()} for u, own in values.items()}
    out = {}
    for u, own in means.items():
        sums = defaultdict(lambda: [0.0, 0.0])
        for v, other in means.items():
            both = sorted(own.keys() & other.keys())
            sides = [[m[t] for t in both] for m in (own, other)]
            if u == v or len(both) < 2 or any(max(s) - min(s) < 1e-12 for s in sides):
                continue
            if (s := correlation(*sides)) > 1e-9:
                for t, m in other.items():
                    sums[t][0] += s * m
                    sums[t][1] += s
        scores = sorted((-round(a / b, 9), t) for t, (a, b) in sums.items() if t not in had[u])
        out[u] = [(t, -s) for s, t in scores[:10]]
    return {u: x for u, x in out.items() if x}


@pytest.mark.parametrize("blocks", [{}, {"block_users": 9, "step": 50}])
def test_recommendations_equal_a_plain_computation(spark, blocks):
    rows = made_ratings(3)
    found = defaultdict(list)
    for r in sorted(recommend_teachers(spark.createDataFrame(rows, SCHEMA), **blocks).collect()):
        found[r["uid"]].append((r["rank"], r["teacher_id"], r["score"]))
    want = plain_scores(rows)
    assert found.keys() == want.keys() and len(want) > 30
    for u, own in want.items():
        assert [(k, t) for k, t, _ in found[u]] == [(k, t) for k, (t, _) in enumerate(own, 1)]
        assert [s for *_, s in found[u]] == pytest.approx([s for _, s in own], abs=2e-9)


def test_a_teacher_whom_everybody_had_is_spread_over_tasks(spark, monkeypatch):
    """Each task sees two blocks of users at most, whatever they had."""
    values = spark.range(400).selectExpr("id as user", "explode(array(0L, id % 3 + 1)) as item", "rand(1) as value")
    scores = similarity.scores_of_new_items(values, block_users=20)
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow [low" in plan
    blocks = values.selectExpr("pmod(xxhash64(user), 20) as own").groupBy("own").count().agg({"count": "max"}).first()[0]
    assert blocks < 400 * 2 / 5


def test_users_meet_only_where_they_share_two_teachers(spark):
    """300 pairs of users with teachers of their own: copies of users stay as few, however many blocks they would fill."""
    values = spark.range(600).selectExpr("id as user", "explode(array(2 * floor(id / 2), 2 * floor(id / 2) + 1)) as item", "cast(item % 2 as double) as value")
    scores = similarity.scores_of_new_items(values.unionAll(values.selectExpr("user", "10000 + user as item", "0.5D")), block_users=4)
    assert sorted(map(tuple, scores.collect())) == [(u, 10000 + (u ^ 1), 0.5) for u in range(600)]
    dealt = scores._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow [low" in dealt and "part" in dealt.split("FlatMapGroupsInArrow [low")[1].split("]")[0]


def test_blocks_without_similar_users_give_no_score(spark):
    values = spark.createDataFrame([(1, 10, 0.1), (1, 11, 0.9), (2, 10, 0.9), (2, 11, 0.1), (2, 12, 0.5)], "user long, item long, value double")
    assert similarity.scores_of_new_items(values).collect() == []


def test_backtest_by_hand(spark):
    """Made-up users: 1 and 2 agree on teachers 1 and 2; 2 also had 3 and 4, so 1 is given these two."""
    before = spark.createDataFrame([(1, 1, 0.1), (1, 2, 0.9), (2, 1, 0.2), (2, 2, 0.8), (2, 3, 0.7), (2, 4, 0.6), (3, 1, None)], SCHEMA)
    after = [(1, 3, None), (1, 3, 0.5), (1, 9, 0.5), (1, 1, 0.1), (2, 1, 0.4), (3, 2, 0.5), (4, 1, 0.5)]
    got = {r["uid"]: tuple(r)[1:] for r in backtest(before, spark.createDataFrame(after, SCHEMA)).collect()}
    assert got == {1: (2, 2, 1, 0.5, 0.5, 0.5), 3: (0, 1, 0, None, 0.0, None), 4: (0, 1, 0, None, 0.0, None)}


def test_the_later_snapshot_never_changes_what_is_recommended(spark):
    rows = made_ratings(5)
    before = spark.createDataFrame(rows, SCHEMA)
    everyone = sorted({u for u, _, _ in rows})
    given = lambda after: {r["uid"]: r["recommended"] for r in backtest(before, spark.createDataFrame(after, SCHEMA)).collect()}
    one, other = given([(u, 500, 1.0) for u in everyone]), given([(u, 600 + u, 0.0) for u in everyone for _ in range(2)])
    assert one == other and max(one.values()) > 3


@pytest.mark.parametrize("blocks", [{}, {"block_items": 7, "slice_users": 20, "step": 10}])
def test_courses_watched_together_equal_plain_sets(spark, blocks):
    """One course has most of the made-up viewers, and one viewer watched every course."""
    rng = random.Random(3)
    rows = [(u, 100 + min(rng.randrange(40), rng.randrange(40))) for u in range(90) for _ in range(6)]
    rows += [(u, 100) for u in range(0, 90, 2)] + [(5, 100 + c) for c in range(40)] + [(None, 101), (None, 102), (777, 999), (778, 139)]
    activity = spark.createDataFrame(rows + rows[:50], "uid long, course_id long")
    courses = spark.createDataFrame([(100 + c,) for c in range(38)] + [(500,)], "course_id long")
    viewers = {}
    for user, course in rows:
        if user is not None and course < 138:
            viewers.setdefault(course, set()).add(user)
    want = []
    for course, own in viewers.items():
        alike = sorted((-len(own & v) / len(own | v), other, len(own & v)) for other, v in viewers.items() if other != course and own & v)[:10]
        want += [(course, rank, other, shared, -s) for rank, (s, other, shared) in enumerate(alike, 1)]
    assert sorted(map(tuple, watched_together(activity, courses, **blocks).collect())) == sorted(want)
    assert watched_together(activity.limit(0), courses, **blocks).collect() == []


def test_pairs_of_courses_take_little_room():
    """A user's courses are neither copied for every block nor, if they are many, listed pair by pair."""
    def room(users, courses, blocks=40):
        user, block = np.repeat(np.arange(users), courses), np.tile(np.arange(courses) % blocks, users)
        place = np.tile(np.arange(courses) // blocks, users)
        dealt = pa.Table.from_batches(similarity._pairs_of_items(user, block, place, blocks, courses, 1000))
        return sum(len(pc.list_flatten(dealt[name])) for name in similarity.DEALT)

    assert room(500, 3) == 500 * 3
    assert room(1, 2000) < 2000 * 45
