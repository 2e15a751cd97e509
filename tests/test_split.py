"""Exact seeded split: exact size, no loss or copy, independent of partitioning."""

import math

from pyspark.sql import functions as F

from lessonlens.operators.scaling import min_max_scale, ranges_long
from lessonlens.operators.split import exact_split


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_is_exact_and_whole(spark):
    base = spark.range(1003).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"))
    hot = spark.range(400).select(F.lit(5).cast("bigint").alias("a"), F.lit(5).cast("bigint").alias("b"))
    df = base.unionByName(hot)  # one row repeated 400 times
    out = exact_split(df, 0.8, seed=0)
    n = df.count()
    assert out.where("is_train").count() == math.floor(0.8 * n)
    assert _rows(out.drop("is_train")) == _rows(df)


def test_copies_of_a_hot_row_are_split_exactly(spark, monkeypatch):
    from lessonlens.operators import split
    monkeypatch.setattr(split, "BLOCK", 4)
    base = spark.range(30).select((F.col("id") % 5).alias("a"))
    hot = spark.range(395).select(F.lit(7).cast("bigint").alias("a"))
    df = base.unionByName(hot)
    for seed in range(4):
        out = exact_split(df, 0.5, seed=seed)
        assert out.where("is_train").count() == math.floor(0.5 * 425)
        assert _rows(out.drop("is_train")) == _rows(df)


def test_all_or_none_of_the_rows(spark):
    df = spark.range(50)
    assert exact_split(df, 1.0).where("is_train").count() == 50
    assert exact_split(df, 0.0).where("is_train").count() == 0
    assert exact_split(df.limit(0), 0.8).collect() == []


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select((F.col("id") * 7 % 1999).alias("k"))
    one = _rows(exact_split(df.repartition(1), 0.8, seed=3))
    many = _rows(exact_split(df.repartition(13), 0.8, seed=3))
    assert one == many
    other_seed = _rows(exact_split(df, 0.8, seed=4))
    assert other_seed != one


def test_small_bucket_count_still_exact(spark):
    df = spark.range(777).select(F.col("id").alias("k"))
    out = exact_split(df, 0.25, seed=1, bits=2)
    assert out.where("is_train").count() == math.floor(0.25 * 777)
    assert out.count() == 777


def test_scaling_and_ranges(spark):
    df = spark.createDataFrame([(1, 5, 2), (3, 5, 4), (2, 5, 10)], "a bigint, c bigint, d bigint")
    scaled = {r.a_raw: r for r in min_max_scale(df, ["a", "c", "d"])
              .join(df.select(F.col("a").alias("a_raw"), F.col("d").alias("d_raw")),
                    F.col("d") == (F.col("d_raw") - 2) / 8.0).collect()}
    assert scaled[1].a == 0.0 and scaled[3].a == 1.0 and scaled[2].a == 0.5
    assert all(r.c == 0.0 for r in scaled.values())  # a constant column scales to 0
    ranges = {r.feature: tuple(r)[1:] for r in ranges_long(df, ["a", "c", "d"]).collect()}
    assert ranges == {"a": (1, 3, 2), "c": (5, 5, 0), "d": (2, 10, 8)}


def test_complement_keeps_rows_without_chosen_keys(spark):
    from lessonlens.operators.split import complement
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "k int, v string")
    chosen = spark.createDataFrame([(2,), (2,), (9,)], "k int")
    assert sorted(tuple(r) for r in complement(rows, chosen, ["k"]).collect()) == [(1, "a"), (3, "d")]


def test_powers(spark):
    from lessonlens.operators.curves import powers
    row = spark.createDataFrame([(2.0,)], "x double").select(powers(F.col("x"), 3).alias("p")).first()
    assert row.p == [1.0, 2.0, 4.0, 8.0]


def test_split_matches_brute_force_order(spark):
    # Made-up rows with nulls, repeats and one hot row that may straddle the cutoff.
    rows = [(i % 31, None if i % 7 == 0 else i % 5) for i in range(600)] + [(3, 3)] * 150
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    cutoff = math.floor(0.8 * len(rows))
    hashed = (df.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("h", F.xxhash64(F.lit(5), "a", "b")).collect())
    order = sorted(hashed, key=lambda r: (r.h, r.a is not None, r.a if r.a is not None else 0,
                                          r.b is not None, r.b if r.b is not None else 0))
    expected, seen = {}, 0
    for r in order:
        expected[(r.a, r.b)] = max(0, min(r.n, cutoff - seen))
        seen += r.n
    for bits in (1, 3, 12):
        got = {(r.a, r.b): r.t for r in exact_split(df, 0.8, seed=5, bits=bits)
               .groupBy("a", "b").agg(F.sum(F.col("is_train").cast("int")).alias("t")).collect()}
        assert got == expected
