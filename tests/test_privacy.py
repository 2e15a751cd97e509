"""Closed accounts leave every table; all other rows stay as they were."""

import pytest

from pyspark.sql import functions as F

from lessonlens.plans import privacy
from lessonlens.sources.tables import read_table, table_path
from rowcompare import assert_same, duck

NAMES = ["course_activity", "ratings", "app_log", "engagement", "user_export"]


def test_a_second_run_finds_nothing_to_erase(spark, sf_dir, scratch):
    target = f"{scratch}/erased"
    first = {r["table_name"]: r for r in privacy.account_erasure(spark, sf_dir, target).collect()}
    assert list(first) == NAMES and sum(r["removed_rows"] for r in first.values()) > 0
    read_table(spark, sf_dir, "user_export_next").write.parquet(table_path(target, "user_export_next"))
    again = {r["table_name"]: r for r in privacy.account_erasure(spark, target).collect()}
    for name in NAMES:
        assert again[name]["rows_before"] == again[name]["rows_after"] == first[name]["rows_after"]
        assert again[name]["removed_rows"] == again[name]["removed_users"] == 0
    closed = """SELECT split_part(line, chr(1), 1)::BIGINT FROM user_export
                EXCEPT SELECT split_part(line, chr(1), 1)::BIGINT FROM user_export_next"""
    for name in ("ratings", "app_log"):
        assert_same(read_table(spark, target, name), duck(sf_dir, f"SELECT * FROM {name} WHERE uid IS NULL OR uid NOT IN ({closed})"))


def test_rows_without_a_user_and_repeats_stay(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c")], "uid long, closed_note string")
    closed = spark.createDataFrame([(1,), (7,)], "closed long")
    assert privacy.erase(table, F.col("uid"), closed, f"{scratch}/kept") == (6, 2, 4, 1)
    assert sorted(map(str, map(tuple, spark.read.parquet(f"{scratch}/kept").collect()))) == ["(2, 'b')"] * 2 + ["(None, 'c')"] * 2
    with pytest.raises(Exception, match="already exists"):
        privacy.erase(table, F.col("uid"), closed, f"{scratch}/kept")
