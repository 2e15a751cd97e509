"""The profile of JSON properties, on made-up texts."""

from lessonlens.plans.events import event_property_profile, property_profile
from lessonlens.sources.tables import read_table


def test_profile_by_hand(spark):
    texts = ['{"a": 1, "b": {"c": [1, 2.5, null, "x"], "": true}}', '{"a": "1"}', ' [[], {"a": -3e2}] ', "7", None, None, "",
             '{"a": 1, "a": 2}', "NaN", "{'a': 1}", '{"a": 1} x', '{"a.b": null, "A": 12345678901234567890}', "[" * 100_000, '{"\\ud800": 1}', "01"]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in property_profile(spark.createDataFrame([(t,) for t in texts], "props string").repartition(3)).collect()}
    assert got == {
        ("$", "object"): (4, 4, None, None), ("$", "array"): (1, 1, None, None), ("$", "number"): (1, 1, 7.0, 7.0),
        ("$", "missing"): (2, 2, None, None), ("$", "malformed"): (7, 7, None, None),
        ("$.a", "number"): (1, 1, 1.0, 1.0), ("$.a", "string"): (1, 1, None, None), ("$.b", "object"): (1, 1, None, None),
        ("$.b.c", "array"): (1, 1, None, None), ("$.b.c[]", "number"): (2, 1, 1.0, 2.5), ("$.b.c[]", "null"): (1, 1, None, None),
        ("$.b.c[]", "string"): (1, 1, None, None), ("$.b.", "boolean"): (1, 1, None, None),
        ("$[]", "array"): (1, 1, None, None), ("$[]", "object"): (1, 1, None, None), ("$[].a", "number"): (1, 1, -300.0, -300.0),
        ("$.a.b", "null"): (1, 1, None, None), ("$.A", "number"): (1, 1, 12345678901234567890.0, 12345678901234567890.0),
        ("$.\\ud800", "number"): (1, 1, 1.0, 1.0)}


def test_every_event_is_counted_once_at_the_top(spark, sf_dir):
    rows = event_property_profile(spark, sf_dir).where("path = '$'").groupBy().sum("events").first()[0]
    assert rows == read_table(spark, sf_dir, "events").count()
