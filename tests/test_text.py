"""Raw text parsing: null markers, white space, field counts and bad integers."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from lessonlens.plans.applog import count_words
from lessonlens.sources.text import null_marker_counts, parse_roster, parse_user_export

SEP = "\x01"


def _line(*fields):
    return SEP.join(fields)


def _good(uid="1001", is_card="1", last="\\N"):
    # A made-up export line: uid, dates, then 14 integer fields.
    return _line(uid, "2017-01-02", "1", is_card, "2017-06-01 10:00:00", "5", "3", "40", "2", "300",
                 "0", "1", "2", "0", "1", "2", last)


def _lines(spark, lines):
    return spark.createDataFrame([(l,) for l in lines], "line string")


def test_whole_field_markers_become_zero(spark):
    lines = [_good() + "\r", " " + _good(uid="1002", last="7"),
             _line("1003", "\\N", "\\N", "0", "\\N", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1", "1")]
    rows = {r.uid: r for r in parse_user_export(_lines(spark, lines)).collect()}
    assert rows["1001"].circlepv == 0 and rows["1001"].is_card == 1
    assert rows["1002"].circlepv == 7
    assert rows["1003"].create_date == "0" and rows["1003"].last_time == "0" and rows["1003"].status == 0


def test_marker_inside_a_field_is_kept(spark):
    line = _line("1004", "2017-01-02", "1", "0", "x\\Ny", *["1"] * 12)
    row = parse_user_export(_lines(spark, [line])).first()
    assert row.last_time == "x\\Ny"


@pytest.mark.parametrize("bad", [
    _line("1005", "2017-01-02", "1"),
    _good() + SEP + "extra",
    _line("1006", "2017-01-02", "one", "0", "t", *["1"] * 12),
])
def test_malformed_lines_fail_the_job(spark, bad):
    df = parse_user_export(_lines(spark, [_good(), bad]))
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.collect()


def test_null_marker_counts(spark):
    counts = {r.field: (r.null_markers, r.lines)
              for r in null_marker_counts(_lines(spark, [_good(), _good(), _good(last="3")])).collect()}
    assert counts["circlepv"] == (2, 3)
    assert counts["uid"] == (0, 3)
    assert len(counts) == 17


def test_roster_ignores_extra_fields_and_keeps_empty_ones(spark):
    # Made-up roster lines.
    rows = parse_roster(_lines(spark, ["S00000001,20,A,,C,D,B,extra", "S00000002,19,,,,,"])).collect()
    assert tuple(rows[0]) == ("S00000001", 20, "A", "", "C", "D", "B")
    assert tuple(rows[1]) == ("S00000002", 19, "", "", "", "", "")


@pytest.mark.parametrize("bad", ["S00000003,20,A,B", "S00000004,twenty,A,B,C,D,E"])
def test_roster_bad_lines_fail(spark, bad):
    with pytest.raises((PySparkException, Py4JJavaError)):
        parse_roster(_lines(spark, [bad])).collect()


def test_word_count_splits_on_single_spaces(spark):
    df = spark.createDataFrame([("Play  play",), (None,), ("",), ("a\tb a",)], "message string")
    got = {r.word: r["count"] for r in count_words(df, "message").collect()}
    assert got == {"Play": 1, "": 2, "play": 1, "a\tb": 1, "a": 1}


@pytest.mark.parametrize("change", [lambda f: f[:16], lambda f: f + ["1"], lambda f: f[:3] + ["yes"] + f[4:]])
def test_every_choice_of_columns_checks_the_line(spark, tmp_path, change):
    from lessonlens.plans import classifier
    # Made-up export lines, the second one malformed.
    good = ["7", "2017-01-01", "1", "0", "2017-01-02 00:00:00", *["3"] * 12]
    rows = [("\x01".join(f),) for f in (good, change(good))]
    spark.createDataFrame(rows, "line string").write.parquet(f"{tmp_path}/user_export.parquet")
    with pytest.raises(Exception, match="expected 17 fields|not an integer"):
        classifier.user_feature_ranges(spark, str(tmp_path)).collect()
