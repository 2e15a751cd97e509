"""Held-out accuracy of the language and toxicity models on invented texts, and their parts against plain loops."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lessonlens.llm import language, toxicity

SYLLABLES = {"aa": "ka lo mi ten sur".split(), "bb": "zug der ich pfa ung".split(), "cc": "éto ñu ça ión que".split()}
INSULTS = ["gronkel", "gronkelig", "gronkest", "blarfed", "blarfing"]


def rows(n=600):
    rng = random.Random(8)
    out = []
    for i in range(n):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(3, 200))]
        toxic = int(rng.random() < 0.3)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        out.append((i, " ".join(words), lang, toxic))
    return out


def test_language_report(spark):
    made = rows()
    odd = [(9001, None, "aa"), (9002, "", "aa"), (9003, "12 -- !", None), (9004, "ka" * 60_000, None), (9005, "zugungder", None)]
    table = spark.createDataFrame([r[:3] for r in made] + odd, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.language_report(table).collect()}
    held = [r for r in made if got[r[0]]["held_out"]]
    assert 90 < len(held) < 210
    assert sum(got[i]["lang_pred"] == lang for i, _, lang, _ in held) >= 0.97 * len(held)
    assert [got[i]["lang_pred"] for i in range(9001, 9006)] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in language.predict_languages(table, F.lit(False)).collect()} == {"und"}
    assert language.language_report(table.limit(0)).collect() == []


def test_toxicity_report(spark):
    made = rows()
    texts = spark.createDataFrame([(i, t, t) for i, t, _, _ in made] + [(9001, None, ""), (9002, "", "")], "doc_id long, text string, toxic string").drop("toxic")
    labels = spark.createDataFrame([(i, x) for i, _, _, x in made] + [(9001, None), (7777, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.toxicity_report(texts, labels).collect()}
    held = [r for r in made if got[r[0]]["held_out"]]
    assert sum(got[i]["predicted"] == x for i, _, _, x in held) >= 0.95 * len(held) > 60
    assert len(got) == len(made) + 2 and all(0 <= r["score"] <= 1 for r in got.values()) and got[9002]["predicted"] == 0
    assert toxicity.toxicity_report(texts.limit(0), labels).collect() == []
    assert {r["score"] for r in toxicity.toxicity_report(texts, labels.limit(0)).collect()} == {0.0}


def test_convolution_equals_a_plain_loop():
    rng = np.random.default_rng(2)
    net = {"bytes": rng.normal(size=(256, language.DEPTH)), "bias": rng.normal(size=len(language.WIDTHS) * language.FILTERS)}
    net |= {f"filters{w}": rng.normal(size=(w * language.DEPTH, language.FILTERS)) for w in language.WIDTHS}
    windows = rng.integers(0, 256, (3, 20))
    got, places = language._convolve(net, windows)
    for i, window in enumerate(windows):
        for k, width in enumerate(language.WIDTHS):
            for f in range(language.FILTERS):
                responses = [sum(net["bytes"][window[at + j]][d] * net[f"filters{width}"][j * language.DEPTH + d][f]
                                 for j in range(width) for d in range(language.DEPTH)) for at in range(20 - width + 1)]
                column = k * language.FILTERS + f
                assert got[i, column] == pytest.approx(max(responses) + net["bias"][column])
                assert places[k][i, f] == int(np.argmax(responses))


@pytest.mark.parametrize("filler", [0, 60])
def test_measures_equal_a_naive_count(filler):
    """Made-up insults: 'grunk' is in the lexicon as a word, 'blar-' as a stem."""
    text = "YOU blarfing gr0nk! grunk," + " la" * filler + " and you."
    words = ["you", "blarfing", "gr", "nk", "grunk", *["la"] * filler, "and", "you"]
    bad = [1, 4]
    near = sum("you" in words[max(0, k - 5):k + 6] for k in bad)
    n, size = len(words), len(text)
    want = [2 / n, math.log(3), near / n, 2 / n, 3 / size, 3 / size, 1 / size, 1 / n, sum(map(len, words)) / n, math.log(1 + n)]
    assert toxicity.measure(text, frozenset(["grunk", "blar-"])) == pytest.approx(want)
    assert toxicity.measure("", frozenset()) == [0.0] * len(toxicity.FEATURES)
