"""Toxicity scores: boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.sampling import sample_per_key
from lessonlens.session import checkpoint_dir

#: Words for the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre ti tus usted ustedes".split())
#: The first letters that stand for a word and its forms in the lexicon.
STEMS = (4, 5, 6)
NEAR = 5

FEATURES = ("lexicon_density", "lexicon_words", "lexicon_near_you", "you_density", "capitals", "punctuation", "exclamations", "obfuscation", "word_length", "words")
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*!#]+[^\W\d_]")
_CAPITALS = str.maketrans("", "", string.ascii_uppercase)
_MARKS = str.maketrans("", "", string.punctuation)


def _terms(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)]


def measure(text: str, lexicon: frozenset[str]) -> list[float]:
    """The values of FEATURES for one text."""
    words = _WORD.findall(text.lower())
    known = {w for w in set(words) if not lexicon.isdisjoint(_terms(w))}
    bad = [k for k, w in enumerate(words) if w in known] if known else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR):k + NEAR + 1]) for k in bad)
    you = sum(map(words.count, SECOND_PERSON)) if len(words) < 50 else sum(w in SECOND_PERSON for w in words)
    n, size = max(1, len(words)), max(1, len(text))
    return [len(bad) / n, math.log1p(len(bad)), near / n, you / n, (len(text) - len(text.translate(_CAPITALS))) / size, (len(text) - len(text.translate(_MARKS))) / size,
            text.count("!") / size, len(_DISGUISED.findall(text)) / n, sum(map(len, words)) / n, math.log1p(len(words))]


def learn_lexicon(sample: DataFrame, size: int = 2000) -> frozenset[str]:
    """Words and stems that toxic texts of the sample hold far more often than others.

    `sample` has text and toxic. A term needs five toxic texts and twenty times the others' share.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found = list({t for w in set(_WORD.findall((text or "").lower())) for t in _terms(w)})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())], ["term", "toxic"])

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    shares = sample.select("text", "toxic").mapInArrow(terms, "term string, toxic int").groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    ratio = (F.col("bad") / totals[1]) / ((F.col("good") + 0.5) / totals[0])
    top = shares.where((F.col("bad") >= 5) & (ratio >= 20)).orderBy(F.desc("bad"), "term").limit(size)
    return frozenset(r["term"] for r in top.collect())


def features(documents: DataFrame, lexicon: frozenset[str], *keep: str) -> DataFrame:
    """The columns `keep` (of type long) and an array of FEATURES for every text, read whole."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [measure(t or "", lexicon) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(values, pa.list_(pa.float64()))], [*keep, "measures"])

    return documents.select(*(F.col(c).cast("long") for c in keep), "text").mapInArrow(apply, ", ".join([*(f"{c} long" for c in keep), "measures array<double>"]))


def score_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, per_label: int = 4000) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every text, read whole.

    `documents` needs doc_id and text; `labels` doc_id and toxic (0 or 1). Lexicon, trees and
    calibration learn from labels where `learn` holds: about `per_label` texts of each label,
    chosen by a hash of their id. A quarter of them calibrates: isotonic regression, weighted by
    the labels' true shares, turns the trees' probability into the share of toxic texts.

    Null and empty texts are scored by features of zero. Labels that are null or without a text
    teach nothing; if only one kind is left, or none, every text gets that kind's label, or 0.
    Repeated rows get equal scores. An empty table gives an empty one.
    """
    checkpoint_dir(documents.sparkSession)
    mark = F.xxhash64(F.col("doc_id"))
    chosen = sample_per_key(labels.where(learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct(), "toxic", mark, per_label)
    totals = {r["toxic"]: r["count"] for r in labels.where(learn & F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect()}
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("toxic", F.col("toxic").cast("int")).checkpoint()
    taken = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(taken) < 2:
        return documents.select("doc_id", F.lit(float(next(iter(taken), 0))).alias("score"))

    lexicon = learn_lexicon(sample)
    weight = F.when(F.col("toxic") == 1, totals[1] / taken[1]).otherwise(totals[0] / taken[0])
    rows = features(sample, lexicon, "doc_id", "toxic").select(
        mark.alias("mark"), F.col("toxic").cast("double").alias("label"), weight.alias("weight"), array_to_vector("measures").alias("features")).coalesce(4).checkpoint()
    calibrates = F.pmod("mark", F.lit(4)) == 0
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(rows.where(~calibrates))
    chance = vector_to_array("probability")[1]
    step = IsotonicRegression(featuresCol="chance", weightCol="weight", predictionCol="score")
    step = step.fit(trees.transform(rows.where(calibrates)).select(chance.alias("chance"), "label", "weight"))
    scored = trees.transform(features(documents, lexicon, "doc_id").select("doc_id", array_to_vector("measures").alias("features")))
    return step.transform(scored.select("doc_id", chance.alias("chance"))).select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores with a fifth of the documents, chosen by their doc_id, held out of learning."""
    fold = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    found = score_toxicity(documents, labels, fold() != 0)
    return found.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
