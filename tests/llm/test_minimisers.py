"""Phrases that many texts hold must not bring them all to one bucket, nor change what is found."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lessonlens.llm import minimisers, repeats, substrings
from lessonlens.llm.batches import unsqueezed


@pytest.mark.parametrize("module, window, hashed", [(substrings, 13, substrings._sampled), (repeats, 100, repeats._grams)])
def test_a_common_phrase_amid_different_words_is_spread(spark, module, window, hashed):
    rng = random.Random(3)
    say = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(15))
    texts = [f"{say()} all of them hold this line of words and then go on {say()}" for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = minimisers.common_grams(rows, minimisers.text_size(rows), hashed, 2 / (window - module.GRAM + 2) / 200)
    runs = module._runs(list(range(600)), [t.encode() for t in texts], window, 200, common).to_pylist()
    sizes = [len(unsqueezed(pa.chunked_array([[r["docs"]]]), "<i8")) for r in runs]
    assert max(sizes) < 4 * np.mean(sizes)


def test_results_stay_when_phrases_are_common(made_documents, monkeypatch):
    def results():
        return [sorted(map(tuple, report(made_documents).collect())) for report in (substrings.repeated_words_report, repeats.repeated_bytes_report)]

    want = results()
    monkeypatch.setattr(minimisers, "OFTEN", 3)
    assert len(minimisers.common_grams(made_documents, minimisers.text_size(made_documents), substrings._sampled, 0))
    assert results() == want


def test_buckets_grow_in_number_with_the_input(spark):
    least = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [minimisers.bucket_count(spark, n) for n in (0, minimisers.BUCKET, 10 ** 14)] == [least, least, 10 ** 14 // minimisers.BUCKET]
