"""The corpus pipeline, stage by stage and as a whole, on made-up documents."""

import os
import random

import pytest

import corpus_pipeline as pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, n_chars int, score double, fingerprint string, spans string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Plain texts, rude ones, a copy, a shared passage, a made-up password, and texts without words."""
    rng = random.Random(12)
    words = ["".join(rng.choice("bcdlmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(800)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    rude = lambda: " ".join(rng.choice(["you", "stupid", "idiot", "hate", "YOU", "moron!!", rng.choice(words)]) for _ in range(40))
    passage = say(60)
    texts = [say(80) for _ in range(120)] + [rude() for _ in range(60)]
    texts += [texts[3], f"{say(50)}\n\n{passage}\n\n{say(50)}", f"{say(50)}\n\n{passage}\n\n{say(50)}", f'{say(40)}\npassword = "hunter2hunter2"\n', None, "", "  "]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", len(t or ""), 0.5, "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(120 <= i < 180)) for i in range(180) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def stage(spark, folder, name, documents=None):
    documents = documents or spark.read.parquet(f"{folder}/documents.parquet")
    found = dict(pipeline.STAGES)[name](spark, documents, folder)
    if name != "packing":
        assert found.dtypes == documents.dtypes
    return {r["doc_id"]: r for r in found.collect()}


def test_rude_documents_go(spark, folder):
    left = stage(spark, folder, "toxicity").keys()
    assert len(left & set(range(120))) >= 118 and len(left & set(range(120, 180))) <= 3 and left >= {184, 185, 186}


def test_one_of_each_group_stays(spark, folder):
    left = stage(spark, folder, "near duplicates").keys()
    assert 3 in left and 180 not in left and len(left & set(range(120))) == 120
    assert left & {184, 185, 186} == {184}  # texts without words are copies of each other


def test_a_shared_passage_stays_once(spark, folder):
    left = stage(spark, folder, "repeated passages")
    first, second = left[181]["text"], left[182]["text"]
    assert len(first.split()) == 160 and len(second.split()) == 100 and second.count("\n\n") == 1 and left[182]["n_chars"] == len(second)
    assert left[184]["text"] is None and left[5]["n_chars"] == len(left[5]["text"])


def test_a_password_is_masked(spark, folder):
    text = stage(spark, folder, "secrets")[183]["text"]
    assert "hunter2" not in text and text.endswith("\n") and len(text.split()) >= 40


def test_the_whole_pipeline(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    docs = {r["doc_id"] for r in pieces}
    assert len(docs & set(range(120))) >= 118 and 180 not in docs and 182 in docs
    taken = sorted((r["sequence_id"], r["offset"], r["length"]) for r in pieces)
    ends = [(0, 0), *((s, o + n) for s, o, n in taken)]
    assert all((s, o) == (before, end) or (s, o, end) == (before + 1, 0, 1024) for (before, end), (s, o, _) in zip(ends, taken))


def test_an_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0 if name == "documents" else 1000).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
