"""SentencePiece encoding and decoding against the library."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from lessonlens.llm import pieces

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def own():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        return pieces.Pieces(file.read())


def test_round_trip_equals_the_library(library, made_texts, made_documents):
    got = {r[0]: tuple(r[1:]) for r in pieces.round_trip_report(made_documents).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for i, text in made_texts:
        ids = library.encode(text or "", add_eos=True)
        assert got[i] == (len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))


@pytest.mark.parametrize("alphabet", ["▁ ab", "  \n\t", "etaoinshr ", "漢字あいうé ", "😀‍🏽a", "0123 .,", "<0x4A>s/▁"])
def test_made_up_texts(library, own, alphabet):
    """Runs of spaces have pieces of equal score, so their order of joining matters."""
    rng = random.Random(alphabet)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.choice([1, 5, 40, 400]))) for _ in range(300)]
    ids, counts = own.encode(texts)
    want = library.encode(texts)
    assert counts.tolist() == [len(x) for x in want] and ids.tolist() == [i for x in want for i in x]


def test_a_very_long_word(library, own):
    rng = random.Random(3)
    word = "".join(rng.choice("etaoin") for _ in range(200_000))
    assert own.encode([word])[0].tolist() == library.encode(word)


def test_any_ids_are_decoded(library, own):
    """Also bytes that form no character, and control ids."""
    rng = random.Random(6)
    ids = [[rng.randrange(rng.choice([270, 32000])) for _ in range(rng.randint(0, 8))] for _ in range(3000)]
    assert own.decode(np.array([i for x in ids for i in x]), np.array([len(x) for x in ids])) == [library.decode(x) for x in ids]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string")
    got = pieces.decode(pieces.encode(rows)).collect()
    assert sorted((r["doc_id"] or 0, len(r["ids"]), r["decoded"]) for r in got) == [(0, 1, ""), (1, 3, "one two"), (1, 3, "one two")]
    assert pieces.round_trip_report(rows.limit(0)).collect() == []
