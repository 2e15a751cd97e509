"""Encoding, decoding and packing against the tokenizers' own libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lessonlens.llm import bytepairs, packing

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def coder():
    ranks = bytepairs.load_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    return tiktoken.Encoding("own", pat_str=bytepairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_round_trip_equals_the_library(made_texts, made_documents):
    own = coder()
    got = {r[0]: tuple(r[1:]) for r in bytepairs.round_trip_report(made_documents).collect()}
    digest = lambda x: hashlib.sha256(x).hexdigest()
    for i, text in made_texts:
        ids = own.encode_ordinary(text or "")
        assert got[i] == (len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode()))


def test_merges_of_made_up_words():
    own, ranks, rng = coder(), bytepairs.load_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken"), random.Random(2)
    for alphabet in ("ab", "etaoinsh", "éàü漢字", "0123"):
        for size in (1, 2, 7, 30, 3000):
            word = "".join(rng.choice(alphabet) for _ in range(size))
            assert bytepairs.merge(word.encode(), ranks) == own.encode_ordinary(word)


def test_split_of_every_character(spark):
    text = "".join(f"a{chr(c)}{chr(c)} " for c in range(0x3100) if not 0xD800 <= c < 0xE000)
    ranks = bytepairs.load_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    assert bytepairs._encoded([text], ranks, {})[0].as_py() == coder().encode_ordinary(text)


def test_packing_equals_the_library(made_texts, made_documents):
    own = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    ids = {i: [*own.encode(t or "", add_special_tokens=False).ids, 0] for i, t in made_texts}
    rows = packing.pack(made_documents, length=64).collect()
    filled = {}
    for r in rows:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes()) and r["doc_tokens"] == len(ids[r["doc_id"]])
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        filled.setdefault(("doc", r["doc_id"]), []).append((r["start"], r["length"]))
    total = sum(map(len, ids.values()))
    for key, pieces in filled.items():
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
        want = len(ids[key[1]]) if isinstance(key, tuple) else 64 if key < total // 64 else total % 64
        assert end == want


def test_special_tokens_in_texts(spark):
    text = "a <|endoftext|> b<|endoftext|>" + " " * 1_500_000 + "c"
    row = packing.token_ids(spark.createDataFrame([(1, text)], "doc_id long, text string"), f"{FOLDER}/byte_bpe_50k.json").first()
    want = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert np.frombuffer(row["ids"], "<u4").tolist() == [*want, 0]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none).collect() == [] and bytepairs.round_trip_report(none).collect() == []
