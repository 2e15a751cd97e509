"""Alignment of two tokenizers against a plain walk over the tokens that their libraries give."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lessonlens.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def byte_of():
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in prints)}


def groups_of(text, a, b, byte):
    """The groups of one text, by comparing how many bytes both sides have spelt so far."""
    if not text:
        return []
    coded = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(map(byte.__getitem__, a.id_to_token(i)))) for i in coded.ids]
    spelt = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    right = [(i, spelt(i)) for i in b.encode(text)]
    if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (left, right)):
        return []
    groups, own, x, y = [], ([], []), 0, 0
    while left:
        if x <= y:
            i, piece = left.pop(0)
            own[0].append(i)
            x += len(piece)
        while y < x:
            i, piece = right.pop(0)
            own[1].append(i)
            y += len(piece)
        if x == y:
            groups.append(own)
            own = ([], [])
    return groups


def expected(texts):
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b, byte = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model"), byte_of()
    every = [groups_of(t, a, b, byte) for t in texts]
    links = [[(i, j) for own in groups for i in own[0] for j in own[1]] for groups in every]
    count = Counter(pair for own in links for pair in set(own))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    out = []
    for groups, own in zip(every, links):
        line = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(own), sum(count[p] == best[p[0]] for p in own),
                    sum(count[p] for p in own), hashlib.sha256(line.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("length", [alignment.RANGE, 40])
def test_alignment_equals_a_walk_over_the_tokens(made_texts, made_documents, length):
    """With ranges of 40 characters, most texts are cut, aligned in parts and joined again."""
    want = dict(zip((i for i, _ in made_texts), expected([t for _, t in made_texts])))
    got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in alignment.alignment(made_documents, length=length).collect()}
    assert got == want


def test_odd_rows(spark):
    """Special tokens are plain text, U+2581 can't be spelt, and repeated rows and rows without an id count."""
    texts = ["a <|endoftext|> b", "one ▁ two", "said so", "said so", "über 漢字 🙂🏽 naïve  \n\n end "]
    rows = [(i if i else None, t) for i, t in enumerate(texts)]
    got = alignment.alignment(spark.createDataFrame(rows, "doc_id long, text string"), length=8).collect()
    assert sorted(tuple(r[c] for c in COLUMNS) for r in got) == sorted(expected(texts)) and sum(r["doc_id"] is None for r in got) == 1
    assert alignment.alignment(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_fragments_join_in_any_order():
    """Joining neighbours from the left, from the right or as a tree gives one fragment."""
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as file:
        aligner = alignment.Aligner(alignment.load_byte_bpe(f"{FOLDER}/byte_bpe_50k.json")[0], file.read())
    rng = random.Random(4)
    text = " ".join("".join(rng.choice("aeioußéstrn.,") for _ in range(rng.randint(1, 14))) for _ in range(300))
    parts = [alignment.fragment(aligner, *r) for r in alignment.cut(text, 25)]
    assert len(parts) > 20 and any(len(p["tail_a"]) for p in parts)
    left = parts[0]
    for p in parts[1:]:
        left = alignment.join(aligner, left, p)
    right = parts[-1]
    for p in parts[-2::-1]:
        right = alignment.join(aligner, p, right)
    while len(parts) > 1:
        parts = [alignment.join(aligner, *parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    plain = lambda f: {k: v.tolist() if hasattr(v, "tolist") else v for k, v in f.items()}
    assert plain(left) == plain(right) == plain(parts[0])
