"""Rows made up for the tests of the text and vector operators."""

import random

import pytest

#: Texts that operators must take: none, empty, blank, very long words, repeats, odd characters.
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "word", "x" * 5000, "ha " * 400, "é ß ü  İ", "nul\x00byte \x0b here", "🙂🙂 emoji", "a\r\nb\rc"]


@pytest.fixture(scope="session")
def made_texts():
    """Made-up texts: unrelated ones, exact copies, near copies and shared passages."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeo") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, whole = say(40), say(120)
    texts = [say(rng.randint(1, 80)) for _ in range(40)] + list(ODD_TEXTS)
    texts += [f"{say(10)} {passage} {say(7)}" for _ in range(6)] + [whole] * 4
    for k in range(5):
        near = whole.split()
        near[11 * k + 3] = "changed"
        texts.append(" ".join(near))
    texts += [passage[5:] + passage, "  ".join(passage.split()), say(3) + "\n" + passage.replace(" ", "\n")]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(7 * i + 1, texts[k]) for i, k in enumerate(order)]


@pytest.fixture(scope="session")
def made_documents(spark, made_texts):
    """The made-up texts as a table with further columns, one named like an operator's own."""
    rows = [(i, t, "en" if i % 2 else None, "src", -1, "own") for i, t in made_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, spans string").repartition(3)
