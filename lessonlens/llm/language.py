"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.sampling import sample_per_key

#: Bytes in a window, numbers that stand for a byte, and filters of each width.
LENGTH, DEPTH, FILTERS, WIDTHS = 256, 8, 16, (2, 3, 4)
NO_LANGUAGE = "und"

Weights = dict[str, np.ndarray]


def _convolve(net: Weights, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each filter's highest response in each window, and the place it comes from."""
    embedded = net["bytes"][windows]
    best, places = [], []
    for width in WIDTHS:
        patches = sliding_window_view(embedded, width, axis=1).transpose(0, 1, 3, 2).reshape(-1, width * DEPTH)
        out = (patches @ net[f"filters{width}"]).reshape(len(windows), -1, FILTERS)
        places.append(out.argmax(1))
        best.append(np.take_along_axis(out, places[-1][:, None], 1)[:, 0])
    return np.concatenate(best, 1) + net["bias"], places


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: list[bytes], labels: np.ndarray, classes: int, epochs: int = 12, seed: int = 0) -> Weights:
    """Fit the network to labelled texts of at most a window each, by Adam on cross-entropy.

    Each time a text is shown, it is cut to a random length, so short texts are learned too.
    """
    rng = np.random.default_rng(seed)
    shapes = {"bytes": (256, DEPTH), "bias": (len(WIDTHS) * FILTERS,), "dense": (len(WIDTHS) * FILTERS, classes), "out": (classes,)}
    shapes |= {f"filters{w}": (w * DEPTH, FILTERS) for w in WIDTHS}
    net = {k: rng.normal(0, 0.3 if len(s) > 1 else 0, s).astype(np.float32) for k, s in shapes.items()}
    mean, spread = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    padded, step = _windows(texts)[0], 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            cut = rng.integers(12, 2 * LENGTH, len(batch))[:, None]
            x = np.where(np.arange(LENGTH) < cut, padded[batch], 0)
            pooled, places = _convolve(net, x)
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ net["dense"] + net["out"])
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            grad = {"dense": hidden.T @ error, "out": error.sum(0), "bytes": np.zeros_like(net["bytes"])}
            back = (error @ net["dense"].T) * (pooled > 0)
            grad["bias"] = back.sum(0)
            for k, (width, place) in enumerate(zip(WIDTHS, places)):
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                seen = x[np.arange(len(x))[:, None, None], place[:, :, None] + np.arange(width)]
                patch = net["bytes"][seen].reshape(len(x), FILTERS, -1)
                grad[f"filters{width}"] = np.einsum("bf,bfk->kf", part, patch)
                np.add.at(grad["bytes"], seen, (part[:, :, None] * net[f"filters{width}"].T).reshape(*seen.shape, DEPTH))
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g * g - spread[k])
                net[k] -= 0.005 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-7)
    return net


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, filled up with zeros; each one's text, and its bytes."""
    counts = np.array([max(1, -(-len(t) // LENGTH)) for t in texts])
    data = b"".join([t.ljust(n * LENGTH, b"\0") for t, n in zip(texts, counts.tolist())])
    owner = np.repeat(np.arange(len(texts)), counts)
    last = np.cumsum(counts) - 1
    sizes = np.full(len(owner), LENGTH)
    sizes[last] = np.array([len(t) for t in texts]) - (counts - 1) * LENGTH
    return np.frombuffer(data, np.uint8).reshape(-1, LENGTH), owner, sizes


def classify(net: Weights, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's likeliest class and its probability, from all windows weighted by length."""
    windows, owner, sizes = _windows(texts)
    scores = np.concatenate([np.maximum(_convolve(net, windows[k:k + 256])[0], 0) @ net["dense"] + net["out"] for k in range(0, len(windows), 256)])
    total = np.bincount(owner, sizes)
    mean = np.stack([np.bincount(owner, sizes * s) for s in scores.T], 1) / np.maximum(total, 1)[:, None]
    chance = _softmax(mean)
    return chance.argmax(1), chance.max(1)


def predict_languages(documents: DataFrame, learn: Column, windows: int = 1500) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every text, read whole.

    `documents` needs doc_id, text and lang. The network learns from rows where `learn` holds and
    lang isn't null: from about `windows` stretches of 256 characters for each language, one a
    text, from a place that its hash decides. lang has no other part in predictions.

    A null text or one without a letter is 'und' with score 0, as is every text if no row can be
    learned from. Repeated rows get equal predictions. An empty table gives an empty one.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    mark = F.xxhash64("text", "doc_id")
    begin = F.pmod(mark, F.greatest(F.length("text") - LENGTH, F.lit(1))).cast("int") + 1
    parts = documents.where(learn & F.col("lang").isNotNull() & letters).select(
        "lang", mark.alias("mark"), F.substring("text", begin, F.lit(LENGTH)).alias("part"))
    rows = sample_per_key(parts, "lang", F.col("mark"), windows).orderBy("lang", "mark", "part").collect()
    names = sorted({r["lang"] for r in rows})
    net = train([r["part"].encode()[:LENGTH] for r in rows], np.array([names.index(r["lang"]) for r in rows]), len(names)) if rows else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, scores = [NO_LANGUAGE] * len(batch), np.zeros(len(batch))
            known = np.flatnonzero(batch["letters"].to_numpy(zero_copy_only=False)) if net else []
            texts = batch["text"].cast(pa.binary())
            for k in range(0, len(known), 512):
                own = known[k:k + 512]
                best, chance = classify(net, texts.take(pa.array(own)).to_pylist())
                scores[own] = chance
                for i, b in zip(own, best):
                    named[i] = names[b]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(named), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text", letters.alias("letters")).mapInArrow(apply, "doc_id long, lang_pred string, score double")


def language_report(documents: DataFrame) -> DataFrame:
    """Predictions with a quarter of the documents, chosen by their doc_id, held out of learning."""
    fold = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    found = predict_languages(documents, fold() != 2)
    return found.select("doc_id", (fold() == 2).alias("held_out"), "lang_pred", "score")
