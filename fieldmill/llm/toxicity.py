"""Toxicity scores from a small recurrent network, trained and run in numpy.

A word is the sum of an embedding of the word itself and the mean embedding of its four-byte
pieces, so unseen forms of a known word are still recognised. A bidirectional gated recurrent
network reads windows of words, attention pools its states, and a logistic output gives each
window a score. Windows overlap and cover the whole text; the highest one is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.llm.texts import LETTERS, mix, pieces, word_hashes, words
from fieldmill.session import read_table, ship_package

WINDOW, STEP = 32, 24
WORDS, GRAMS = 1 << 13, 1 << 14
WIDTH, HIDDEN = 12, 8
#: Windows that go through the network together.
BATCH = 4096

Params = dict[str, np.ndarray]


def new_model(seed: int = 5) -> Params:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    p = {"words": draw(WORDS, WIDTH), "grams": draw(GRAMS, WIDTH), "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
    for side in "fb":
        p |= {f"W{side}": draw(WIDTH, 3 * HIDDEN), f"U{side}": draw(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}
    return p


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts of a piece as word numbers, and what the distinct words consist of.

    Returns (number of each word, first word of each text, word bucket of each distinct word,
    piece buckets of all distinct words in a row, their counts).
    """
    starts, ends, index = words(data, at, LETTERS)
    hashes = word_hashes(data, starts, ends)
    distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    # the distinct words' bytes, each with a space before and after
    sizes = lengths + 2
    begin = np.cumsum(sizes) - sizes
    inner = np.arange(sizes.sum()) - np.repeat(begin, sizes)
    source = np.repeat(starts[first], sizes) + inner - 1
    edge = (inner == 0) | (inner == np.repeat(sizes, sizes) - 1)
    letters = np.where(edge, 32, data[np.clip(source, 0, len(data) - 1)] if len(data) else 32).astype(np.uint64)
    letters = np.where((letters >= 65) & (letters <= 90), letters + np.uint64(32), letters)
    grams = letters.copy()
    for i in (1, 2, 3):
        grams[: len(grams) - i] |= letters[i:] << np.uint64(8 * i)
    whole = inner + 4 <= np.repeat(sizes, sizes)
    counts = np.maximum(sizes - 3, 0)
    return number, index, (distinct & np.uint64(WORDS - 1)).astype(np.int64), (mix(grams[whole]) & np.uint64(GRAMS - 1)).astype(np.int64), counts


def embed(p: Params, bucket: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Input vectors of distinct words; one row of zeros more, for places past a text's end."""
    out = np.zeros((len(bucket) + 1, WIDTH), np.float32)
    out[:-1] = p["words"][bucket]
    some = np.flatnonzero(counts)
    if len(some):
        begin = (np.cumsum(counts) - counts)[some]
        out[some] += np.add.reduceat(p["grams"].take(grams, axis=0), begin, axis=0) / counts[some, None].astype(np.float32)
    return out


def windows(number: np.ndarray, index: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows as rows of word numbers, and the text each belongs to."""
    sizes = np.diff(index)
    per_text = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // STEP), 0), 0)
    text = np.repeat(np.arange(len(sizes)), per_text)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)) * STEP + index[text]
    places = start[:, None] + np.arange(WINDOW)
    inside = places < index[text + 1][:, None]
    return np.where(inside, number[np.minimum(places, max(len(number) - 1, 0))] if len(number) else blank, blank), text


def _read(p: Params, side: str, vectors: np.ndarray, rows: np.ndarray, blank: int, keep: list | None = None) -> np.ndarray:
    """States of one direction, (place, window, HIDDEN); a blank leaves the state as it is."""
    given = vectors @ p[f"W{side}"] + p[f"c{side}"]
    u, n = p[f"U{side}"], HIDDEN
    state = np.zeros((len(rows), n), np.float32)
    out = np.empty((rows.shape[1], len(rows), n), np.float32)
    for t in range(rows.shape[1]) if side == "f" else reversed(range(rows.shape[1])):
        x, h = given[rows[:, t]], state @ u
        gates = _sigmoid(x[:, : 2 * n] + h[:, : 2 * n])
        gates[rows[:, t] == blank, :n] = 1
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * h[:, 2 * n :])
        if keep is not None:
            keep.append((t, state, update, reset, new, h[:, 2 * n :]))
        state = new + update * (state - new)
        out[t] = state
    return out


def _pool(p: Params, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(logit, attention, pooled state) of each window."""
    raw = np.where(real.T, states @ p["attend"], -1e9)
    weight = np.exp(raw - raw.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    return pooled @ p["out"] + p["bias"][0], weight, pooled


def logits(p: Params, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Score of every window before the logistic function."""
    blank = len(vectors) - 1
    found = []
    for i in range(0, len(rows), BATCH):
        part = rows[i : i + BATCH]
        states = np.concatenate([_read(p, side, vectors, part, blank) for side in "fb"], axis=2)
        found.append(_pool(p, states, part != blank)[0])
    return np.concatenate(found) if found else np.zeros(0, np.float32)


def gradients(p: Params, vectors: np.ndarray, rows: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> tuple[Params, np.ndarray]:
    """Gradients of the weighted log loss: of the network's parameters, and of ``vectors``."""
    blank, n = len(vectors) - 1, HIDDEN
    kept: dict[str, list] = {"f": [], "b": []}
    states = np.concatenate([_read(p, side, vectors, rows, blank, kept[side]) for side in "fb"], axis=2)
    logit, focus, pooled = _pool(p, states, rows != blank)
    error = (_sigmoid(logit) - wanted) * weight
    grad = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * p["out"]
    pull = np.einsum("tbh,bh->tb", states, to_pooled)
    to_raw = focus * (pull - (focus * pull).sum(axis=0))
    grad["attend"] = np.einsum("tb,tbh->h", to_raw, states)
    to_states = focus[:, :, None] * to_pooled + to_raw[:, :, None] * p["attend"]
    to_vectors = np.zeros_like(vectors)
    for side, part in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
        u, w = p[f"U{side}"], p[f"W{side}"]
        grad |= {f"U{side}": np.zeros_like(u), f"W{side}": np.zeros_like(w), f"c{side}": np.zeros(3 * n, np.float32)}
        carried = np.zeros((len(rows), n), np.float32)
        for t, before, update, reset, new, h_new in reversed(kept[side]):
            d = carried + to_states[t][:, part]
            real = (rows[:, t] != blank)[:, None]
            d_new = d * (1 - update) * (1 - new**2)
            d_update = d * (before - new) * update * (1 - update) * real
            d_reset = d_new * h_new * reset * (1 - reset)
            to_x = np.concatenate([d_update, d_reset, d_new], axis=1)
            to_h = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            grad[f"U{side}"] += before.T @ to_h
            grad[f"W{side}"] += vectors[rows[:, t]].T @ to_x
            grad[f"c{side}"] += to_x.sum(axis=0)
            np.add.at(to_vectors, rows[:, t], to_x @ w.T)
            carried = d * update + to_h @ u.T
    to_vectors[blank] = 0
    return grad, to_vectors


def _links(groups: list[tuple]) -> dict[str, np.ndarray]:
    """How closely each word and piece goes with toxic texts: the toxic texts that hold it, less those
    to be expected, in standard deviations. What is rare stays near zero."""
    held = {"words": np.zeros((2, WORDS)), "grams": np.zeros((2, GRAMS))}
    for (number, index, bucket, grams, counts), _, _, toxic in groups:
        text, word = np.divmod(np.unique(np.repeat(np.arange(len(toxic)), np.diff(index)) * len(bucket) + number), len(bucket))
        n = counts[word]
        inside = grams[np.arange(n.sum()) + np.repeat((np.cumsum(counts) - counts)[word] - np.cumsum(n) + n, n)]
        for kind, size, found in (("words", WORDS, text * WORDS + bucket[word]), ("grams", GRAMS, np.repeat(text, n) * GRAMS + inside)):
            owner, found = np.divmod(np.unique(found), size)
            held[kind] += [np.bincount(found, minlength=size), np.bincount(found, toxic[owner], size)]
    share = np.concatenate([g[3] for g in groups]).mean()
    return {kind: (some - share * every) / np.sqrt(share * (1 - share) * every + 1) for kind, (every, some) in held.items()}


def train(texts: list[str | None], toxic: np.ndarray, steps: int = 480, group: int = 40, rate: float = 0.01, seed: int = 5, telling: float = 2.0) -> Params:
    """Fit the network to texts and their 0/1 labels.

    Only words and pieces that go with one label by at least ``telling`` standard deviations get a
    vector, which starts from that figure; all others stay zero. Else the network would learn its few
    toxic texts by heart from chance words. A text's label speaks for its most suspicious window only,
    so each step scores all windows of ``group`` texts and learns from the highest of each; in the first
    fifth of all steps, while scores mean nothing yet, from the one with the most telling word.
    """
    p, rng = new_model(seed), np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    groups = []
    order = rng.permutation(len(texts))
    for i in range(0, len(texts), group):
        chosen = order[i : i + group]
        for at, data, offsets in pieces(pa.array([texts[j] for j in chosen], pa.string()), 1 << 30):
            found = features(data, offsets)
            rows, text = windows(found[0], found[1], len(found[2]))
            if len(rows):
                groups.append((found, rows, text, toxic[chosen]))
    if groups:
        links = _links(groups)
        used = {kind: (np.abs(link) >= telling)[:, None] for kind, link in links.items()}
        for kind, link in links.items():
            p[kind][:, 0] = link / telling
            p[kind] *= used[kind]
    turns = [g for _ in range(-(-steps // max(len(groups), 1))) for g in rng.permutation(len(groups))][:steps]
    for step, g in enumerate(turns, 1):
        (_, _, bucket, grams, counts), rows, text, label = groups[g]
        vectors = embed(p, bucket, grams, counts)
        rank = vectors[rows, 0].max(axis=1) if step <= steps // 5 else logits(p, vectors, rows)
        by_rank = np.lexsort((-rank, text))
        top = by_rank[np.r_[True, np.diff(text[by_rank]) > 0]]
        wanted = label[text[top]].astype(np.float32)
        weight = np.full(len(top), 1 / len(top), np.float32)
        grad, to_vectors = gradients(p, vectors, rows[top], wanted, weight)
        grad["words"], grad["grams"] = np.zeros_like(p["words"]), np.zeros_like(p["grams"])
        np.add.at(grad["words"], bucket, to_vectors[:-1])
        owner = np.repeat(np.arange(len(counts)), counts)
        moved = to_vectors[owner].any(axis=1)
        np.add.at(grad["grams"], grams[moved], to_vectors[owner[moved]] / counts[owner[moved], None])
        for kind, some in used.items():
            grad[kind] *= some
        for k, d in grad.items():
            first[k] += 0.1 * (d - first[k])
            second[k] += 0.01 * (d * d - second[k])
            p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return p


def score_texts(p: Params, column: pa.Array) -> np.ndarray:
    """Score between 0 and 1 for each text of an Arrow column; texts without words get 0."""
    scores = np.zeros(len(column))
    for at, data, offsets in pieces(column, 1 << 19):
        number, index, *parts = features(data, offsets)
        rows, text = windows(number, index, len(parts[0]))
        np.maximum.at(scores, at + text, _sigmoid(logits(p, embed(p, *parts), rows).astype(np.float64)))
    return scores


def score_documents(docs: DataFrame, labelled: DataFrame, max_rows: int = 3000) -> DataFrame:
    """Score every document for toxicity: (doc_id, score, predicted).

    The network learns from at most ``max_rows`` toxic and as many other documents among those
    of ``labelled`` (doc_id, toxic), chosen by a hash of the doc_id; these come to the driver.
    Null, empty and blank texts score 0. Rows may repeat or lack a doc_id; null labels are
    ignored. Without labelled texts of both kinds the scores say nothing.
    Only doc_id, text and toxic are read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = [labelled.filter(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for kind in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    sample.sort(key=lambda r: (r.doc_id, r.text or ""))
    model = docs.sparkSession.sparkContext.broadcast(train([r.text for r in sample], np.array([r.toxic for r in sample], np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(model.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.mapInArrow(score, "doc_id long, score double, predicted int")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by CRC-32 of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
