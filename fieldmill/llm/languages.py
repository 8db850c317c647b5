"""Language identification with a small recurrent network over bytes, trained and run in numpy.

A bidirectional gated recurrent network reads each word byte by byte and gives every position a
probability for each language. A text's probabilities are the mean over all positions of its
words, so every byte of a text counts, and a word that occurs again need not be read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmill.llm.texts import LETTERS, pieces, word_hashes, words
from fieldmill.session import read_table, ship_package

#: Bytes of a word that are read together; longer words are read in several stretches.
STRETCH = 24
HIDDEN = 12
#: Stretches that go through the network together.
BATCH = 8192
#: A text of more bytes than this is a step of its own.
_PIECE = 1 << 22

Params = dict[str, np.ndarray]


def new_model(languages: int, seed: int = 3) -> Params:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    p = {"out": draw(2 * HIDDEN, languages), "bias": np.zeros(languages, np.float32)}
    for side in "fb":
        p |= {f"W{side}": draw(256, 3 * HIDDEN), f"U{side}": draw(HIDDEN, 3 * HIDDEN)}
    return p


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(p: Params, side: str, text: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one direction after each byte, (place, stretch, HIDDEN)."""
    n, u = HIDDEN, p[f"U{side}"]
    state = np.zeros((len(text), n), np.float32)
    out = np.empty((text.shape[1], len(text), n), np.float32)
    for t in range(text.shape[1]) if side == "f" else reversed(range(text.shape[1])):
        x, h = p[f"W{side}"].take(text[:, t], axis=0), state @ u
        gates = _sigmoid(x[:, : 2 * n] + h[:, : 2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n :] + reset * h[:, 2 * n :])
        if keep is not None:
            keep.append((t, state, update, reset, new, h[:, 2 * n :]))
        state = new + update * (state - new)
        out[t] = state
    return out


def positions(p: Params, text: np.ndarray, kept: dict[str, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each position's language probabilities (place, stretch, language), and the states behind
    them. ``text`` holds stretches of equal length as rows of bytes."""
    states = np.concatenate([_read(p, side, text, kept and kept[side]) for side in "fb"], axis=2)
    raw = states @ p["out"] + p["bias"]
    odds = np.exp(raw - raw.max(axis=2, keepdims=True))
    return odds / odds.sum(axis=2, keepdims=True), states


def gradients(p: Params, text: np.ndarray, language: np.ndarray) -> Params:
    """Gradients of the mean log loss over all positions, by backpropagation through time."""
    kept: dict[str, list] = {"f": [], "b": []}
    error, states = positions(p, text, kept)
    error[:, np.arange(len(text)), language] -= 1
    error /= error.shape[0] * error.shape[1]
    grad = {"out": np.einsum("tbh,tbl->hl", states, error), "bias": error.sum(axis=(0, 1))}
    to_states = error @ p["out"].T
    n = HIDDEN
    for side, part in (("f", slice(0, n)), ("b", slice(n, 2 * n))):
        u = p[f"U{side}"]
        grad |= {f"U{side}": np.zeros_like(u), f"W{side}": np.zeros_like(p[f"W{side}"])}
        carried = np.zeros((len(text), n), np.float32)
        for t, before, update, reset, new, h_new in reversed(kept[side]):
            d = carried + to_states[t][:, part]
            d_new = d * (1 - update) * (1 - new**2)
            d_update = d * (before - new) * update * (1 - update)
            d_reset = d_new * h_new * reset * (1 - reset)
            to_h = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            grad[f"U{side}"] += before.T @ to_h
            np.add.at(grad[f"W{side}"], text[:, t], np.concatenate([d_update, d_reset, d_new], axis=1))
            carried = d * update + to_h @ u.T
    return grad


def by_length(stretches: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stretches of equal length as rows of bytes, with their places in the list."""
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, np.frombuffer(b"".join(stretches[i] for i in at), np.uint8).reshape(-1, size)


def train(stretches: list[bytes], language: np.ndarray, languages: int, steps: int = 800, group: int = 256, rate: float = 0.01, seed: int = 3) -> Params:
    """Fit the network to stretches of words and the number of each one's language. Every step
    takes ``group`` stretches of one length, and each language comes up equally often."""
    p, rng = new_model(languages, seed), np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    groups = []
    for at, text in by_length(stretches):
        found = [np.flatnonzero(language[at] == i) for i in range(languages)]
        groups.append((text, language[at], [f for f in found if len(f)]))
    weight = np.array([g[0].size for g in groups], float)
    for step in range(1, steps + 1 if groups else 1):
        text, label, found = groups[rng.choice(len(groups), p=weight / weight.sum())]
        rows = np.concatenate([rng.choice(f, -(-group // len(found))) for f in found])
        for k, d in gradients(p, text[rows], label[rows]).items():
            first[k] += 0.1 * (d - first[k])
            second[k] += 0.01 * (d * d - second[k])
            p[k] -= rate * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return p


def _stretches(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, cut into stretches, and the text each belongs to."""
    starts, ends, index = words(data, at, LETTERS)
    text = np.repeat(np.arange(len(index) - 1), np.diff(index))
    parts = -(-(ends - starts) // STRETCH)
    inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(starts, parts) + inner * STRETCH
    return begin, np.minimum(begin + STRETCH, np.repeat(ends, parts)), np.repeat(text, parts)


def language_shares(p: Params, column: pa.Array) -> np.ndarray:
    """Probability of each language (columns) for each text of an Arrow column; zeros if a text
    has no words."""
    shares = np.zeros((len(column), len(p["bias"])))
    for first, data, at in pieces(column, _PIECE):
        begin, end, text = _stretches(data, at)
        if not len(begin):
            continue
        _, sample, number = np.unique(word_hashes(data, begin, end), return_index=True, return_inverse=True)
        lower, begin, end = data.tobytes().lower(), begin[sample], end[sample]
        distinct = [lower[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        sums = np.empty((len(distinct), shares.shape[1]))
        for rows, letters in by_length(distinct):
            for i in range(0, len(rows), BATCH):
                sums[rows[i : i + BATCH]] = positions(p, letters[i : i + BATCH])[0].sum(axis=0)
        for i in range(shares.shape[1]):
            shares[first : first + len(at) - 1, i] = np.bincount(text, sums[number, i], len(at) - 1)
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-9)


def training_words(docs: DataFrame, labelled: DataFrame, max_texts: int, max_words: int) -> DataFrame:
    """(lang, word): at most ``max_words`` stretches, spread evenly over the text, from each of at
    most ``max_texts`` texts per language, chosen by a hash of the doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.filter("lang is not null and doc_id is not null").select("doc_id", "lang").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= max_texts)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, data, at in pieces(batch.column("text"), _PIECE):
                begin, end, text = _stretches(data, at)
                bounds, lower = np.searchsorted(text, np.arange(len(at))), data.tobytes().lower()
                for i in range(len(at) - 1):
                    n = bounds[i + 1] - bounds[i]
                    taken = bounds[i] + np.unique(np.linspace(0, n - 1, min(n, max_words)).astype(int)) if n else []
                    yield pa.RecordBatch.from_arrays([pa.array([langs[first + i]] * len(taken), pa.string()), pa.array([lower[begin[j] : end[j]] for j in taken], pa.binary())], names=["lang", "word"])

    return docs.join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id").select("lang", "text").mapInArrow(sample, "lang string, word binary")


def identify_languages(docs: DataFrame, labelled: DataFrame, max_texts: int = 500, max_words: int = 100) -> DataFrame:
    """Predict the language of every text: (doc_id, lang_pred, score).

    The network learns from the languages that ``labelled`` (doc_id, lang) gives for some of
    ``docs`` (doc_id, text): at most ``max_words`` words of up to 24 bytes from each of at most
    ``max_texts`` texts a language come to the driver. ``score`` is the predicted language's share
    of the probability.

    Null texts and texts without a letter are ``und`` with a score of 0; so is every text if no
    language is known. Rows may repeat or lack a doc_id. Other columns may have any name.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = sorted(training_words(docs, labelled, max_texts, max_words).collect())
    languages = sorted({r.lang for r in sample})
    numbers = np.array([languages.index(r.lang) for r in sample], np.int64)
    model = docs.sparkSession.sparkContext.broadcast(train([bytes(r.word) for r in sample], numbers, len(languages)))
    names = np.array([*languages, "und"], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(languages)
            best, score = np.full(len(lettered), len(languages)), np.zeros(len(lettered))
            if lettered.any():
                shares = language_shares(model.value, batch.column("text"))
                best, score = np.where(lettered, shares.argmax(axis=1), best), np.where(lettered, shares.max(axis=1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("lettered", lettered).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents; a fifth of them, by CRC-32 of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
