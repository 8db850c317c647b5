"""Selecting documents that resemble a target corpus by importance resampling.

Two generative models, one of the target texts and one of the whole corpus, give each hashed
word and word pair a probability. A document's log importance weight is the log ratio of these
probabilities, summed over its features, with its own text left out of both models (else every
text outside the target sample would look foreign to it). Words of one text depend on each other,
so the sum is divided by the root of their number: a text of n words counts as root n independent
draws. Adding Gumbel noise to the log weights and taking the largest draws documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.llm.texts import mix, pieces, word_hashes, words
from fieldmill.session import cut_lineage, read_table, ship_package

#: Occurrences by which a feature's count is drawn towards what the corpus leads one to expect.
PRIOR = 5.0
#: Occurrences that a feature must have in the target, or that the corpus leads one to expect there.
LEAST = 4.0
#: Features that a task gathers before it adds them up and passes them on.
GATHERED = 1 << 22
#: Bytes of text for each band of features. Bands are counted apart, so each must fit in a task.
BAND_BYTES = 1 << 24


def _features(column: pa.Array, bands: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, first feature of each text, all words and word pairs as band and 32-bit hash)."""
    for first, data, at in pieces(column):
        starts, ends, index = words(data, at)
        hashes = word_hashes(data, starts, ends)
        before = np.r_[np.uint64(0), hashes[:-1]] if len(hashes) else hashes
        before[index[:-1][index[:-1] < len(hashes)]] = 0  # pairs stay within a text
        both = np.stack([hashes, mix(hashes + before * np.uint64(3))], axis=1).ravel().view(np.uint32).reshape(-1, 2)
        yield first, 2 * index, (both[:, 1] % np.uint32(bands)).astype(np.int64) << 32 | both[:, 0]


def _packed(found: list[np.ndarray], wanted: list[np.ndarray]) -> pa.RecordBatch:
    """One row per band: its different features, and how often each occurs in all and in chosen texts."""
    keys, everywhere = np.unique(np.concatenate(found), return_counts=True)
    chosen, times = np.unique(np.concatenate(wanted), return_counts=True)
    inside = np.zeros(len(keys), np.uint32)
    inside[np.searchsorted(keys, chosen)] = times
    bands, at = np.unique(keys >> 32, return_index=True)
    columns = [[part.tobytes() for part in np.split(values.astype(np.uint32), at[1:])] for values in (keys & 0xFFFFFFFF, everywhere, inside)]
    return pa.RecordBatch.from_arrays([pa.array(bands), *(pa.array(c, pa.binary()) for c in columns)], names=["band", "features", "everywhere", "wanted"])


def feature_counts(marked: DataFrame, bands: int, share: float = 1.0, least: float = 0.0) -> DataFrame:
    """Count every word and word pair in all texts and in the ``chosen`` ones: (feature, wanted,
    expected), where ``expected`` is ``share`` times the count in all texts. Features of which
    neither number reaches ``least`` are left out once they are counted.

    Tasks add up their own texts first, so a frequent word is no heavier than a rare one.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, wanted, size = [], [], 0
        for batch in batches:
            chosen = batch.column("chosen").to_numpy(zero_copy_only=False).astype(bool)
            for first, at, features in _features(batch.column("text"), bands):
                found.append(features)
                wanted.append(features[np.repeat(chosen[first : first + len(at) - 1], np.diff(at))])
                size += len(features)
                if size >= GATHERED:
                    yield _packed(found, wanted)
                    found, wanted, size = [], [], 0
        if size:
            yield _packed(found, wanted)

    def add_up(band: pa.Table) -> pa.Table:
        features, everywhere, wanted = (np.frombuffer(b"".join(band[c].to_pylist()), np.uint32) for c in ("features", "everywhere", "wanted"))
        keys, place = np.unique(features, return_inverse=True)
        expected, inside = share * np.bincount(place, everywhere), np.bincount(place, wanted)
        kept = np.maximum(expected, inside) >= least
        return pa.table({"feature": band["band"][0].as_py() << 32 | keys[kept].astype(np.int64), "wanted": inside[kept], "expected": expected[kept]})

    packed = marked.select("text", "chosen").mapInArrow(gather, "band long, features binary, everywhere binary, wanted binary")
    return packed.groupBy("band").applyInArrow(add_up, "feature long, wanted double, expected double")


def _kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """Exact k-th largest value, by counting rows in ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 1000
        bins = (
            rows.filter(F.col(column).between(low, high)).groupBy(F.floor((F.col(column) - low) / width).alias("bin"))
            .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect()
        )
        for _, n, low, high in bins:
            if k <= n:
                break
            k -= n
        if k == n:
            return low
    return low


def importance_resample(docs: DataFrame, labels: DataFrame, target_rows: int = 20_000, good_kept: float = 0.99, model_size: int = 1 << 22) -> DataFrame:
    """Keep the documents that resemble the good ones: (doc_id, n_words, log_weight, kept).

    The target model is fitted on at most ``target_rows`` documents with ``quality`` 1 in
    ``labels``; the corpus model counts all documents. As many documents are drawn as
    reach the weight that the share ``good_kept`` of those good documents reaches, by Gumbel
    top-k. The noise depends on the doc_id alone, so reruns agree.

    A feature can only tell target and corpus apart if the target holds it, or should hold it, often
    enough. Neither the target's counts nor the expected ones add up to more than the target's
    bytes, so at most ``model_size`` features pass the threshold, however large the corpus is; only
    these reach the driver.

    Null, empty and blank texts have weight 0 and are not kept. Without any good label there is
    no target and nothing is kept. Rows without a doc_id are judged like others. Only doc_id, text
    and quality are read; rows may repeat.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    target = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().orderBy(F.xxhash64("doc_id")).limit(target_rows)
    target = cut_lineage(target, "target").withColumn("chosen", F.lit(True))
    marked = docs.join(F.broadcast(target), "doc_id", "left").withColumn("chosen", F.coalesce("chosen", F.lit(False)))
    size = F.octet_length("text")
    everything, wanted = (n or 0 for n in marked.agg(F.sum(size), F.sum(F.when(F.col("chosen"), size))).first())
    share, bands = wanted / max(everything, 1), 1 + everything // BAND_BYTES
    found = feature_counts(marked, bands, share, max(LEAST, 2 * wanted / model_size)).toArrow().sort_by("feature") if wanted else None
    model, inside, expected = (found[c].to_numpy() if found else np.zeros(0) for c in ("feature", "wanted", "expected"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, weights = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            chosen = batch.column("chosen").to_numpy(zero_copy_only=False).astype(bool)
            for first, at, found in _features(batch.column("text"), bands):
                texts = len(at) - 1
                n_words[first : first + texts] = np.diff(at) // 2
                if not len(model):
                    continue
                spot = np.minimum(np.searchsorted(model, found), len(model) - 1)
                known = model[spot] == found
                keys, own = np.unique(np.repeat(np.arange(texts), np.diff(at))[known] * len(model) + spot[known], return_counts=True)
                row, spot = keys // len(model), keys % len(model)
                likely = np.log(inside[spot] - own * chosen[first + row] + PRIOR) - np.log(np.maximum(expected[spot] - own * share, 0) + PRIOR)
                weights[first : first + texts] = np.bincount(row, own * likely, texts) / np.sqrt(np.maximum(np.diff(at) // 2, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(np.round(weights, 6)), batch.column("chosen")], names=["doc_id", "n_words", "log_weight", "chosen"])

    scored = marked.mapInArrow(weigh, "doc_id long, n_words long, log_weight double, chosen boolean")
    uniform = (F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = cut_lineage(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    full = scored.filter("n_words > 0")
    cut = full.filter("chosen").agg(F.percentile("log_weight", F.lit(1 - good_kept))).first()[0]  # over the bounded target
    k = full.filter(F.col("log_weight") >= cut).count() if cut is not None else 0
    least = _kth_largest(full, "key", k) if k else float("inf")
    return scored.select("doc_id", "n_words", "log_weight", ((F.col("n_words") > 0) & (F.col("key") >= least)).alias("kept"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight and decision for every document, with the labelled good ones as target."""
    return importance_resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def without_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: leave out the documents that importance resampling rejects.

    Null, empty and blank texts go, and so does everything if no good document is labelled. Rows
    that repeat a doc_id go only if one of them is rejected; rows without a doc_id stay.
    """
    verdicts = importance_resample(docs, read_table(spark, folder, "labels"))
    return docs.join(verdicts.filter("not kept").select("doc_id"), "doc_id", "left_anti")
