"""Removal of byte strings that occur earlier in the corpus.

Any string of 100 bytes has an anchor: the 32-byte piece in it whose hash is smallest. Equal
strings have equal anchors at equal places, wherever they stand, so strings need comparing only
with those that share their anchor.

1. Each document is cut into contexts, stretches of text whose 100-byte strings all have the same
   anchor. Contexts whose anchor occurs only once in the corpus are done.
2. A context that equals an earlier one as a whole goes entirely.
3. Where one anchor has several different contexts (at the edges of copied passages), the bytes
   of each different one are fetched and their 100-byte strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.llm.texts import byte_sums, mix, pieces
from fieldmill.session import cut_lineage, read_table, ship_package

LENGTH, GRAM = 100, 32
#: Strings of one text that are looked at together; longer texts take several turns.
SEGMENT = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)

CONTEXTS = "anchor long, content long, doc_id long, start long, n int, lead int"
STRETCHES = "anchor long, doc_id long, start long, lead int, bytes binary"
RANGES = "doc_id long, start long, stop long"


def contexts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Contexts of the texts that ``data`` joins: (text, first string's start, number of strings,
    hash of the anchor, hash of the whole context, anchor's place)."""
    part = byte_sums(data)
    grams = part(np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    own = text[: len(place)]
    fresh = np.r_[True, (place[1:] != place[:-1]) | (own[1:] != own[:-1])]
    crossing = own != text[LENGTH - 1 :]
    first = np.flatnonzero(fresh | np.r_[False, crossing[1:] != crossing[:-1]])
    count = np.diff(np.r_[first, len(place)])
    first, count = first[~crossing[first]], count[~crossing[first]]
    spot = place[first]
    whole = mix(part(first, first + count + LENGTH - 1) + ((spot - first) * 131 + count).astype(np.uint64))
    return own[first], first, count, grams[spot], whole, spot


def _segments(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of at least one string: (first row, bytes before the piece in its text, bytes, offsets)."""
    for row, data, at in pieces(column, SEGMENT):
        for begin in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT) if len(at) == 2 else [0]:
            part = data[begin : begin + SEGMENT + LENGTH - 1] if len(at) == 2 else data
            if len(part) >= LENGTH:
                yield row, begin, part, np.array([0, len(part)]) if len(at) == 2 else at


def _find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, begin, data, at in _segments(batch.column("text")):
            text, first, count, anchor, whole, spot = contexts(data, at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(ids[row + text]), pa.array(first - at[text] + begin), pa.array(count.astype(np.int32)), pa.array((spot - first).astype(np.int32))],
                names=["anchor", "content", "doc_id", "start", "n", "lead"],
            )


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted contexts; ``lead`` is where in them the anchor stands."""
    for batch in batches:
        for i, wanted in enumerate(batch.column("wanted").to_pylist()):
            whole = memoryview(batch.column("text")[i].as_buffer())
            parts = [bytes(whole[w["start"] : w["start"] + w["n"] + LENGTH - 1]) for w in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w["anchor"] for w in wanted], pa.int64()), pa.array([batch.column("doc_id")[i].as_py()] * len(parts), pa.int64()), pa.array([w["start"] for w in wanted], pa.int64()), pa.array([w["lead"] for w in wanted], pa.int32()), pa.array(parts, pa.binary())],
                names=["anchor", "doc_id", "start", "lead", "bytes"],
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of strings seen before, from contexts sorted by anchor, document and start."""
    last, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        for begin in range(0, batch.num_rows, 4096):
            part = batch.slice(begin, 4096)
            anchor, ids, start, lead = (part.column(c).to_numpy() for c in ("anchor", "doc_id", "start", "lead"))
            parts = part.column("bytes").to_pylist()
            sizes = np.array([len(p) for p in parts])
            count = sizes - LENGTH + 1
            row = np.repeat(np.arange(len(parts)), count)
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = (np.cumsum(sizes) - sizes)[row] + inner
            strings = byte_sums(np.frombuffer(b"".join(parts), np.uint8))(place, place + LENGTH)
            keys = mix(strings ^ mix(anchor.view(np.uint64))[row] + (lead[row] - inner).astype(np.uint64))
            known = np.ones(len(keys), bool)
            known[np.unique(keys, return_index=True)[1]] = False
            if last == anchor[0]:  # this anchor began in an earlier slice
                known |= np.isin(keys, seen)
            here = keys[anchor[row] == anchor[-1]]
            seen = np.concatenate([seen, here[~np.isin(here, seen)]]) if last == anchor[-1] else here
            last = anchor[-1]
            edge = np.flatnonzero(known & np.r_[True, ~known[:-1] | (row[1:] != row[:-1])])
            stop = np.flatnonzero(known & np.r_[~known[1:] | (row[1:] != row[:-1]), True])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[edge]]), pa.array(start[row[edge]] + inner[edge]), pa.array(start[row[stop]] + inner[stop] + LENGTH)], names=["doc_id", "start", "stop"]
            )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (doc_id, start, stop) that together cover every 100-byte string which also starts
    earlier: in a smaller doc_id, or further up in the same document. Ranges may overlap.

    Texts are UTF-8 bytes; null and short texts have no such strings. Rows without a doc_id take
    no part, and rows that repeat a doc_id count as one document. Only doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    every = docs.mapInArrow(_find_contexts, CONTEXTS)
    # Stored before the join, so that Spark can split a very frequent anchor there.
    shared = cut_lineage(every.groupBy("anchor").agg(F.count("*").alias("held")).filter("held > 1").select("anchor"), "anchors")
    found = cut_lineage(every.join(shared, "anchor"), "contexts")

    earliest = cut_lineage(found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "n", "lead")).alias("first")), "earliest")
    copies = found.join(earliest, ["anchor", "content"]).filter("doc_id <> first.doc_id or start <> first.start")
    copies = copies.select("doc_id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("stop"))

    varied = earliest.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor")
    wanted = earliest.join(varied, "anchor").groupBy("first.doc_id").agg(F.collect_list(F.struct("anchor", "first.start", "first.n", "first.lead")).alias("wanted"))
    stretches = docs.join(cut_lineage(wanted, "edges"), "doc_id").mapInArrow(_fetch, STRETCHES)
    partly = stretches.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(_compare, RANGES)
    return copies.union(partly)


def _cut(text: bytes, ranges: list[dict] | None) -> tuple[int, int, bytes]:
    """(bytes removed, maximal removed runs, what is left)."""
    kept, removed, spans, done = [], 0, 0, 0
    end = -1
    for r in sorted(ranges or [], key=lambda r: r["start"]):
        if r["start"] > end:
            spans += 1
            kept.append(text[done : r["start"]])
            end = r["start"]
        if r["stop"] > end:
            removed += r["stop"] - end
            end = r["stop"]
        done = end
    kept.append(text[done:])
    return removed, spans, b"".join(kept)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document's text without its repeated ranges: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept (binary; cuts may fall within a character)."""
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part.column("text")]
                done = [_cut(t, r) for t, r in zip(texts, part.column("ranges").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.join(cut_lineage(ranges, "ranges"), "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many repeats were removed in how many runs, and the SHA-256 of the rest."""
    return without_repeats(read_table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
