"""Removal of lines that many documents repeat.

The long lines of all documents become small rows (key hash, document, line number) that are
range-partitioned by hash and document and sorted with the largest document first. One pass
over each partition then sees every key's first occurrence, keeps that document's lines and
marks the others. A very common line spans several partitions; only the keys at partition
edges can do so, and they are settled from per-partition counts. The marks come back as one
compressed bitmap per document, so no text is shuffled to find them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.llm.texts import WHITESPACE, free_name
from fieldmill.session import cut_lineage, read_table, ship_package

KEYS = "key binary, doc_id long, line int"
MARKS = "key binary, doc_id long, line int, fresh boolean"
BITMAPS = "doc_id long, keep binary"


def line_key(line: bytes) -> bytes:
    """What lines are compared by: no white space at the ends, A-Z as a-z."""
    return line.strip(WHITESPACE).lower()


def _long_lines(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ids, at = [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                if not text.is_valid:
                    continue
                for i, line in enumerate(text.as_buffer().to_pybytes().split(b"\n")):
                    if len(line) >= min_chars:
                        key = line_key(line)
                        if len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars:
                            hashes.append(hashlib.blake2b(key, digest_size=16).digest())
                            ids.append(doc)
                            at.append(i)
            yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.binary()), pa.array(ids, pa.int64()), pa.array(at, pa.int32())], names=["key", "doc_id", "line"])

    return keys


def _stream(min_docs: int):
    """Mark, in one pass over sorted rows, the lines to drop. Rows of a partition's first and
    last key keep their key, as other partitions may hold more of it; ``fresh`` then tells the
    first row of each document."""

    def emit(run: list[pa.RecordBatch], edge: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(run)
        docs = rows.column("doc_id").to_numpy()
        fresh = np.r_[True, docs[1:] != docs[:-1]]
        if edge:
            yield from rows.append_column("fresh", pa.array(fresh)).to_batches()
        elif fresh.sum() >= min_docs:
            rest = rows.filter(pa.array(docs != docs[0]))
            empty = pa.nulls(len(rest), pa.binary())
            yield from rest.set_column(0, "key", empty).append_column("fresh", pa.nulls(len(rest), pa.bool_())).to_batches()

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run: list[pa.RecordBatch] = []
        current, first = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = pc.dictionary_encode(batch.column("key")).indices.to_numpy()  # equal keys are neighbours
            cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                key = batch.column("key")[a].as_py()
                if run and key != current:
                    if not first:
                        yield from emit(run, False)
                    run, first = [], False
                current = key
                run.append(batch.slice(a, b - a))
                if first:  # an edge key needs no look at the whole run
                    docs = batch.column("doc_id").to_numpy()[a:b]
                    before = run[0].column("doc_id")[len(run[0]) - 1].as_py() if len(run) > 1 else None
                    fresh = np.r_[docs[0] != before, docs[1:] != docs[:-1]]
                    yield from pa.Table.from_batches([run[-1]]).append_column("fresh", pa.array(fresh)).to_batches()
                    run = [run[-1].slice(len(docs) - 1)]
        if run and not first:
            yield from emit(run, True)

    return marks


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for n, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped").to_pylist(), strict=True):
            keep = np.ones(-(-n // 8) * 8, bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(maps, pa.binary())], names=["doc_id", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Bitmaps of the lines to keep, (doc_id, keep), for the documents that lose any line.

    Lines split at line feeds only. A line whose key has at least ``min_chars`` characters and
    occurs in at least ``min_docs`` documents stays only in the largest doc_id that holds it.
    Bit i (most significant first, zlib-compressed) is set if line i stays. Null texts have no
    lines to drop, and rows without a doc_id take no part. Rows that repeat a doc_id count as
    one document; give such rows equal texts. Only doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    keys = docs.mapInArrow(_long_lines(min_chars), KEYS)
    ordered = keys.repartitionByRange("key", "doc_id").sortWithinPartitions("key", F.desc("doc_id"), "line")
    marks = cut_lineage(ordered.mapInArrow(_stream(min_docs), MARKS), "line-marks")
    edges = marks.filter("key is not null")
    # at most two keys for each partition of the sorted rows
    common = edges.groupBy("key").agg(F.sum(F.col("fresh").cast("int")).alias("n"), F.max("doc_id").alias("holder")).filter(F.col("n") >= min_docs)
    late = edges.join(F.broadcast(common), "key").filter("doc_id <> holder").select("doc_id", "line")
    dropped = marks.filter("key is null").select("doc_id", "line").union(late).groupBy("doc_id").agg(F.collect_set("line").alias("dropped"), (F.max("line") + 1).alias("n_lines"))
    return dropped.mapInArrow(_pack, BITMAPS)


def with_bitmaps(docs: DataFrame) -> DataFrame:
    """``docs`` with the bitmap of each document as one more, last column. The join is the
    same at every size, as the bitmaps grow with the corpus."""
    maps = keep_bitmaps(docs).withColumnRenamed("doc_id", "mapped")
    return docs.join(maps.hint("merge"), docs["doc_id"] == maps["mapped"], "left").select(
        *[docs[c] for c in docs.columns], maps["keep"].alias(free_name("keep", docs.columns))
    )


def _kept_text(text: pa.Scalar, keep: pa.Scalar) -> tuple[int, int, bytes]:
    """(lines, lines dropped, the other lines) of a text; lines past the bitmap's end stay."""
    whole = text.as_buffer().to_pybytes() if text.is_valid else b""
    if not keep.is_valid:
        return whole.count(b"\n") + 1, 0, whole
    lines = whole.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))
    left = [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]]
    return len(lines), len(lines) - len(left), b"\n".join(left)


def common_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped as common, and the SHA-256 of the remaining text."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_kept_text(t, k) for t, k in zip(batch.column("text"), batch.columns[-1], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()), pa.array([hashlib.sha256(f[2]).hexdigest() for f in found], pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_bitmaps(docs).mapInArrow(digests, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: take common lines out of the texts. Every document stays, ``n_chars`` (if
    there is such a column) follows the new text, and other columns may have any name."""
    names = docs.columns
    place = names.index("text")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, keep = batch.columns[:-1], batch.columns[-1]
            columns[place] = pa.array([_kept_text(t, k)[2].decode() if k.is_valid else t.as_py() for t, k in zip(columns[place], keep, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    docs = docs.withColumn("text", F.col("text").cast("string"))
    out = with_bitmaps(docs).mapInArrow(rebuild, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
