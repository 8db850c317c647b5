"""Near-duplicate documents by HyperMinHash signatures.

1. Every document becomes a set of word shingles and a signature of 128 registers. The
   leading bits of a shingle's hash choose the register; the register keeps, for the smallest
   hash it saw, the count of leading zeros and a few bits of mantissa (16 bits in all).
2. Documents with equal sets collapse to one representative before anything is compared.
3. Four registers at a time form a band. Representatives that agree on a band are
   candidates: first each against one document, of those with the smallest id in its band
   groups the one it meets most often; in groups that are then still in several pieces, each
   against the member with the fewest shingles of its own (the common ancestor, if the group
   is made of edited copies). Two members that aren't both linked with that centre can only be
   linked if they differ from it in much the same way, so at last members are joined on the
   rarest of these differences. So a group of thousands of near copies costs a few comparisons
   per member, and no possible link is left out.
4. A candidate pair is dropped early only if the Jaccard similarity estimated from the
   registers, corrected for chance agreement, lies six standard errors below the threshold.
   All other pairs are confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmill.llm.groups import components
from fieldmill.llm.texts import pieces, shingles, word_hashes, words
from fieldmill.session import cut_lineage, read_table, ship_package

REGISTER_BITS = 7
REGISTERS = 1 << REGISTER_BITS
MANTISSA_BITS = 10
BAND = 4
_EMPTY = np.uint16(0xFFFF)
#: Registers that an empty register borrows from, in order of preference (the same for every document).
_BORROW = np.random.default_rng(7).integers(0, REGISTERS, (REGISTERS, 48))

SIGNATURE = "doc_id long, n_shingles long, digest binary, registers binary"
SETS = "doc_id long, shingles binary"


def registers(smallest: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Compress the smallest hash of each register (rows: documents) to leading zeros and
    mantissa; empty registers borrow a filled one's value."""
    rest = (smallest << np.uint64(REGISTER_BITS)) & ~np.uint64(0x7FF)  # exact as a double
    mantissa, exponent = np.frexp(rest.astype(np.float64))
    zeros = np.where(rest == 0, 63, 64 - exponent).clip(0, 63)
    bits = ((mantissa * 2 - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.int64)
    out = np.where(filled, zeros << MANTISSA_BITS | bits, _EMPTY).astype(np.uint16)
    have = filled.copy()
    for step in range(_BORROW.shape[1]):
        source = _BORROW[:, step]
        take = ~have & filled[:, source]
        if not take.any() and have.all():
            break
        out = np.where(take, out[:, source], out)
        have |= take
    for row in np.flatnonzero(~have.all(axis=1)):  # very few filled registers: the next one round the ring
        there = np.flatnonzero(filled[row])
        if len(there):
            gaps = np.flatnonzero(~have[row])
            out[row, gaps] = out[row, there[np.searchsorted(there, gaps) % len(there)]]
    return out


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text of a batch."""
    for first, data, at in pieces(batch.column("text")):
        starts, ends, index = words(data, at)
        hashes = word_hashes(data, starts, ends)
        for i in range(len(at) - 1):
            yield first + i, np.unique(shingles(hashes[index[i] : index[i + 1]], n))


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """One signature per document with at least one word."""
    bounds = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - REGISTER_BITS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts, digests, least, filled = [], [], [], [], []
            for row, found in _sets(batch, n):
                if not len(found):
                    continue
                at = np.searchsorted(found, bounds)
                value = found[np.minimum(at, len(found) - 1)]
                rows.append(row)
                counts.append(len(found))
                digests.append(hashlib.blake2b(found, digest_size=16).digest())
                least.append(value)
                filled.append((at < len(found)) & (value >> np.uint64(64 - REGISTER_BITS) == np.arange(REGISTERS)))
            if rows:
                packed = registers(np.array(least), np.array(filled))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array([r.tobytes() for r in packed], pa.binary())],
                    names=["doc_id", "n_shingles", "digest", "registers"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, SIGNATURE)


def _bands(reps: DataFrame) -> DataFrame:
    """(band, id) for every representative and group of registers; ``band`` hashes which group
    it is and what it holds."""
    wide = [F.xxhash64(F.lit(i), F.substring("registers", 1 + i * 2 * BAND, 2 * BAND)) for i in range(REGISTERS // BAND)]
    return reps.select(F.explode(F.array(*wide)).alias("band"), F.col("doc_id").alias("id"), "n_shingles")


def _own_shingles(docs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """(id, own): how many shingles of each member no other member has."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, found in _sets(batch, n):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), ids[row])), pa.array(found.view(np.int64))], names=["id", "shingle"])

    texts = docs.join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    alone = texts.mapInArrow(each, "id long, shingle long").groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1")
    return members.join(alone.groupBy("id").agg(F.count("*").alias("own")), "id", "left").select("id", F.coalesce("own", F.lit(0)).alias("own"))


def _alike_beyond_centre(around: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs (a, b) of members of one centre's group that may be linked though one isn't linked
    with the centre. ``around`` has centre, id and component; pairs within a component are left out.

    A member differs from the centre by the shingles it adds and those it lacks, and two members
    differ from each other by what only one of these differences holds. So linked members share at
    least a certain number of differences, and one of those must be among the rarest of both:
    members are joined on these only, not on their group. ``at`` is a difference's place in a
    member's list, rarest first, and ``d`` the length of that list.
    """

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for centre, member, component, x, y in zip(*batch.columns, strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                only = np.setxor1d(x, y, assume_unique=True).view(np.int64)
                same = [np.full(len(only), v) for v in (centre.as_py(), member.as_py(), component.as_py(), len(x), len(y), len(only))]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (*same, only)], names=["centre", "id", "component", "n", "n_centre", "d", "difference"])

    sets = _full_sets(docs, around.select("id").union(around.select("centre")), n)
    both = around.join(sets.toDF("id", "own_set"), "id").join(sets.toDF("centre", "centre_set"), "centre").select("centre", "id", "component", "own_set", "centre_set")
    rows = cut_lineage(both.mapInArrow(differ, "centre long, id long, component long, n long, n_centre long, d long, difference long"), "differences")
    held = rows.groupBy("centre", "difference").agg(F.count("*").alias("held")).filter("held > 1")
    shared = rows.join(held, ["centre", "difference"])
    member = Window.partitionBy("centre", "id")
    # differences that no other member has come first in the list
    at = F.col("d") - F.count("*").over(member) + F.row_number().over(member.orderBy("held", "difference")) - 1
    near, far = 100 - percent, 100 + percent
    # A linked pair differs by at most near / far of its shingles; the rest follows from that.
    shared = shared.withColumn("at", at).withColumn("alone", F.expr(f"{far} * d > {near} * (n + n_centre)"))
    first = shared.filter(f"alone and {far} * (1 + 2 * at - d) <= {near} * (n + 100 * n / {percent})")
    other = shared.filter(f"{far} * (d - 2 * at) > {near} * (n_centre - n)")
    first, other = (cut_lineage(t, "shared-differences") for t in (first, other))
    enough = f"{far} * (x.d + y.d - 2 * least(x.d - x.at, y.d - y.at)) <= {near} * (x.n + y.n)"
    pairs = first.alias("x").join(other.alias("y"), F.expr(f"x.centre = y.centre and x.difference = y.difference and x.component <> y.component and {enough}"))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _full_sets(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """(doc_id, shingles): the sorted shingle hashes of the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([s.tobytes() for _, s in _sets(part, n)], pa.binary())], names=["doc_id", "shingles"])

    needed = ids.toDF("doc_id").distinct()
    return cut_lineage(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").mapInArrow(sets, SETS), "sets")


def _compare(pairs: DataFrame, reps: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Compare the full sets of the likely ones among ``pairs`` (a, b): ``both`` counts the shingles
    they share, and ``linked`` tells whether that reaches the threshold."""
    margin = 6 * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("na", "nb")]
            ratio = sizes[0] / sizes[1]
            chance = 0.17 / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
            near = ((left == right).mean(axis=1) - chance) / (1 - chance)
            yield batch.select(["a", "b"]).filter(pa.array(near >= percent / 100 - margin))

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, linked = [], []
            for x, y in zip(batch.column("sa"), batch.column("sb"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                shared.append(both)
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(linked, pa.bool_())], names=["a", "b", "both", "linked"])

    sig = reps.select("doc_id", "n_shingles", "registers")
    a = sig.withColumnsRenamed({"doc_id": "a", "n_shingles": "na", "registers": "ra"})
    b = sig.withColumnsRenamed({"doc_id": "b", "n_shingles": "nb", "registers": "rb"})
    close = cut_lineage(pairs.join(a, "a").join(b, "b").mapInArrow(likely, "a long, b long"), "pairs")
    full = _full_sets(docs, close.select("a").union(close.select("b")), n)
    return (
        close.join(full.withColumnsRenamed({"doc_id": "a", "shingles": "sa"}), "a")
        .join(full.withColumnsRenamed({"doc_id": "b", "shingles": "sb"}), "b")
        .mapInArrow(same, "a long, b long, both long, linked boolean")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    that can be reached over such links, itself included) and kept (it is that document).

    Only doc_id and text are read, so other columns may have any name. Null, empty and
    blank texts have no shingles and are linked with nothing; a text of fewer words than a
    shingle is one shingle. Equal texts are always linked. A row without a doc_id is linked
    with nothing and kept, with a null component. Rows that repeat a doc_id get the same answer.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.filter("doc_id is not null")
    signed = cut_lineage(signatures(known, shingle_words), "signatures")
    reps = cut_lineage(
        signed.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("r")).select("digest", "r.*"),
        "representatives",
    )
    rows = _bands(reps)
    heads = rows.groupBy("band").agg(F.min(F.struct("id", "n_shingles")).alias("head"), F.count("*").alias("size")).filter("size > 1")
    heads = cut_lineage(heads.drop("size"), "heads")  # stored, so that Spark can split a large group in the join
    rows = cut_lineage(rows.join(heads, "band"), "bands")  # groups of several members only

    # The texts are shuffled once, here, and in the same way at any size; all later steps read only these.
    known = cut_lineage(known.join(rows.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi"), "candidates")

    def stars(members: DataFrame) -> DataFrame:
        """Each member of a band group with the group's head, and in how many groups they meet."""
        pairs = members.select(F.least("head.id", "id").alias("a"), F.greatest("head.id", "id").alias("b"), F.col("head.n_shingles").alias("na"), F.col("n_shingles").alias("nb"))
        return pairs.filter("a <> b").filter(f"100 * least(na, nb) >= {percent} * greatest(na, nb)").groupBy("a", "b").agg(F.count("*").alias("met"))

    def unsettled(members: DataFrame, joined: DataFrame) -> DataFrame:
        """The groups that are still in several pieces, with each member's piece and the group's largest."""
        placed = members.drop("component", "main").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
        parts = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
        largest = parts.groupBy("band").agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("parts")).filter("parts > 1")
        return cut_lineage(placed.join(largest.drop("parts"), "band"), "unsettled")

    def compare(pairs: DataFrame) -> DataFrame:
        return cut_lineage(_compare(pairs, reps, known, shingle_words, percent), "compared")

    def extended(joined: DataFrame, compared: DataFrame) -> DataFrame:
        """``joined`` (id, component) with the new links; one edge per document stands for all earlier links."""
        return components(joined.union(compared.filter("linked").select("a", "b")).toDF("a", "b"))

    # Heads have smaller ids, so ``b`` is the member; it is compared with the head it meets most often.
    closest = stars(rows).groupBy("b").agg(F.max_by("a", F.struct("met", -F.col("a"))).alias("a")).select("a", "b")
    joined = components(compare(closest).filter("linked"))
    left = unsettled(rows, joined)

    own = cut_lineage(_own_shingles(known, left.select("id").distinct(), shingle_words), "own")
    left = left.drop("head").join(own, "id")
    centre = left.groupBy("band").agg(F.min(F.struct("own", "id", "n_shingles")).alias("head"))
    left = cut_lineage(left.join(centre, "band"), "centred")
    compared = compare(stars(left).select("a", "b"))
    joined = extended(joined, compared)
    left = unsettled(left, joined).filter(f"100 * (n_shingles - own) >= {percent} * n_shingles")  # the others are like no one
    around = left.select(F.col("head.id").alias("centre"), "id", "component").distinct()
    rest = _alike_beyond_centre(cut_lineage(around, "around-centres"), known, shingle_words, percent)
    joined = extended(joined, compare(rest))

    members = signed.select("doc_id", "n_shingles", "digest").join(
        reps.select("digest", F.col("doc_id").alias("id")).join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("component")), "digest"
    ).select("doc_id", "n_shingles", "component").dropDuplicates(["doc_id"])
    return docs.select("doc_id").join(members, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def three_word_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on three-word shingles at 85 per cent."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: keep one document of each group of near duplicates, and one row of those that
    repeat a doc_id with the same text. Rows without a doc_id all stay."""
    gone = near_duplicates(docs).filter("not kept").select("doc_id")
    left = docs.join(gone, "doc_id", "left_anti")
    repeated = cut_lineage(docs.filter("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("held")).filter("held > 1").select("doc_id"), "repeated")
    single = left.join(repeated, "doc_id", "left_anti")
    return single.unionByName(left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
