"""A trie of conversation beginnings, with totals over every subtree.

Each sequence of first turns that some conversation starts with is a node. Subtree totals are
rolled up in bands of a fixed number of levels: a node sends its figures only to its ancestors
in its own band; the tops of the bands form a trie of their own, which is rolled up in the same
way; and each top's total then goes to the ancestors in the band above it. So a node is copied
at most once per level of a band, and the number of steps grows with the logarithm of the
longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldmill.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Turns whose numbers fall into the same block of this length are numbered together.
_BLOCK = 256
#: Conversations whose numbers fall into the same block of this length are listed together.
_LISTED = 1024


def _so_far(rows: DataFrame, block: Column, order: list[Column], values: list[str], gather: Callable, add: Callable) -> DataFrame:
    """Replace ``values`` by what they come to in all rows of the conversation up to this one.
    Blocks are summed first and rows only within their block, so a long conversation is split."""
    rows = rows.withColumn("_block", block)
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    blocks = rows.groupBy("conv_id", "_block").agg(*[gather(v).alias(v) for v in values])
    earlier = blocks.select("conv_id", "_block", *[F.coalesce(gather(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    joined = rows.join(earlier, ["conv_id", "_block"]).withColumns({v: add(F.col(f"_{v}"), gather(v).over(inside)) for v in values})
    return joined.drop("_block", *[f"_{v}" for v in values])


def _members(turns: DataFrame, conversations: DataFrame | None, height: int) -> DataFrame:
    """(conv_id, depth, node, parent, words): every node that a conversation passes, from the root on."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.lit(1).alias("depth"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    block = F.coalesce(F.floor(F.col("turn") / _BLOCK), F.lit(-(1 << 62)))
    said = _so_far(said, block, [F.asc_nulls_first("turn"), F.col("a"), F.col("b")], ["depth"], F.sum, lambda x, y: x + y)
    placed = said.select("conv_id", "depth", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "a", "depth").alias("b"), "words")
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    roots = ids.filter("conv_id is not null").distinct().select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("words"))
    rows = placed.union(roots).withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    rows = _so_far(rows, F.floor(F.col("depth") / height), [F.col("depth")], ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    parent = F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))
    return rows.select("conv_id", "depth", F.struct("a", "b").alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"), "words")


def subtree_sums(members: DataFrame, nodes: DataFrame, values: list[str], height: int) -> DataFrame:
    """Sum ``values`` over the subtree of every node: (node, values).

    ``members`` (conv_id, depth, node) lists the nodes on every conversation's way down, and
    ``nodes`` (node, parent, values) has one row per node.
    """
    way = Window.partitionBy("conv_id", F.floor(F.col("depth") / height)).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    ways = members.select("node", "depth", F.collect_list("node").over(way).alias("path")).groupBy("node").agg(F.any_value("path").alias("path"), F.max("depth").alias("depth"))
    placed = cut_lineage(nodes.join(ways, "node"), "banded")
    shares = placed.select("path", *values)
    if (placed.agg(F.max("depth")).first()[0] or 0) >= height:
        tops = placed.filter(F.col("node") == F.col("path")[0]).select("node", "parent")
        above = placed.select(F.col("node").alias("parent"), F.col("path")[0].alias("above"))
        bands = placed.groupBy(F.col("path")[0].alias("node")).agg(*[F.sum(v).alias(v) for v in values])
        upper = bands.join(tops.join(above, "parent", "left"), "node").select("node", F.col("above").alias("parent"), *values)
        between = members.filter(F.col("depth") % height == 0).select("conv_id", (F.col("depth") / height).cast("long").alias("depth"), "node")
        below = subtree_sums(between, cut_lineage(upper, "band-tops"), values, height)
        late = below.join(tops.filter("parent is not null"), "node").select(F.col("parent").alias("node"), *values)
        shares = shares.union(late.join(placed.select("node", "path"), "node").select("path", *values))
    return shares.select(F.explode("path").alias("node"), *values).groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def _list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined lists; rows come sorted by node and block."""
    current, state = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": pa.array([current[0]], pa.int64()), "b": pa.array([current[1]], pa.int64()), "ends_sha256": [state.hexdigest()]})

    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == current:
                state.update(b",")
            else:
                if current:
                    yield done()
                current, state = (a, b), hashlib.sha256()
            state.update(ids.encode())
    if current:
        yield done()


def _ends(members: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the nodes at which conversations end. Lists are put together in
    blocks, so that the task which must hash a node's whole list in order only reads text."""
    last = members.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = last.groupBy(F.col("node.a").alias("a"), F.col("node.b").alias("b"), F.floor(F.col("conv_id") / _LISTED).alias("block")).agg(ids.alias("ids"))
    hashed = blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").mapInArrow(_list_hashes, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 16) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest conversation that begins so, depth the number of turns, parent_conv_id
    the conv_id of the beginning one turn shorter (null for the root, which every conversation
    shares), n_convs the conversations that begin so, n_children the different next turns,
    n_leaves the subtree's nodes that nothing continues, saved_tokens the words that the subtree
    need not repeat (each node's last text times the conversations that share it, less one), and
    ends_sha256 the hash of the ascending, comma-joined conv_ids that end here.

    Turns are ordered by number, null first; turns with equal numbers by a hash of what they say,
    so reruns agree, and repeated rows are turns of their own. Null roles and texts equal empty
    ones. Conversations without turns count if ``conversations`` (conv_id) names them. Turns
    without a conv_id are passed over, no conversations give no rows, and other columns may have
    any name.
    """
    members = cut_lineage(_members(turns, conversations, height), "beginnings")
    nodes = members.groupBy("node", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("words").alias("words")
    )
    nodes = cut_lineage(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = subtree_sums(members.select("conv_id", "depth", "node"), own, ["n_leaves", "saved_tokens"], height)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(_ends(members), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
