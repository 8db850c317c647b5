"""Chat transcripts for training, without the snapshots that a longer one contains.

Chat services log a conversation again after every turn. A hash of the first n turns, for
every n, shows which logged conversations are the beginning of a longer one: an anti-join
leaves only those that nothing continues, and these are rendered as text. All steps are
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmill.session import cut_lineage, read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer one begins with: conv_id, n_turns, turns.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn number (null first),
    then role and text; exact repeats of a turn count once, and other turns with the same number all
    stay. Of equal conversations the smallest conv_id stays. A null role or text equals only
    another null. Turns without a conv_id belong to no conversation and are passed over.
    A conversation must fit in one row, as its rendered text does.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    whole = cut_lineage(
        turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.array_distinct(F.collect_list(turn))).alias("turns")), "conversations"
    )
    hashed = whole.select("conv_id", F.size("turns").alias("n"), F.posexplode(F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))).alias("at", "said"))
    so_far = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lane = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "at", F.col("said.role").isNull(), F.col("said.text").isNull(), "said.role", "said.text")).over(so_far)
    prefixes = cut_lineage(hashed.select("conv_id", "n", (F.col("at") + 1).alias("length"), lane(1).alias("a"), lane(2).alias("b")), "prefixes")
    complete = prefixes.filter("length = n").groupBy("length", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.filter("length < n").select("length", "a", "b").distinct()
    keep = complete.join(begun, ["length", "a", "b"], "left_anti").select("conv_id")
    return whole.join(keep, "conv_id", "left_semi").select("conv_id", F.size("turns").cast("long").alias("n_turns"), "turns")


def render(conversations: DataFrame) -> DataFrame:
    """Add ``text``: every turn between markers, with its role (``user`` if null). In ``<|`` inside a
    turn a space parts the two characters, so that no turn can end itself or start another, however its
    text is put together."""

    def clean(value):
        return F.replace(value, F.lit("<|"), F.lit("< |"))

    parts = F.transform("turns", lambda t: F.concat(F.lit(OPEN), clean(F.coalesce(t["role"], F.lit("user"))), F.lit("\n"), clean(F.coalesce(t["text"], F.lit(""))), F.lit(CLOSE + "\n")))
    return conversations.select("conv_id", "n_turns", F.array_join(parts, "").alias("text"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All maximal conversations, rendered for training."""
    return render(maximal_conversations(read_table(spark, folder, "conversations")))
