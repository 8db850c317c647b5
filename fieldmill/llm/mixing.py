"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot i gets the i-th van der Corput point, a number between
0 and 1, and belongs to the source whose stretch of the cumulative target shares holds that
point; so every source comes up evenly from the first slot to the last. Each source's
documents are shuffled, laid end to end (again from the start where the target exceeds the
source) and cut into blocks of equally many words; the n-th slot of a source takes its n-th
block. All steps are DataFrame expressions, and hot sources are ranked and summed in chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmill.llm.texts import free_name
from fieldmill.session import cut_lineage, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: A source is repeated at most this often.
MAX_REPEATS = 3
_CELLS = 1 << 12
_CHUNKS = 1 << 12


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source, from (source, size) rows.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and share the
    total; a target stops at ``MAX_REPEATS`` times its source, and what is over goes to the
    others by weight. The windows here run over one row per source.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.row_number().over(ordered).alias("source_no")
    ).withColumn("weight", (F.col("source_no") - 1) % 3 + 1).withColumn("most", MAX_REPEATS * F.col("source_size"))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        # words per unit of weight if exactly the sources with less room than this one are full
        "level", (F.col("total") - F.sum("most").over(by_room) + F.col("most")) / (F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")),
    )
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))
    rows = rows.withColumn("target", target)
    upto = F.sum("target").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    share = F.sum("target").over(everything)
    return rows.withColumns({"low": F.coalesce(F.try_divide(upto - F.col("target"), share), F.lit(0.0)), "high": F.coalesce(F.try_divide(upto, share), F.lit(0.0))}).select(
        "source", "source_no", "source_size", "total", "target", F.floor("target").alias("quota"), "low", "high"
    )


def _running(rows: DataFrame, keys: list[str], chunk: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of ``keys``, without gathering a key in one
    task: chunks are summed first, and rows only within their chunk."""
    valued = rows.withColumn("_value", value)
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sums = valued.groupBy(*keys, chunk).agg(F.sum("_value").alias("_chunk")).select(*keys, chunk, F.coalesce(F.sum("_chunk").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*keys, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return valued.join(sums, [*keys, chunk]).withColumn(out, F.col("_base") + F.coalesce(F.sum("_value").over(inside), F.lit(0))).drop("_value", "_base")


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(slot, source_no, block): which source each slot draws from, and which of its blocks.
    ``slots`` must be a power of two. A source too small for a slot gets one at the end."""
    spark = targets.sparkSession
    bits = slots.bit_length() - 1
    point = F.conv(F.substring(F.reverse(F.lpad(F.conv(F.col("id").cast("string"), 10, 2), 63, "0")), 1, max(bits, 1)), 2, 10).cast("long") / slots
    wanted = targets.filter("quota > 0")
    cells = wanted.select("source_no", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))).alias("cell"))
    drawn = (
        spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.floor(F.col("point") * _CELLS))
        .join(cells, "cell").filter("low <= point and point < high").select("slot", "source_no", F.floor(F.col("slot") / _CHUNKS).alias("chunk"))
    )
    ranked = _running(drawn, ["source_no"], "chunk", ["slot"], F.lit(1), "block").select("slot", "source_no", "block")
    ranked = cut_lineage(ranked, "slots")
    late = wanted.join(ranked, "source_no", "left_anti").select((F.col("source_no") + slots).alias("slot"), "source_no", F.lit(0).cast("long").alias("block"))
    return ranked.unionByName(late)


def mix(docs: DataFrame, block_words: int = 512, seed: int = 11, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all documents that holds about as many words as they do.

    Returns two tables. The first has a row per document: doc_id, size (its words), source_size,
    target, row_no, its key in the second, and the columns named in ``carry``. The second lists what the mix takes: slot, row_no,
    first_word, n_words. No document is taken more than ``MAX_REPEATS`` times, and reruns give
    the same mix. Documents without words (null, empty or blank texts) are never taken. Only
    doc_id, source, text and ``carry`` are read; rows may repeat.
    """
    sizes = docs.select("doc_id", *carry, F.col("source").cast("string").alias("source"), F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    sizes = cut_lineage(sizes.withColumn("order", F.xxhash64(F.lit(seed), "doc_id")), "sizes")
    targets = cut_lineage(source_targets(sizes), "targets")
    total = (targets.select("total").first() or [0])[0] or 0
    slots = 1 << max(0, (total // block_words).bit_length())
    plan = cut_lineage(schedule(targets, slots), "schedule")
    blocks = plan.groupBy("source_no").agg(F.count("*").alias("blocks"))
    sources = targets.join(blocks, "source_no", "left").select(
        "source", "source_no", "source_size", "target", "quota", F.greatest(F.ceil(F.col("quota") / F.col("blocks")), F.lit(1)).alias("length")
    )
    placed = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source").withColumn("chunk", F.shiftright("order", 52))
    placed = _running(placed, ["source_no"], "chunk", ["order", "doc_id", "size"], F.col("size"), "start")
    placed = cut_lineage(placed.withColumn("row_no", F.struct("source_no", "start")), "placed")

    passes = placed.filter("size > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))).alias("turn")).withColumn("from", F.col("start") + F.col("turn") * F.col("source_size")).withColumn("to", F.least(F.col("from") + F.col("size"), "quota")).filter("from < to")
    parts = passes.select("source_no", "row_no", "from", "to", "length", F.explode(F.sequence(F.expr("from div length"), F.expr("(to - 1) div length"))).alias("block"))
    begin = F.greatest("from", F.col("block") * F.col("length"))
    taken = parts.join(plan, ["source_no", "block"]).select(
        "slot", "row_no", (begin - F.col("from")).alias("first_word"), (F.least("to", (F.col("block") + 1) * F.col("length")) - begin).alias("n_words")
    )
    return placed.select("doc_id", "size", "source_size", "target", "row_no", *carry), taken


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    rows, taken = mix(read_table(spark, folder, "documents"))
    sums = taken.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    return rows.join(sums, "row_no", "left").select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the documents that the mix takes, each with its ``slots`` (position in
    the mix, first word and number of words). Sort the exploded slots to read the mix in order.
    Every row has slots of its own, also where a doc_id is missing or repeated. A column named
    ``slots`` gives way to the new one; all others may have any name."""
    docs = docs.drop("slots")
    key = free_name("_mix_key", docs.columns)
    # Stored with their keys, since a second reading could number the rows differently.
    docs = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()), "numbered")
    rows, taken = mix(docs, carry=(key,))
    slots = taken.groupBy("row_no").agg(F.sort_array(F.collect_list(F.struct("slot", "first_word", "n_words"))).alias("slots"))
    drawn = rows.filter("size > 0").join(slots, "row_no").select(key, "slots")
    return docs.join(cut_lineage(drawn, "drawn"), key).drop(key)
