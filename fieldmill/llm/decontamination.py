"""Benchmark passages in training documents, found by winnowing.

A fingerprint is the hash of five consecutive words, and of every six consecutive
fingerprints the smallest is kept. Any ten words that a document shares with a benchmark item
therefore share a kept fingerprint. Fingerprints only tell which documents may hold a
passage; in those, every run of ten words is compared in full and the words it covers are
counted. Items of fewer than ten words are looked up by the hash of all their words instead.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.session import cut_lineage, read_table

WINDOW = 10
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters other than letters and digits separate words; all others belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: str) -> Column:
    """The words of a text column in order, A-Z as a-z; none for null."""
    parts = F.split(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.filter(parts, lambda w: w != "")


def _pairs(values: Column, distance: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Merge each element with the one ``distance`` places on (null past the end). The
    one-element array around ``values`` makes Spark compute it once for each row."""
    return F.transform(F.array(values), lambda v: F.zip_with(v, F.slice(v, distance + 1, F.size(v)), merge))[0]


def gram_hashes(hashes: Column, n: int) -> Column:
    """Hashes of every run of ``n`` words; the last ``n - 1`` entries cover shorter runs."""
    if n == 1:
        return hashes
    if n % 2 == 0:
        return _pairs(gram_hashes(hashes, n // 2), n // 2, lambda a, b: F.xxhash64(a, b))
    return F.transform(F.array(hashes), lambda h: F.zip_with(gram_hashes(h, n - 1), F.slice(h, n, F.size(h)), lambda a, b: F.xxhash64(a, b)))[0]


def fingerprints(words: Column) -> Column:
    """Distinct winnowed fingerprints: the smallest hash of every six neighbouring runs of five words."""
    least = gram_hashes(F.transform(words, lambda w: F.xxhash64(w)), GRAM)
    for distance in (1, 2, 2):
        least = _pairs(least, distance, lambda a, b: F.least(a, b))
    return F.array_distinct(least)


def _runs(n: int) -> Column:
    """Every run of ``n`` words of ``words`` as text, with its first word's position."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1))), lambda i: i + n - 1 <= F.size("words"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(n).alias("n"), F.array_join(F.slice("words", i, n), " ").alias("run")))


def _marks(n: int) -> Column:
    """What a text is looked up by for items of ``n`` words (``WINDOW``: that many or more)."""
    if n == WINDOW:
        found = F.array_compact(fingerprints(F.col("words")))
    else:
        grams = gram_hashes(F.transform("words", lambda w: F.xxhash64(w)), n)
        found = F.array_distinct(F.slice(grams, 1, F.greatest(F.size("words") - n + 1, F.lit(0))))
    return F.transform(found, lambda m: F.struct(F.lit(n).alias("n"), m.alias("mark")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share a window of words with a benchmark item: (doc_id, n_hit, items).

    A window is ten consecutive words of an item, or a shorter item as a whole. ``n_hit``
    counts the document's words inside any occurrence of any window, ``items`` lists the
    item_ids concerned in text order. Null and empty texts have no words and hit nothing.
    Items without an item_id still cover words but are not listed. Rows without a doc_id are
    passed over. Only doc_id, text and item_id are read.
    """
    docs = docs.select(F.col("doc_id").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")
    items = cut_lineage(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
        .select("item_id", normal_words("text").alias("words")).filter(F.size("words") > 0).distinct(),
        "items",
    )
    short = sorted(r[0] for r in items.select(F.size("words")).filter(F.size("words") < WINDOW).distinct().collect())  # at most nine lengths

    lengths = [*short, WINDOW]
    sized = F.least(F.size("words"), F.lit(WINDOW))

    def own(make: Callable[[int], Column]) -> DataFrame:
        """``make`` for each item's own length."""
        chosen = F.coalesce(*[F.when(sized == n, make(n)) for n in lengths])
        return items.select("item_id", F.inline(chosen))

    # 1. documents that share a fingerprint
    wanted = cut_lineage(own(_marks).select("n", "mark").distinct(), "fingerprints")
    marked = docs.select("doc_id", normal_words("text").alias("words")).select("doc_id", F.inline(F.concat(*[_marks(n) for n in lengths])))
    suspects = cut_lineage(marked.join(wanted, ["n", "mark"], "left_semi").select("doc_id").distinct(), "suspects")

    # 2. all windows of those documents, compared in full
    known = cut_lineage(own(_runs).groupBy("n", "run").agg(F.collect_set("item_id").alias("ids")), "windows")
    texts = docs.join(suspects, "doc_id", "left_semi").select("doc_id", normal_words("text").alias("words"))
    hits = cut_lineage(
        texts.select("doc_id", F.inline(F.concat(*[_runs(n) for n in lengths])))
        .join(known, ["n", "run"]).select("doc_id", "start", "n", "ids"),
        "hits",
    )
    covered = hits.select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    listed = hits.select("doc_id", F.explode_outer("ids").alias("id")).distinct().groupBy("doc_id").agg(F.sort_array(F.collect_set("id")).alias("items"))
    return covered.join(listed, "doc_id")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and the items concerned."""
    docs = read_table(spark, folder, "documents")
    hits = cut_lineage(benchmark_hits(docs, read_table(spark, folder, "benchmark")), "contaminated")
    return docs.select("doc_id", F.size(normal_words("text")).cast("long").alias("n_words")).join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: leave out the documents that hold a benchmark passage."""
    hits = cut_lineage(benchmark_hits(docs, read_table(spark, folder, "benchmark")).select("doc_id"), "contaminated")
    return docs.join(hits, "doc_id", "left_anti")
