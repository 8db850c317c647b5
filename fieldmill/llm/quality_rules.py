"""Rule-based document quality, with lines that a host repeats across its documents.

Every document is profiled on its own (words, symbols, repeated lines, repeated three-word
runs). Then the hashes of its lines are counted over all documents of its host (the
``source``): a line found in several different ones is page furniture, not content. A document that
consists mostly of such lines is rejected. Texts are read once; afterwards only line hashes
and counts move. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.llm.decontamination import gram_hashes
from fieldmill.session import cut_lineage, read_table

SPACE = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"


def _once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), body)[0]


def repeated_run_words(words: str, n: int = 3) -> Column:
    """How many words lie in runs of ``n`` words that occur twice or more in the text."""

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.coalesce(F.least(b - a, F.lit(n)), F.lit(n)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(rows: Column) -> Column:  # (hash, position), sorted: equal runs are neighbours
        twice = lambda e, i: F.coalesce(F.get(rows, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(rows, i + 1)["h"] == e["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(rows, twice), lambda e: e["p"]))

    def count(runs: Column) -> Column:
        rows = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_once(_once(rows, repeats), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = F.slice(gram_hashes(hashes, n), 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return _once(runs, count)


def profile(docs: DataFrame) -> DataFrame:
    """One row per document with the figures of its own text and its lines' hashes and words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        F.col("doc_id"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("host"),
        text.alias("text"),
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD)).alias("lines"),
    )
    return split.select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_run_words("words").cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda line: F.struct(F.xxhash64(F.lower(F.trim(F.regexp_replace(line, SPACE, " ")))).alias("key"), F.regexp_count(line, F.lit(HAS_WORD + "+")).alias("n"))).alias("lines"),
    )


def judge(docs: DataFrame, min_docs: int = 10, min_left: float = 0.5) -> DataFrame:
    """Profile every document and decide whether it is kept.

    A line (compared without case and spacing) is furniture of a host if at least ``min_docs``
    different documents of the host hold it, however many documents the host has. Documents with the
    same lines count once, so copies of one text don't make its content furniture. A document fails
    if it has fewer than 50 words, if more than half of its words lie in three-word runs that it
    repeats, or if less than ``min_left`` of its words are outside furniture lines.

    Null and empty texts have no words, so they fail. Null is a host of its own. Only doc_id,
    text and source are read; rows may repeat, but rows that share a doc_id share their furniture words.
    """
    base = cut_lineage(profile(docs), "profiles")
    different = base.select("host", F.array_distinct(F.transform("lines", lambda x: x["key"])).alias("keys")).distinct()
    keys = different.select("host", F.explode("keys").alias("key"))
    furniture = cut_lineage(keys.groupBy("host", "key").agg(F.count("*").alias("held")).filter(F.col("held") >= min_docs).select("host", "key"), "furniture")
    removed = base.select("doc_id", "host", F.inline("lines")).join(furniture, ["host", "key"], "left_semi").groupBy("doc_id").agg(F.sum("n").alias("removed"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return base.drop("lines", "host").join(removed, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
        left.alias("n_words_left"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality figures and verdict of every document."""
    return judge(read_table(spark, folder, "documents"))
