"""Grouping of spelling variants: words that one inserted, deleted or replaced letter sets apart.

One edit can't touch two disjoint pairs of letters. So each word names two disjoint rare pairs,
its pivots, and of two words that are one edit apart, the one whose rare pairs end sooner in the
order of rarity has a pivot that the other lists among its own rare pairs, its gram prefix. The
edit lies after the first pivot or before the second one. That side is cut into parts of which
only one is edited, and words are joined on the text of all others. So pairs match at their own
positions only, and a common pair brings no long list of candidates.
Levenshtein distances verify these.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmill.session import cut_lineage, ship_package

#: What words consist of, once A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
RUN = re.compile(f"[{LETTERS}]+")
#: Different words that a task counts before it passes the counts on.
_COUNTED = 1 << 18
#: Words are cut into this many parts, besides the cuts at their pivots.
PARTS = 4
#: Pairs of letters in a word's gram prefix: one more than one edit can change.
_PREFIX = 3


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): how often each word of at least ``min_length`` letters occurs in all texts, if
    at least ``min_count`` times."""
    long_run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    whole = text.as_buffer().to_pybytes().lower().decode()  # bytes lower-case A-Z only
                    seen.update(m[0] for m in long_run.finditer(whole))
                    if len(seen) >= _COUNTED:
                        yield counted()
        yield counted()

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def pivots(cost: list[int]) -> tuple[int, int]:
    """The two places at least two apart whose costs are the smallest in total (places that can't
    be chosen cost more than any others). ``best`` is the cheapest place two or more to the left."""
    best, found = 0, (cost[0] + cost[2], 0, 2)
    for right in range(2, len(cost)):
        if cost[right - 2] < cost[best]:
            best = right - 2
        found = min(found, (cost[best] + cost[right], best, right))
    return found[1:]


def unedited(word: str, at: int, length: int, after: bool) -> Iterator[str]:
    """What a word of ``length`` letters shares with ``word`` if one edit turns it into ``word`` and
    lies ``after`` (or else before) the pair of letters that ``word`` has at ``at``: for each part
    that the edit may lie in, the text on both sides of it."""
    shift = len(word) - length
    low, high = (at + 2, length) if after else (0, at - shift)
    cuts = [low, *(c for c in (length * i // PARTS for i in range(1, PARTS)) if low < c < high), high]
    for start, stop in zip(cuts, cuts[1:]):
        if start <= stop and start <= stop + shift:
            yield f"{word[:start]}|{word[stop + shift :]}"


def _keys(common: dict[str, int]):
    """Rows to join words by: (key, word, last, pivot). Pairs are ordered by rarity, then place, and
    ``last`` stands for the last of a word's rarest ones. An edit may move that pair on by one place,
    so a word lists one place more."""
    order = {gram: i for i, gram in enumerate(sorted(common, key=lambda g: (common[g], g)))}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for word in batch.column("word").to_pylist():
                size = len(word)
                ranks = [order[word[i : i + 2]] << 32 | i for i in range(size - 1)]
                last = sorted(ranks)[_PREFIX - 1]
                rare = [i for i, rank in enumerate(ranks) if rank <= last + 1]
                first, second = pivots([common[word[i : i + 2]] if r <= last else 1 << 60 for i, r in enumerate(ranks)])
                own = {*unedited(word, first, size, True), *unedited(word, second, size, False)}
                listed = {k for i in rare for n in (size - 1, size, size + 1) for side in (True, False) for k in unedited(word, i, n, side)}
                for key in own | listed:
                    for column, value in zip(out, (key, word, last, key in own), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.string(), pa.string(), pa.int64(), pa.bool_()), strict=True)], names=["key", "word", "last", "pivot"])

    return keys


def near_words(words: DataFrame) -> DataFrame:
    """(a, b): every two of the distinct ``words`` (word) that are one edit apart, once. Words
    need at least four letters."""
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    common = {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}  # 90 letters make 8,100 pairs at most
    keys = cut_lineage(words.select("word").mapInArrow(_keys(common), "key string, word string, last long, pivot boolean"), "gram-keys")
    x, y = keys.filter("pivot").alias("x"), keys.alias("y")
    sooner = "(x.last < y.last or (x.last = y.last and x.word < y.word))"
    close = "abs(length(x.word) - length(y.word)) <= 1 and levenshtein(x.word, y.word, 1) = 1"
    pairs = x.join(y, F.expr(f"x.key = y.key and {sooner} and {close}"))
    return pairs.select(F.col("x.word").alias("a"), F.col("y.word").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow each word's form to the last one. Every round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = cut_lineage(reached.join(onward, "root", "left"), "roots")
        reached = after.select("word", F.coalesce("next", "root").alias("root"))
        if after.filter("next is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group rare spellings with the common ones they are variants of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in ``docs`` (text), with A-Z
    lower-cased. Returns one row per word of at least ``min_length`` (four or more) letters and ``min_count``
    occurrences: word, form (its most frequent near word, if that is at least ``ratio`` times as
    frequent; of equally frequent ones the first in code-point order), root (the last word that
    forms lead to, or the word itself), n (occurrences), n_near (near words) and form_n.

    Null texts have no words, repeated rows count again, and only the text is read.
    """
    ship_package(docs.sparkSession)
    words = cut_lineage(vocabulary(docs, min_length, min_count), "vocabulary")
    pairs = cut_lineage(near_words(words), "near-words")
    links = pairs.union(pairs.select("b", "a")).toDF("word", "other")
    near = links.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    formed = F.col("best.order") * -1 >= F.col("n") * ratio
    rows = words.join(best, "word", "left").select(
        "word", F.when(formed, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, -F.col("best.order")).alias("form_n")
    )
    rows = cut_lineage(rows, "forms")
    roots = _roots(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
