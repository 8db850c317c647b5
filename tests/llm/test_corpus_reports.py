"""Whole rows of the corpus reports, hashes included, on small tables made up for these tests."""

from __future__ import annotations

import hashlib
import random

from fieldmill.llm import decontamination, importance, line_dedup, repeats


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def stored(spark, folder: str, texts: dict[int, str | None]) -> str:
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_repeated_string_digests(spark, scratch_dir):
    passage = "é" + "".join(random.Random(1).choices("abcdefgh", k=148))  # 150 bytes
    folder = stored(spark, scratch_dir, {1: passage, 2: f"new {passage} end", 3: None, 4: passage[:99]})
    rows = {tuple(r)[:5] for r in repeats.repeat_digests(spark, folder).collect()}
    assert rows == {(1, 150, 0, 0, digest(passage)), (2, 158, 150, 1, digest("new  end")), (3, 0, 0, 0, digest("")), (4, 100, 100, 1, digest(""))}


def test_common_line_digests(spark, scratch_dir):
    line = "This line of over forty characters is in all documents"
    texts = {i: f"{i}\n {line.upper() if i % 2 else line}\t" for i in range(1, 6)}
    folder = stored(spark, scratch_dir, texts | {6: None, 7: "short\nshort"})
    rows = {tuple(r)[:4] for r in line_dedup.common_line_digests(spark, folder).collect()}
    assert rows == {(i, 2, 1, digest(str(i))) for i in range(1, 5)} | {(5, 2, 0, digest(texts[5])), (6, 1, 0, digest("")), (7, 2, 0, digest("short\nshort"))}


def test_contamination_report(spark, scratch_dir):
    item = "one two three four five six seven eight nine ten eleven"
    folder = stored(spark, scratch_dir, {1: f"Before, {item.upper()}! After tiny item.", 2: "one two three", 3: None})
    spark.createDataFrame([("b10", item), ("b9", "Tiny item"), ("b1", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = {tuple(r)[:6] for r in decontamination.contamination_report(spark, folder).collect()}
    assert rows == {(1, 15, 13, 2, digest("b10,b9"), True), (2, 3, 0, 0, digest(""), False), (3, 0, 0, 0, digest(""), False)}


def test_stages_leave_out_whole_documents(spark, scratch_dir):
    rnd = random.Random(3)
    item = "one two three four five six seven eight nine ten eleven"
    say = lambda kind: " ".join(f"{kind}{rnd.randrange(40)}" for _ in range(80))
    texts = {i: say("poor" if i % 4 == 0 else "good") for i in range(200)}
    folder = stored(spark, scratch_dir, texts | {200: None, 201: f"{texts[1]} {item}"})
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in importance.without_poor_documents(spark, docs, folder).collect()}
    assert not good & {*range(0, 200, 4), 200} and len(good) >= 145
    clean = decontamination.without_benchmark_passages(spark, docs, folder)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {*range(201)}
