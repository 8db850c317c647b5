"""From raw documents to a training mix, one stage after another.

Poor documents go, lines that many documents repeat are taken out, one document of each group
of near duplicates stays, documents with benchmark passages go, and what is left is mixed to
the target weights of its sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldmill.llm.decontamination import without_benchmark_passages
from fieldmill.llm.importance import without_poor_documents
from fieldmill.llm.line_dedup import without_common_lines
from fieldmill.llm.mixing import mixed_documents
from fieldmill.llm.near_duplicates import one_of_each_group
from fieldmill.session import cut_lineage, read_table

#: (name, function of (spark, documents, folder of the other tables)).
STAGES = [
    ("quality classifier", without_poor_documents),
    ("line dedup", without_common_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixing", mixed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Each stage's result is stored in the shared
    folder and read back as the next one's input."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
