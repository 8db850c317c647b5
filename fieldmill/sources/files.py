"""Delimited text sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None) -> DataFrame:
    """Read delimited files with a header line; every column is a string unless ``schema`` says.

    Quoted fields may contain the separator, doubled quotes and line breaks (RFC 4180), so
    files are parsed in multi-line mode. Empty fields read as null. No schema inference:
    a full pass over the data just to guess types is never done.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
