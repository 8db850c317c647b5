"""Football player list: missing-value profiles, cleaning, case-folded de-duplication, age bands.

Input ``players``: a CSV-born table whose columns are all strings. Every step is a single
aggregation or a distinct - partial aggregation before the shuffle keeps them cheap at any
size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.functions.quality import band, is_missing

TEXT_COLUMNS = ["name", "nationality", "club", "preferred_foot", "player_position"]


def missing_profile(df: DataFrame) -> DataFrame:
    """One row: per column, how many cells are null, empty or NaN text."""
    return df.agg(*[F.count_if(is_missing(c)).alias(c) for c in df.columns])


def null_counts(df: DataFrame) -> DataFrame:
    """Long form ``(col_name, null_count)`` of true nulls per column (0 over an empty input)."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "col_name", "null_count")


def complete_rows(df: DataFrame, strict: bool = False) -> DataFrame:
    """Rows without a null in any column (empty strings and NaN text stay).

    ``strict=True`` also drops rows with an empty or NaN-text cell (see ``is_missing``).
    """
    if not strict:
        return df.na.drop(how="any")
    any_missing = None
    for c in df.columns:
        cond = is_missing(c)
        any_missing = cond if any_missing is None else any_missing | cond
    return df.filter(~any_missing)


def dedup_casefold(df: DataFrame, text_cols: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Lower-case the text columns (no trimming), then remove whole-row duplicates."""
    return df.withColumns({c: F.lower(c) for c in text_cols}).distinct()


def age_bands(clean: DataFrame, age: str = "age") -> DataFrame:
    """Players per age band (``0-19``, ``20-29``, ``30-35``, ``36+``; unreadable ages: null)."""
    return clean.groupBy(band(age).alias("age_group")).agg(F.count(F.lit(1)).alias("players"))


# ---------------------------------------------------------------------------------------
# Entry points: (spark, folder of input tables) -> result DataFrame
# ---------------------------------------------------------------------------------------


def _players(spark: SparkSession, folder: str) -> DataFrame:
    from fieldmill.session import read_table

    return read_table(spark, folder, "players")


def player_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return missing_profile(_players(spark, folder))


def player_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return null_counts(_players(spark, folder))


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job: write the complete rows, then the de-duplicated lower-case rows."""
    from fieldmill.session import work_dir

    root = work_dir(spark, "players")
    complete_rows(_players(spark, folder)).write.mode("overwrite").parquet(f"{root}/complete")
    complete = spark.read.parquet(f"{root}/complete")
    dedup_casefold(complete).write.mode("overwrite").parquet(f"{root}/dedup")
    return spark.read.parquet(f"{root}/dedup")


def player_dedup_casefold(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder)


def player_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    return age_bands(_cleaned(spark, folder))


PLAYER_COLUMNS = ["name", "age", "nationality", "club", "preferred_foot", "player_position", "overall", "wage"]


def read_player_files(spark: SparkSession, path: str) -> DataFrame:
    """Player CSV files with a header line; every column a string, empty fields null."""
    from fieldmill.sources.files import csv_scan

    return csv_scan(spark, path)
