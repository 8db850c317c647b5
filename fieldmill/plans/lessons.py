"""Lesson-plan sheets: header, lesson and subject tables, with lesson times read from text.

Input ``subject_rows``: rows of lesson-plan workbooks tagged ``(_file, _sheet, _row)``. The first
lesson of a subject carries the subject's cells; blank cells below mean the same subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.functions.timefmt import strict_time
from fieldmill.plans.staff import labelled_union, sheet_split, write_tables
from fieldmill.session import ensure_utc, read_table, work_dir

KEY = "Subject_Code"
SUBJECT, LESSON = ["Subject", "Teacher"], ["Class", "Room", "starts_at", "Hours"]
TIME_FORMAT = "MM-dd-yyyy HH:mm:ss"


def split_lessons(rows: DataFrame, time_format: str = TIME_FORMAT) -> dict[str, DataFrame]:
    """The tables ``header``, ``detail`` (one row per lesson) and ``subject`` (each spelling of a
    subject once), and in ``quarantine`` the rows whose start can't be read, as they came."""
    timed = rows.withColumn("starts_at", strict_time("Starts", time_format))
    parts = sheet_split(timed, KEY, SUBJECT, LESSON)
    parts["subject"] = parts["header"].select(KEY, "Subject").distinct()
    parts["quarantine"] = timed.filter("Starts is not null and starts_at is null").drop("starts_at")
    return parts


def subject_sheet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four tables; returns all but the quarantined rows under the label ``part``."""
    ensure_utc(spark)
    tables = write_tables(split_lessons(read_table(spark, folder, "subject_rows")), work_dir(spark, "lessons"))
    del tables["quarantine"]
    return labelled_union(tables, "part", ["_file", "_row", KEY, *SUBJECT, *LESSON])
