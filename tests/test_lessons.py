"""Lesson-plan sheets, on rows made up for this test."""

from __future__ import annotations

import datetime as dt

from fieldmill.plans import lessons

SCHEMA = "_file string, _sheet string, _row bigint, Subject_Code string, Subject string, Teacher string, Class string, Room string, Starts string, Hours int"


def test_split_of_lesson_sheets(spark):
    starts = ["01-31-2024 08:00:00", " 02-29-2024 09:30:00\t", "02-30-2024 09:30:00", "2-1-2024 08:00:00", None, "soon", "01-02-2024 24:00:00", "01-02-2024 08:00:00 x"]
    codes = [(None, None), ("m", "Maths"), (None, None), ("m", "MATHS"), ("", ""), (None, None), ("m", "Maths"), (None, None)]
    rows = [("a.xlsx", "S", i + 2, code, subject, None, "1a", "r", start, 2) for i, (start, (code, subject)) in enumerate(zip(starts, codes))]
    rows.append(("b.xlsx", "S", 2, None, None, None, "1b", "r", None, 1))
    parts = {name: df.collect() for name, df in lessons.split_lessons(spark.createDataFrame(rows, SCHEMA)).items()}
    assert sorted(r._row for r in parts["header"]) == [3, 5, 6, 8]
    detail = {(r._file, r._row): (r.Subject_Code, r.starts_at) for r in parts["detail"]}
    read = [dt.datetime(2024, 1, 31, 8), dt.datetime(2024, 2, 29, 9, 30)] + [None] * 6
    assert detail == {("a.xlsx", i + 2): (code, time) for i, (code, time) in enumerate(zip([None, "m", "m", "m", "", "", "m", "m"], read))} | {("b.xlsx", 2): (None, None)}
    assert {tuple(r) for r in parts["subject"]} == {("m", "Maths"), ("m", "MATHS"), ("", "")} and len(parts["subject"]) == 3
    assert sorted(r._row for r in parts["quarantine"]) == [4, 5, 7, 8, 9]
