"""Ticket timeline and history on a small hand-made change log."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from fieldmill.plans import tickets

# objectid, restime, fieldname, fieldvalue - a made-up help-desk log with a repeated row,
# mixed-case field names, an ignored field and a status outside the six known ones.
F4_ROWS = [
    (1, 1673476140, "Status", "Зарегистрирован"),
    (1, 1673476140, "Status", "Зарегистрирован"),
    (1, 1673477940, "status", "Назначен"),
    (1, 1673477940, "GNAME2", "L1"),
    (1, 1673478000, "Priority", "High"),
    (1, 1673478940, "GNAME2", "L2"),
    (1, 1673486140, "Status", "Закрыт"),
    (2, 1673476140, "GNAME2", "L1"),
    (2, 1673479740, "Status", "Отложен"),
]
LOG_SCHEMA = "objectid bigint, restime bigint, fieldname string, fieldvalue string"


@pytest.fixture()
def f4(spark):
    return spark.createDataFrame(F4_ROWS, LOG_SCHEMA)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_timeline_matches_worked_example(f4):
    rows = sorted(tuple(r) for r in tickets.timeline(f4).collect())
    assert rows == [
        (1, ts("2023-01-11 22:29:00"), 0.5, "Зарегистрирован", "", None),
        (1, ts("2023-01-11 22:59:00"), 0.2778, "Назначен", "L1", 1),
        (1, ts("2023-01-11 23:15:40"), 2.0, "Назначен", "L2", 1),
        (1, ts("2023-01-12 01:15:40"), 0.0, "Закрыт", "L2", None),
        (2, ts("2023-01-11 22:29:00"), 1.0, None, "L1", 1),
        (2, ts("2023-01-11 23:29:00"), 0.0, "Отложен", "L1", None),
    ]


def test_history_text(f4):
    tl = tickets.timeline(f4)
    got = dict(tickets.history_text(tl, "2023-01-12").collect())
    assert got[1] == (
        "11-01-2023 22:29, З -> .\r\n11-01-2023 22:59, Н -> L1.\r\n"
        "11-01-2023 23:15, Н -> L2.\r\n2023-01-12 01:15:40, ЗТ -> L2."
    )
    assert got[2] == "11-01-2023 22:29, L1.\r\n11-01-2023 23:29, L1."


def test_history_all_fields(f4):
    tl = tickets.all_fields_timeline(f4)
    got = dict(tickets.history_all_fields(tl, "2023-01-12").collect())
    assert got[2] == " 11-01-2023 22:29,  -> L1. \r\n 11-01-2023 23:29, Отложен -> L1. "
    assert got[1].count("\r\n") == 4


def test_spine_join_multiplies_rows(spark):
    # Two status values and two group values in one second give four rows.
    rows = [(7, 100, "Status", "a"), (7, 100, "status", "b"), (7, 100, "GNAME2", "x"), (7, 100, "gname2", "y")]
    out = tickets.spine_join(spark.createDataFrame(rows, LOG_SCHEMA)).collect()
    assert len(out) == 4 and {r.Destination for r in out} == {1}


def test_same_second_conflict_takes_greatest_value(f4, spark):
    rows = F4_ROWS + [(3, 1673476140, "Status", "Назначен"), (3, 1673476140, "Status", "Закрыт")]
    tl = {(r.Tiket, r.Status) for r in tickets.timeline(spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert (3, "Назначен") in tl


def test_spine_join_is_one_join_and_keeps_seconds_without_a_match(spark, capsys):
    rows = [(7, 100, "Status", None), (7, 200, "GNAME2", None), (None, 100, "Status", "a"), (None, 100, "GNAME2", "x"), (7, None, "GNAME2", "x")]
    out = tickets.spine_join(spark.createDataFrame(rows, LOG_SCHEMA))
    out.explain("simple")
    assert capsys.readouterr().out.count("Join") == 1
    expected = [(7, 100, None, None, None), (7, 200, None, None, 1), (None, 100, None, None, None), (7, None, None, None, None)]
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, expected))


def test_quality_report_orders_rows_by_number_over_several_files(spark, scratch_dir, capsys):
    for k, rows in enumerate([[(1, 50, "Status", "a"), (1, 40, "status", "a")], [(1, 45, "Status", "b"), (1, 45, "status", "c"), (1, 60, "Status", None)]]):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/part-{k}")
        # Files are named so that they come in order.
        os.makedirs(f"{scratch_dir}/ticket_changes.parquet", exist_ok=True)
        shutil.copy(glob.glob(f"{scratch_dir}/part-{k}/*.parquet")[0], f"{scratch_dir}/ticket_changes.parquet/{k}.parquet")
    report = tickets.ticket_log_quality_report(spark, scratch_dir)
    assert [tuple(r) for r in report.collect()] == [("status", 5, 0, 1, 1, 4, 3)]
    report.explain("simple")
    assert not [line for line in capsys.readouterr().out.splitlines() if " Sort " in line and "_file" in line]


def test_long_histories_read_like_short_ones(spark, monkeypatch):
    rows = [(t, 1_700_000_000 + 50_000 * i, "Status", f"v{i}") for t in (1, 2) for i in range(4 * t)]
    timeline = tickets.timeline(spark.createDataFrame(rows, "objectid long, restime long, fieldname string, fieldvalue string"))
    short = sorted(tickets.history_text(timeline, "2024-01-01").collect())
    monkeypatch.setattr(tickets, "LONG_HISTORY", 5)  # ticket 2 is longer
    assert sorted(tickets.history_text(timeline, "2024-01-01").collect()) == short
    assert [r.history.count("\r\n") for r in short] == [3, 7]
