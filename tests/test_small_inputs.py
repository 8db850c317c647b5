"""Small made-up inputs for the staff, player, loan and weather jobs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fieldmill.functions.quality import band
from fieldmill.operators.digest import TextColumn, grid_table, markdown_table
from fieldmill.plans import loans, players, staff

# Made-up rows of two sheets: one begins with a blank key, and one job is spelled two ways.
EMPLOYEES = [
    ("crew.xlsx", "North", 2, None, None, "pilot", "Pilot", None, None),
    ("crew.xlsx", "North", 3, "e1", "Ivo", "pilot", "Pilot", 30, "Brno"),
    ("crew.xlsx", "North", 4, None, None, "cook", "Cook", None, None),
    ("crew.xlsx", "North", 5, None, None, "nurse", "Nurse", None, None),
    ("crew.xlsx", "South", 2, "e2", "Mai", "cook", "cook", 31, "Hue"),
    ("crew.xlsx", "South", 3, None, None, "pilot", "Pilot", None, None),
    ("crew.xlsx", "South", 4, "e3", "Tom", "cook", "Cook", 30, "Brno"),
    ("crew.xlsx", "South", 5, "e4", "Zoe", "clerk", "Clerk", 32, "Oulu"),
]
STAFF_SCHEMA = (
    "_file string, _sheet string, _row bigint, Employee_ID string, Name string, Job_Code string, Job string, "
    "City_code int, Home_city string"
)


def test_normal_forms(spark):
    rows = spark.createDataFrame(EMPLOYEES, STAFF_SCHEMA)
    nf2 = {k: v.count() for k, v in staff.normalize(rows, staff.RELATIONS_2NF).items()}
    nf3 = {k: v.count() for k, v in staff.normalize(rows, staff.RELATIONS_3NF).items()}
    assert nf2 == {"link": 7, "employee": 4, "job": 5}
    assert nf3 == {"link": 7, "employee": 4, "job": 5, "city": 3}


def test_fill_down_stays_in_sheet(spark):
    filled = {(r._sheet, r._row): r.Employee_ID for r in staff.fill_down(spark.createDataFrame(EMPLOYEES, STAFF_SCHEMA)).collect()}
    assert filled == {("North", 2): None, ("North", 3): "e1", ("North", 4): "e1", ("North", 5): "e1", ("South", 2): "e2", ("South", 3): "e2", ("South", 4): "e3", ("South", 5): "e4"}


# Made-up player rows: a case-only copy, NaN text, a null club.
PLAYERS = [
    ("Ada", "19", "Spain", "North FC", "Left", "ST", "80", "1"),
    ("ADA", "19", "SPAIN", "north fc", "left", "st", "80", "1"),
    ("Bo", "20", "Chile", "South FC", "Right", "GK", "70", "1"),
    ("Cy", "29", "Peru", "NaN", "Right", "CB", "70", "1"),
    ("Di", "30", "Mali", "East FC", "Left", "CM", "70", "1"),
    ("Ed", "35", "Fiji", "East FC", "Right", "CM", "70", "1"),
    ("Flo", "36", "Oman", "West FC", "Left", "GK", "70", "1"),
    ("Gus", "25", "Togo", None, "Right", "ST", "70", "1"),
]
PLAYER_SCHEMA = ", ".join(f"{c} string" for c in players.PLAYER_COLUMNS)


def test_player_cleaning(spark):
    df = spark.createDataFrame(PLAYERS, PLAYER_SCHEMA)
    assert players.missing_profile(df).first()["club"] == 2
    complete = players.complete_rows(df)
    assert complete.count() == 7
    assert players.complete_rows(df, strict=True).count() == 6
    clean = players.dedup_casefold(complete)
    assert clean.count() == 6
    bands = dict(players.age_bands(clean).collect())
    assert bands == {"0-19": 1, "20-29": 2, "30-35": 2, "36+": 1}


def test_band_edges(spark):
    df = spark.createDataFrame([("19.0",), ("abc",), ("NaN",), ("36",), (None,)], "age string")
    got = [r[0] for r in df.select(band("age")).collect()]
    assert got == ["0-19", None, None, "36+", None]


def test_text_tables(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 10, "bcd")], "k int, n int, name string")
    cols = [TextColumn("n", F.col("n").cast("string"), numeric=True), TextColumn("name", F.col("name"))]
    grid = grid_table(df, ["k"], ["n"], cols).first().table.split("\n")
    assert grid[:4] == ["+---+----+------+", "|   |  n | name |", "|---+----+------|", "| 0 |  1 | a    |"]
    md = markdown_table(df, ["k"], ["n"], cols).first().table.split("\n")
    assert md[:3] == ["|  n | name |", "|---:|:-----|", "|  1 | a    |"]


def _schedule(loan, scenario, n, pay):
    # A made-up amortising plan: 1,000.00 at 1% a month.
    rows, balance = [], Decimal("1000.00")
    for i in range(1, n + 1):
        interest = (balance * Decimal("0.01")).quantize(Decimal("0.01"))
        principal = min(balance, pay - interest)
        balance -= principal
        rows.append((loan, scenario, i, dt.date(2024, 1, 1) + dt.timedelta(days=31 * i), principal + interest,
                     principal, interest, balance))
        if balance == 0:
            break
    return rows


def test_loan_totals_law_and_chart(spark):
    rows = _schedule(1, "General", 200, Decimal("100.00")) + _schedule(1, "300", 200, Decimal("300.00"))
    rows += rows[:3]  # repeated rows count once
    schema = ("loan_id bigint, scenario string, payment_no int, payment_date date, payment_amount decimal(18,2), "
              "principal_payment decimal(18,2), interest_payment decimal(18,2), debt_balance decimal(18,2)")
    df = spark.createDataFrame(rows, schema)
    totals = loans.scenario_totals(df)
    last = totals.groupBy("scenario").agg(F.max(F.struct("payment_no", "debt")).alias("l")).collect()
    assert {r.l.debt for r in last} == {Decimal("1000.00")}
    chart = loans.scenario_chart(df)
    assert chart.count() == len(_schedule(1, "General", 200, Decimal("100.00")))
    assert chart.filter(F.col("debt_s1").isNull()).count() > 0


def test_daily_retries_then_reports():
    from fieldmill.plans.daily import _with_retries

    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 2:
            raise RuntimeError("transient")
        return "done"

    assert _with_retries(flaky, retries=2, wait_seconds=0) == (2, "done", None)
    attempts, result, error = _with_retries(lambda: 1 / 0, retries=1, wait_seconds=0)
    assert (attempts, result) == (2, None) and "ZeroDivisionError" in error

