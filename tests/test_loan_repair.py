"""Repair of loan schedules against exact linear algebra over small random plans."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

from fieldmill.plans import loans

SCHEMA = (
    "loan_id bigint, scenario string, payment_no int, payment_date date, payment_amount decimal(18,2), "
    "principal_payment decimal(18,2), interest_payment decimal(18,2), debt_balance decimal(18,2)"
)


def solve(cells: list[list[int | None]], numbers: list[int]) -> list[list[int | None]] | None:
    """Amounts that the two rules force, by elimination; None if they contradict each other."""
    places = {(i, j): 4 * i + j for i in range(len(cells)) for j in range(4)}
    size = len(places)
    rows = []
    for i, row in enumerate(cells):
        rule = [0] * (size + 1)
        rule[places[i, 0]], rule[places[i, 1]], rule[places[i, 2]] = 1, -1, -1
        rows.append(rule)
        if i and numbers[i - 1] == numbers[i] - 1:
            rule = [0] * (size + 1)
            rule[places[i, 3]], rule[places[i - 1, 3]], rule[places[i, 1]] = 1, -1, 1
            rows.append(rule)
        for j, value in enumerate(row):
            if value is not None:
                rows.append([int(places[i, j] == k) for k in range(size)] + [value])
    rows, done = [[Fraction(x) for x in r] for r in rows], 0
    for k in range(size):
        pivot = next((r for r in range(done, len(rows)) if rows[r][k]), None)
        if pivot is None:
            continue
        rows[done], rows[pivot] = rows[pivot], rows[done]
        rows[done] = [x / rows[done][k] for x in rows[done]]
        for r in range(len(rows)):
            if r != done and rows[r][k]:
                factor = rows[r][k]
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[done])]
        done += 1
    if any(r[-1] and not any(r[:-1]) for r in rows):
        return None
    out: list[list[int | None]] = [[None] * 4 for _ in cells]
    for r in rows:
        held = [k for k in range(size) if r[k]]
        if len(held) == 1:
            out[held[0] // 4][held[0] % 4] = int(r[-1])
    return out


def test_repair_fills_what_is_forced_and_nothing_else(spark):
    rnd = random.Random(8)
    rows, expected = [], {}
    day = dt.date(2024, 1, 1)
    money = lambda v: None if v is None else Decimal(v) / 100
    for plan in range(150):
        numbers = [n for n in range(1, rnd.randrange(2, 8)) if rnd.random() > 0.1] or [1]
        balance, cells = 100_000, []
        for n in range(1, numbers[-1] + 1):
            principal, interest = rnd.randrange(100, 9000), rnd.randrange(50, 900)
            balance -= principal
            if n in numbers:
                cells.append([principal + interest, principal, interest, balance])
        share = rnd.choice([0.2, 0.5, 0.7])
        given = [[None if rnd.random() < share else v for v in row] for row in cells]
        if plan % 5 == 0:
            i, j = rnd.randrange(len(given)), rnd.randrange(4)
            given[i][j] = cells[i][j] + 1  # may contradict the others
        solved = solve(given, numbers)
        for n, row, full in zip(numbers, given, solved or given):
            copies = 2 if rnd.random() < 0.1 else 1
            rows += [(plan, "General", n, day, *map(money, row))] * copies
            filled = sum(a is None and b is not None for a, b in zip(row, full))
            expected[plan, n] = (*map(money, full), filled, solved is not None)
    repaired = loans.schedule_repair(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = {(r.loan_id, r.payment_no): tuple(r)[4:] for r in repaired.collect()}
    assert found == expected
    assert {v[-1] for v in expected.values()} == {True, False} and sum(v[-2] for v in expected.values()) > 100
    again = loans.schedule_repair(repaired.drop("restored", "consistent"))
    assert again.agg({"restored": "sum"}).first()[0] == 0
