"""Ordered scans within a key: carry forward, previous row, next row, running maximum.

A plain ``Window.partitionBy(keys).orderBy(order)`` puts every row of one key into one
task. When a single key can hold a large share of the data (one long-lived ticket, one
city polled far more than the rest) that task becomes the whole job. ``ordered_scan``
therefore optionally splits each key into *blocks* (for example one block per hour of
the order column):

1. every block is scanned on its own (``Window.partitionBy(keys + block)``);
2. a one-row-per-block summary (last non-null value, first and last row value, maximum)
   is scanned across blocks - at most one row per block, so even the hottest key stays
   small;
3. the summary is joined back on ``keys + block`` and combined with the in-block result.

The result equals the single-window scan exactly. Without ``block`` the plain window is
used, which is right when a key's size is bounded (a spreadsheet sheet, a loan plan).

Give block columns that are never null (wrap them in ``coalesce``): for a nullable join key
Spark adds a null filter to one side only, and the two otherwise identical shuffles of the
input can then no longer be shared - the input would be read and shuffled twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


@dataclass(frozen=True)
class Scan:
    """One output column of an ordered scan.

    kind:
      ``last``       - last non-null value of ``expr`` at or before the row
                       (``inclusive=False``: strictly before it);
      ``prev``       - ``expr`` on the previous row (null on the first row);
      ``next``       - ``expr`` on the next row (null on the last row);
      ``first``      - ``expr`` on the key's first row;
      ``max_before`` - greatest ``expr`` over strictly earlier rows.
    """

    kind: str
    out: str
    expr: Column
    inclusive: bool = True

    @staticmethod
    def last(out: str, expr: Column | str, inclusive: bool = True) -> "Scan":
        return Scan("last", out, _col(expr), inclusive)

    @staticmethod
    def prev(out: str, expr: Column | str) -> "Scan":
        return Scan("prev", out, _col(expr))

    @staticmethod
    def next(out: str, expr: Column | str) -> "Scan":
        return Scan("next", out, _col(expr))

    @staticmethod
    def first(out: str, expr: Column | str) -> "Scan":
        return Scan("first", out, _col(expr))

    @staticmethod
    def max_before(out: str, expr: Column | str) -> "Scan":
        return Scan("max_before", out, _col(expr))


def _col(expr: Column | str) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def _row_expr(scan: Scan, value: Column, w: Window) -> Column:
    """The scan evaluated over one window (a whole key, or one block of it)."""
    if scan.kind == "last":
        frame = w.rowsBetween(_UNBOUNDED, 0 if scan.inclusive else -1)
        return F.last(value, ignorenulls=True).over(frame)
    if scan.kind == "prev":
        return F.lag(value).over(w)
    if scan.kind == "next":
        return F.lead(value).over(w)
    if scan.kind == "first":
        return F.first(value).over(w.rowsBetween(_UNBOUNDED, Window.unboundedFollowing))
    if scan.kind == "max_before":
        return F.max(value).over(w.rowsBetween(_UNBOUNDED, -1))
    raise ValueError(f"unknown scan kind {scan.kind!r}")


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Sequence[Scan],
    block: Sequence[str] | None = None,
) -> DataFrame:
    """Add one column per ``Scan`` to ``df``.

    ``order`` must be unique within ``keys`` for a deterministic result. ``block`` names
    columns of ``df`` that are constant-or-increasing along ``order`` within a key (for
    example ``floor(time / 3600)``); rows are scanned per block and blocks are stitched
    together through a small per-block summary.
    """
    keys, order = list(keys), list(order)
    values = {f"_scan_v{i}": s.expr for i, s in enumerate(scans)}
    staged = df.withColumns(values)
    if not block:
        w = Window.partitionBy(*keys).orderBy(*order)
        out = staged.withColumns(
            {s.out: _row_expr(s, F.col(f"_scan_v{i}"), w) for i, s in enumerate(scans)}
        )
        return out.drop(*values)

    block = list(block)
    order_struct = [F.col(o).alias(f"o{j}") for j, o in enumerate(order)]

    # 1. one summary row per (key, block)
    summary_aggs = []
    for i, s in enumerate(scans):
        v = F.col(f"_scan_v{i}")
        tagged = F.struct(*order_struct, v.alias("v"))
        if s.kind == "last":
            agg = F.max(F.when(v.isNotNull(), tagged))["v"]
        elif s.kind == "prev":
            agg = F.max(tagged)["v"]
        elif s.kind in ("next", "first"):
            agg = F.min(tagged)["v"]
        else:
            agg = F.max(v)
        summary_aggs.append(agg.alias(f"_scan_s{i}"))
    summary = staged.groupBy(*keys, *block).agg(*summary_aggs)

    # 2. scan the summary across blocks: what each block inherits from its neighbours
    wb = Window.partitionBy(*keys).orderBy(*block)
    carried = {}
    for i, s in enumerate(scans):
        sv = F.col(f"_scan_s{i}")
        if s.kind == "last":
            carried[f"_scan_b{i}"] = F.last(sv, ignorenulls=True).over(wb.rowsBetween(_UNBOUNDED, -1))
        elif s.kind == "prev":
            carried[f"_scan_b{i}"] = F.lag(sv).over(wb)
        elif s.kind == "next":
            carried[f"_scan_b{i}"] = F.lead(sv).over(wb)
        elif s.kind == "first":
            carried[f"_scan_b{i}"] = F.first(sv).over(wb.rowsBetween(_UNBOUNDED, Window.unboundedFollowing))
        else:
            carried[f"_scan_b{i}"] = F.max(sv).over(wb.rowsBetween(_UNBOUNDED, -1))
    inherited = summary.select(*keys, *block, *[c.alias(n) for n, c in carried.items()])

    # 3. scan inside each block and combine with what the block inherits
    joined = staged.join(inherited, on=[*keys, *block], how="inner")
    wr = Window.partitionBy(*keys, *block).orderBy(*order)
    first_in_block = F.lag(F.lit(1)).over(wr).isNull()
    last_in_block = F.lead(F.lit(1)).over(wr).isNull()
    outputs = {}
    for i, s in enumerate(scans):
        v, b = F.col(f"_scan_v{i}"), F.col(f"_scan_b{i}")
        local = _row_expr(s, v, wr)
        if s.kind == "last":
            outputs[s.out] = F.coalesce(local, b)
        elif s.kind == "prev":
            outputs[s.out] = F.when(first_in_block, b).otherwise(local)
        elif s.kind == "next":
            outputs[s.out] = F.when(last_in_block, b).otherwise(local)
        elif s.kind == "first":
            outputs[s.out] = b
        else:
            outputs[s.out] = F.greatest(local, b)
    result = joined.withColumns(outputs)
    return result.drop(*values, *carried)


def fill_forward(
    df: DataFrame, cols: Sequence[str], order: str, keys: Sequence[str] = (), block_rows: int = 1 << 20
) -> DataFrame:
    """Replace nulls in ``cols`` with the nearest earlier non-null value along ``order``
    (an increasing row position), within ``keys`` or across the whole table when there are
    none. Rows are scanned in blocks of ``block_rows`` positions, so even a keyless fill never
    puts the table into one task; leading nulls stay null."""
    blk = F.coalesce(F.floor(F.col(order) / F.lit(block_rows)), F.lit(0).cast("bigint"))
    staged = df.withColumn("_fill_blk", blk)
    scans = [Scan.last(f"_fill_{i}", c) for i, c in enumerate(cols)]
    filled = ordered_scan(staged, list(keys), [order], scans, block=["_fill_blk"])
    return filled.withColumns({c: F.col(f"_fill_{i}") for i, c in enumerate(cols)}).drop(
        "_fill_blk", *[f"_fill_{i}" for i in range(len(cols))]
    ).select(*df.columns)
