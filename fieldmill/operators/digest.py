"""Text tables per key: a bordered grid or a Markdown table, built from built-in expressions.

Column widths come from a window maximum over the key, lines are formatted with
``lpad``/``rpad`` and joined in order with an ordered ``listagg`` - everything stays in the
JVM and the window and the aggregate share one shuffle by key. Each key's table is one
string, so callers bound the rows per key first (for example the first 20 payments).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TextColumn:
    """A column of a text table: the cell text, its header and its alignment."""

    header: str
    cell: Column
    numeric: bool = False


def _padded(text: Column, width: Column, numeric: bool) -> Column:
    return F.lpad(text, width, " ") if numeric else F.rpad(text, width, " ")


def _lines(df: DataFrame, keys: Sequence[str], columns: Sequence[TextColumn]) -> DataFrame:
    w = Window.partitionBy(*keys)
    cells = {f"_c{i}": F.coalesce(c.cell, F.lit("")) for i, c in enumerate(columns)}
    staged = df.withColumns(cells)
    widths = {
        f"_w{i}": F.greatest(F.max(F.length(f"_c{i}")).over(w), F.lit(len(c.header))) for i, c in enumerate(columns)
    }
    return staged.withColumns(widths)


def _row_line(columns: Sequence[TextColumn], texts: Sequence[Column]) -> Column:
    parts = [_padded(t, F.col(f"_w{i}"), c.numeric) for i, (t, c) in enumerate(zip(texts, columns))]
    return F.concat(F.lit("| "), F.concat_ws(" | ", *parts), F.lit(" |"))


def _listagg(col: str, sep: str, order: Sequence[str]) -> Column:
    by = ", ".join(order)
    return F.expr(f"listagg({col}, '{sep}') WITHIN GROUP (ORDER BY {by})")


def grid_table(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[TextColumn], index: bool = True
) -> DataFrame:
    """One bordered text grid per key (psql style), optionally with a zero-based row index.

    Returns ``keys + [table]``; lines are joined with ``\\n``.
    """
    keys, order = list(keys), list(order)
    columns = list(columns)
    if index:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
        columns = [TextColumn("", position.cast("string"), numeric=True), *columns]
    staged = _lines(df, keys, columns)
    rule = [F.repeat(F.lit("-"), F.col(f"_w{i}") + 2) for i in range(len(columns))]
    staged = staged.withColumns(
        {
            "_border": F.concat(F.lit("+"), F.concat_ws("+", *rule), F.lit("+")),
            "_sep": F.concat(F.lit("|"), F.concat_ws("+", *rule), F.lit("|")),
            "_head": _row_line(columns, [F.lit(c.header) for c in columns]),
            "_line": _row_line(columns, [F.col(f"_c{i}") for i in range(len(columns))]),
        }
    )
    agg = staged.groupBy(*keys).agg(
        F.first("_border").alias("_border"),
        F.first("_sep").alias("_sep"),
        F.first("_head").alias("_head"),
        _listagg("_line", "\\n", order).alias("_body"),
    )
    table = F.concat_ws("\n", "_border", "_head", "_sep", "_body", "_border")
    return agg.select(*keys, table.alias("table"))


def markdown_table(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[TextColumn]
) -> DataFrame:
    """One Markdown table per key: header, alignment line, rows. Returns ``keys + [table]``."""
    keys, order = list(keys), list(order)
    staged = _lines(df, keys, columns)
    align = [
        F.concat(F.repeat(F.lit("-"), F.col(f"_w{i}") + 1), F.lit(":"))
        if c.numeric
        else F.concat(F.lit(":"), F.repeat(F.lit("-"), F.col(f"_w{i}") + 1))
        for i, c in enumerate(columns)
    ]
    staged = staged.withColumns(
        {
            "_head": _row_line(columns, [F.lit(c.header) for c in columns]),
            "_align": F.concat(F.lit("|"), F.concat_ws("|", *align), F.lit("|")),
            "_line": _row_line(columns, [F.col(f"_c{i}") for i in range(len(columns))]),
        }
    )
    agg = staged.groupBy(*keys).agg(
        F.first("_head").alias("_head"), F.first("_align").alias("_align"), _listagg("_line", "\\n", order).alias("_body")
    )
    return agg.select(*keys, F.concat_ws("\n", "_head", "_align", "_body").alias("table"))
