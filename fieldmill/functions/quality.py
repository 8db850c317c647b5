"""Data-quality ``Column`` builders that are safe under ANSI mode (no failing casts)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column | str) -> Column:
    """True for null, the empty string, or text that reads NaN (any case, surrounding blanks)."""
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return col.isNull() | (text == "") | (F.lower(trimmed) == "nan")


#: Age band lower bounds (inclusive) and their labels.
AGE_EDGES = (20, 30, 36)
AGE_LABELS = ("0-19", "20-29", "30-35", "36+")


def band(c: Column | str, edges: Sequence[float] = AGE_EDGES, labels: Sequence[str] = AGE_LABELS) -> Column:
    """Label a numeric text by bands with inclusive lower bounds; unparseable or NaN gives null."""
    col = F.col(c) if isinstance(c, str) else c
    value = col.try_cast("double")
    expr = None
    for edge, label in zip(edges, labels):
        cond = value < F.lit(float(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[len(edges)]))
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string")).otherwise(expr)
