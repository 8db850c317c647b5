"""Join helpers: joins that set null keys aside, and skipping keys that are already stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def left_join_skipping_null_keys(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join that never shuffles rows whose key is null (they cannot match anyway).

    Null keys would all hash to one shuffle partition; they are set aside, given null
    dimension columns, and unioned back.
    """
    on = list(on)
    has_key = None
    for k in on:
        cond = F.col(k).isNotNull()
        has_key = cond if has_key is None else has_key & cond
    keyed = fact.filter(has_key).join(dim, on, "left")
    extra = [c for c in dim.columns if c not in on]
    unkeyed = fact.filter(~has_key).select(
        *fact.columns, *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in extra]
    )
    return keyed.unionByName(unkeyed)


def embed_dimension(fact: DataFrame, dim: DataFrame, on: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Copy ``cols`` of a dimension onto every fact row (left join); null fact keys never enter
    the join. Spark broadcasts the dimension if its size allows."""
    return left_join_skipping_null_keys(fact, dim.select(*on, *cols), on)


def drop_stored_keys(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not among the keys of ``stored``; null key parts never match.

    Hand over only the part of a growing store that can hold the batch's keys (its dates or
    buckets), so that the rest is not read.
    """
    return batch.join(stored.select(*keys), list(keys), "left_anti")
