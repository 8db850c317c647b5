"""Keyed, idempotent appends to a Parquet table: the batch is checked, then only new keys land."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.operators.joins import drop_stored_keys


class NullKeyError(ValueError):
    """A row of the batch has a null key part."""


class StoredKeyError(ValueError):
    """A key of the batch is repeated or already stored, and the load doesn't allow that."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is smallest in ``order`` (a min over a struct, no window)."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )


def keyed_append(df: DataFrame, target: str, keys: Sequence[str], order: Sequence[str], stored_keys: str = "skip") -> None:
    """Append rows whose key is not yet stored in ``target``.

    A null key part fails the load before anything is written. Within the batch the row
    smallest in ``order`` wins. Keys already in the table are skipped, so reruns insert nothing
    twice. With ``stored_keys="fail"`` a repeated or stored key fails the load instead, before
    anything is written. Safe for one writer at a time.
    """
    if stored_keys not in ("skip", "fail"):
        raise ValueError("stored_keys must be 'skip' or 'fail'")
    spark = df.sparkSession
    null_key = reduce(or_, [F.col(k).isNull() for k in keys])
    if df.filter(null_key).limit(1).count() > 0:
        raise NullKeyError(f"null key part in batch for {target}")
    if stored_keys == "fail":
        taken = df.select(*keys)
        if path_exists(spark, target):
            taken = taken.unionByName(spark.read.parquet(target).select(*keys).join(df.select(*keys), list(keys), "left_semi"))
        if not taken.groupBy(*keys).count().filter("count > 1").isEmpty():
            raise StoredKeyError(f"repeated or stored key in batch for {target}")
    batch = one_per_key(df, keys, order)
    if path_exists(spark, target):
        batch = drop_stored_keys(batch, spark.read.parquet(target), keys)
    # Appending never rewrites the files the anti-join reads; the file list is fixed at planning.
    batch.write.mode("append").parquet(target)
