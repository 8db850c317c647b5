"""A date-partitioned Parquet lake with replace-only-these-dates loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.operators.keyed import one_per_key, path_exists
from fieldmill.session import cut_lineage


def in_partitions_of(batch: DataFrame, partition_col: str) -> Column:
    """A filter for the stored rows in the batch's partitions, null included.

    The values are listed in the filter (one per calendar day in a date lake), so Spark opens
    only those folders.
    """
    values = [r[0] for r in batch.select(partition_col).distinct().collect()]
    known = F.col(partition_col).isin([v for v in values if v is not None])
    return known | F.col(partition_col).isNull() if None in values else known


def read_lake(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored rows with the columns and types of ``like`` (also if the lake is still empty)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def partitioned_load(
    batch: DataFrame, path: str, partition_col: str, keys: Sequence[str], order: Sequence[str]
) -> None:
    """Load ``batch`` into the lake at ``path``, partitioned by ``partition_col``.

    Every partition the batch touches is rewritten from its stored rows plus the batch,
    keeping one row per key (the smallest in ``order``); all other partitions are left as
    they are (dynamic partition overwrite). Reloading the same batch changes nothing. Rows
    are matched within their partition: a key that arrives with another partition value is
    stored there too, so let the value follow from the key's own data.
    """
    spark = batch.sparkSession
    if path_exists(spark, path):
        stored = read_lake(spark, path, batch).filter(in_partitions_of(batch, partition_col))
        # The write replaces files this plan reads, so continue from a stored copy.
        merged = cut_lineage(one_per_key(stored.unionByName(batch), keys, order))
    else:
        merged = one_per_key(batch, keys, order)
    write_partitions(merged, path, partition_col, "overwrite")


def write_partitions(rows: DataFrame, path: str, partition_col: str, mode: str) -> None:
    """Write rows into their partition folders; a large partition is split over several tasks and
    small ones share a task. ``overwrite`` replaces only the partitions that occur in ``rows``."""
    spread = rows.hint("rebalance", F.col(partition_col))
    spread.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
