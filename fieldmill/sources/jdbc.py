"""JDBC tables: overwrite, append, typed reload, partitioned reads and pushed-down queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_overwrite(df: DataFrame, url: str, table: str, column_types: str | None = None, **options: str) -> None:
    """Replace ``table`` (drop and recreate); column types come from the frame unless
    ``column_types`` declares them (``"loan_id BIGINT, scenario VARCHAR(64)"``)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "false")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()


def jdbc_append(df: DataFrame, url: str, table: str, **options: str) -> None:
    """Append rows; the table is created from the frame's types when it does not exist."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def typed_reload(df: DataFrame, url: str, table: str, column_types: str) -> None:
    """Drop ``table``, recreate it with declared column types and load ``df`` (reruns never
    duplicate rows)."""
    jdbc_overwrite(df, url, table, column_types)


def jdbc_read(spark: SparkSession, url: str, table: str, **options: str) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_query(spark: SparkSession, url: str, sql: str, **options: str) -> DataFrame:
    """Let the database run ``sql`` and read its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def _quoted(spark: SparkSession, url: str, column: str) -> str:
    """The column name in the quotes that the database behind ``url`` uses."""
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)


def jdbc_read_partitioned(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int, **options: str
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries over numeric ``column``.

    The bounds come from a ``MIN``/``MAX`` query that the database answers. Columns written
    by Spark keep their case, so the column name is quoted
    as the database's dialect asks.
    """
    quoted = _quoted(spark, url, column)
    bounds = jdbc_query(spark, url, f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}", **options)
    row = bounds.select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    lo, hi = (row[0], row[1]) if row and row[0] is not None else (0, 0)
    return jdbc_read(
        spark, url, table,
        partitionColumn=column, lowerBound=str(lo), upperBound=str(hi + 1), numPartitions=str(num_partitions),
        **options,
    )


def jdbc_read_by_remainder(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int, **options: str
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel queries, one per remainder of an
    integer ``column`` (plus one for nulls).

    Unlike ranges of a key, remainders of a busy column (for example a time in seconds)
    spread the rows of one hot key over every partition.
    """
    quoted = _quoted(spark, url, column)
    predicates = [f"ABS(MOD({quoted}, {num_partitions})) = {i}" for i in range(num_partitions)]
    predicates += [f"{quoted} IS NULL"]
    props = {"url": url, **options}
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)
