"""The blocked ordered scan equals a single window over the whole key."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldmill.operators.scan import Scan, ordered_scan

rows = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]),
)


def _expected(df):
    w = Window.partitionBy("k").orderBy("t")
    return df.select(
        "k", "t",
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("last_in"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("last_ex"),
        F.lag("v").over(w).alias("prev"),
        F.lead("v").over(w).alias("next"),
        F.first("v").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_before"),
    )


@settings(max_examples=15, deadline=None)
@given(rows)
def test_blocked_scan_equals_single_window(spark, data):
    df = spark.createDataFrame(data, "k int, t int, v int").withColumn("b", F.floor(F.col("t") / 7))
    scans = [
        Scan.last("last_in", "v"), Scan.last("last_ex", "v", inclusive=False), Scan.prev("prev", "v"),
        Scan.next("next", "v"), Scan.first("first", "v"), Scan.max_before("max_before", "v"),
    ]
    cols = ["k", "t", "last_in", "last_ex", "prev", "next", "first", "max_before"]
    blocked = ordered_scan(df, ["k"], ["t"], scans, block=["b"]).select(*cols)
    plain = ordered_scan(df, ["k"], ["t"], scans).select(*cols)
    expected = sorted(map(tuple, _expected(df).collect()))
    assert sorted(map(tuple, blocked.collect())) == expected
    assert sorted(map(tuple, plain.collect())) == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=60))
def test_keyless_fill_in_blocks_equals_one_window(spark, values):
    from fieldmill.operators.scan import fill_forward

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "pos long, v int")
    got = sorted(map(tuple, fill_forward(df, ["v"], "pos", block_rows=5).collect()))
    expected, last = [], None
    for i, v in enumerate(values):
        last = v if v is not None else last
        expected.append((i, last))
    assert got == expected
