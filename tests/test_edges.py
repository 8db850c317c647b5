"""Loads and lookups at their edges: missing dates, odd responses, repeated keys, restarts. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldmill.operators.keyed import NullKeyError, keyed_append
from fieldmill.plans import daily, loans, marts
from fieldmill.sources.lake import partitioned_load
from fieldmill.sources.workbook import _date_text
from fieldmill.streaming import loads

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
RESPONSE_SCHEMA = "response_id bigint, service string, city string, fetched_at timestamp, payload string, landed_at timestamp"
EVENT_SCHEMA = (
    "event_id bigint, ts timestamp, received_at timestamp, shopper_id bigint, campaign_id bigint, "
    "event_type string, product_id bigint, revenue decimal(18,2)"
)


def files_of(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_lake_keeps_missing_dates_and_untouched_folders(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    load = lambda rows: partitioned_load(spark.createDataFrame(rows, "id bigint, seen int, day string"), lake, "day", ["id"], ["seen"])
    load([(1, 1, "a"), (2, 1, None), (3, 1, "b")])
    before = files_of(f"{lake}/day=b")
    load([(4, 1, None), (1, 0, "a")])
    assert files_of(f"{lake}/day=b") == before
    again = sorted(map(tuple, spark.read.parquet(lake).select("id", "seen", "day").collect()))
    assert again == [(1, 0, "a"), (2, 1, None), (3, 1, "b"), (4, 1, None)]


def test_keyed_append_rejects_null_keys_and_skips_stored_ones(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    frame = lambda rows: spark.createDataFrame(rows, "k string, at int, v int")
    keyed_append(frame([("a", 2, 20), ("a", 1, 10), ("b", 1, 11)]), target, ["k"], ["at"])
    with pytest.raises(NullKeyError):
        keyed_append(frame([("c", 1, 1), (None, 1, 2)]), target, ["k"], ["at"])
    keyed_append(frame([("a", 0, 99), ("c", 1, 12)]), target, ["k"], ["at"])
    assert sorted(map(tuple, spark.read.parquet(target).collect())) == [("a", 1, 10), ("b", 1, 11), ("c", 1, 12)]


def test_long_chart_keeps_every_plan(spark):
    plans = ["General", "90", "100", "110", "120", "130"]
    one = Decimal("1.00")
    rows = [(1, p, 1, dt.date(2024, 1, 1), one, one, one, one) for p in plans]
    schema = "loan_id bigint, scenario string, payment_no int, payment_date date, payment_amount decimal(18,2), principal_payment decimal(18,2), interest_payment decimal(18,2), debt_balance decimal(18,2)"
    found = loans.scenario_chart_long(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.plan for r in found) == ["general", "s1", "s2", "s3", "s4", "s5"]


BODIES = {
    '{"fact":{"temp":5}}': (5.0, "cold"),
    '{"fact":{"temp":5}} junk': (None, None),
    '{"fact":{"temp":Infinity}}': (None, None),
    '{"fact":{"temp":1e10}}': (1e10, "warm"),
    '{"fact":{"temp":15}}': (15.0, "warm"),
    '{"fact":{"temp":14.99}}': (14.99, "cold"),
    '{"fact":{}}': (None, None),
    "": (None, None),
}


def responses(spark, bodies):
    return spark.createDataFrame([(i, "Yandex", "Oslo", T0, b, T0) for i, b in enumerate(bodies)], RESPONSE_SCHEMA)


def event(i, kind="purchase", campaign=1, day=0, revenue="2.00"):
    at = T0 + dt.timedelta(days=day)
    return (i, at, at, 7, campaign, kind, None, Decimal(revenue))


def test_ambiguous_advertiser_fails_every_read(spark):
    events = spark.createDataFrame([event(1)], EVENT_SCHEMA)
    campaigns = spark.createDataFrame([(1, 5)], "campaign_id bigint, advertiser_id bigint")
    names = lambda rows: spark.createDataFrame(rows, "advertiser_id bigint, full_name string")
    good = marts.sales_with_advertiser_name(events, campaigns, names([(5, "Lund")])).collect()
    assert [(r.advertiser_id, r.full_name) for r in good] == [(5, "Lund")]
    twice = marts.sales_with_advertiser_name(events, campaigns, names([(5, "Lund"), (5, "Berg")]))
    for read in (twice.collect, twice.count):
        with pytest.raises(Exception, match="ambiguous advertiser"):
            read()


def test_streams_restart_without_repeats(spark, scratch_dir):
    landing, routes, lake = (f"{scratch_dir}/{n}" for n in ("landing", "routes", "lake"))
    for bodies in (list(BODIES)[:4], list(BODIES)):
        responses(spark, bodies).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RESPONSE_SCHEMA).parquet(landing)
        loads.stream_routes(stream, routes, f"{scratch_dir}/c1").awaitTermination()
    found = {r.response_id: r.route for r in spark.read.parquet(routes).collect()}
    assert found == {i: r or "quarantine" for i, (_, r) in enumerate(BODIES.values())}

    for rows in ([event(1), event(2, day=1)], [event(2, day=1), event(3, day=2), event(3, day=2)]):
        spark.createDataFrame(rows, EVENT_SCHEMA).repartition(3).write.mode("append").parquet(f"{landing}2")
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(f"{landing}2")
        loads.stream_events_to_lake(stream, lake, f"{scratch_dir}/c2").awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(lake).collect()) == [1, 2, 3]


def test_workbook_times_round_to_the_second():
    for second in range(0, 86_400, 977):
        serial = float(f"{45_000 + second / 86_400:.9f}")
        assert _date_text(repr(serial)).endswith(str(dt.timedelta(seconds=second)).zfill(8)) or second == 0


def test_failed_step_gives_an_exit_code(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("fieldmill.session.build_session", lambda *_: spark)
    assert daily.main(["--input", f"{scratch_dir}/missing", "--output", scratch_dir, "--retries", "0"]) == 1
