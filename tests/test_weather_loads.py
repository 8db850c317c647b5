"""Weather messages, daily loads and whole-body JSON checks, on responses made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fieldmill.operators.keyed import StoredKeyError, keyed_append

SCHEMA = "response_id bigint, service string, city string, fetched_at timestamp, payload string, landed_at timestamp"


def at(day: int, hour: int, minute: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour, minute, 0, micro, tzinfo=dt.timezone.utc)


def yandex(i, fetched, temp, landed=None, city="Oslo"):
    return (i, "Yandex", city, fetched, f'{{"fact":{{"temp":{temp}}}}}', landed or fetched)


def test_loads_can_refuse_stored_keys(spark, scratch_dir):
    rows = lambda *keys: spark.createDataFrame([(k, "x") for k in keys], "k int, v string")
    target = f"{scratch_dir}/keyed"
    keyed_append(rows(1, 2), target, ["k"], ["v"], stored_keys="fail")
    for batch in (rows(2, 3), rows(4, 4)):
        with pytest.raises(StoredKeyError):
            keyed_append(batch, target, ["k"], ["v"], stored_keys="fail")
    assert spark.read.parquet(target).count() == 2
