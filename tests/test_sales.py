"""Last clicks, cohorts and the star schema, on events made up for these tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldmill.plans import sales

EVENTS = "event_id long, ts timestamp, received_at timestamp, shopper_id long, campaign_id long, event_type string, product_id long, revenue decimal(18,2)"


def at(day: int, hour: int = 0, month: int = 3, year: int = 2023) -> dt.datetime:
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """(event_id, ts, shopper_id, campaign_id, event_type[, revenue, product_id, received_at])"""
    full = []
    for i, ts, shopper, campaign, kind, *more in rows:
        revenue, product, received = [*more, None, None, None][:3]
        full.append((i, ts, received or ts, shopper, campaign, kind, product, None if revenue is None else Decimal(revenue)))
    return spark.createDataFrame(full, EVENTS).repartition(3)


def test_last_clicks(spark):
    rows = [
        (1, at(1, year=2021), 7, 10, "click"),  # years before the purchase
        (2, at(5), 7, 11, "Purchase", 5),
        (3, at(6, 1), 7, 12, "click"),
        (4, at(6, 1), 7, 13, "CLICK"),  # same instant: the larger id counts
        (5, at(6, 1), 7, 12, "purchase", 6),
        (6, at(6, 4), 7, 12, "purchase"),  # the same click once more
        (7, at(6, 3), 7, 99, "view"),
        (8, at(6, 5), 7, 14, "click"),
        (9, at(7), 8, 15, "purchase", 1),  # no click of this shopper
        (10, at(8), None, 15, "click"),
        (11, at(9), None, 15, "purchase", 2),
        (12, at(1), 9, 16, "view", None, None, at(1)),  # a copy that arrived later calls it a click
        (12, at(1), 9, 16, "click", None, None, at(2)),
        (13, at(2), 9, 16, "purchase", 3),
    ]
    for block in ("week", "day", "year"):
        found = {r.event_id: (r.click_event_id, r.click_campaign_id, r.hours_since_click) for r in sales.last_clicks(events(spark, rows), block).collect()}
        years = (at(5) - at(1, year=2021)).total_seconds() / 3600
        assert found == {2: (1, 10, years), 5: (4, 13, 0.0), 6: (4, 13, 3.0), 9: (None,) * 3, 11: (None,) * 3, 13: (None,) * 3}


def test_cohorts_have_every_month(spark):
    rows = [
        (1, at(3, month=1), 1, 5, "view"), (2, at(9, month=1), 2, 5, "purchase", 4), (3, at(9, month=4), 2, 5, "PURCHASE", 6),
        (4, at(9, month=4), 2, 5, "click", 100), (5, at(1, month=3), 3, 5, "click"), (6, at(1, month=6), None, 5, "purchase", 9),
    ]
    found = sales.cohort_retention(events(spark, rows)).orderBy("cohort_month", "months_after").collect()
    january, march = dt.date(2023, 1, 1), dt.date(2023, 3, 1)
    assert [tuple(r) for r in found] == [
        (january, 0, 2, 2, 1.0, Decimal("4.00")), (january, 1, 2, 0, 0.0, Decimal("0.00")), (january, 2, 2, 0, 0.0, Decimal("0.00")),
        (january, 3, 2, 1, 0.5, Decimal("6.00")), (march, 0, 1, 1, 1.0, Decimal("0.00")), (march, 1, 1, 0, 0.0, Decimal("0.00")),
    ]
    assert sales.cohort_retention(events(spark, rows[-1:])).count() == 0


def test_star_schema_keeps_every_sale_once(spark, scratch_dir):
    rows = [(1, at(1), 1, 1, "purchase", 5, 1), (2, at(4), 2, 2, "purchase", None, 8), (3, at(4), None, 9, "Purchase", 1, None), (4, at(4), 9, 3, "purchase", 2, 1), (5, at(2), 1, 1, "view")]
    masters = {
        "shopper_id": spark.createDataFrame([(1, " mt"), (2, "QQ")], "shopper_id long, country_code string"),
        "country_code": spark.createDataFrame([("MT", "Malta"), ("ZZ", "stored as unknown")], "country_code string, country_name string"),
        "campaign_id": spark.createDataFrame([(1, 1), (2, 7), (3, None)], "campaign_id long, advertiser_id long"),
        "advertiser_id": spark.createDataFrame([(1, "Ad")], "advertiser_id long, full_name string"),
        "product_id": spark.createDataFrame([(1, "Lamp")], "product_id long, product_name string"),
    }
    tables = sales.write_star_schema(sales.sales_facts(events(spark, rows), *masters.values()), masters, f"{scratch_dir}/star")
    facts = sorted(tuple(r) for r in tables["sales"].collect())
    assert facts == [
        (1, 20230301, 1, "MT", 1, 1, 1, Decimal("5.00")), (2, 20230304, 2, "ZZ", 2, -1, -1, None),
        (3, 20230304, -1, "ZZ", -1, -1, -1, Decimal("1.00")), (4, 20230304, -1, "ZZ", 3, -1, 1, Decimal("2.00")),
    ]
    joined = tables["sales"]
    for key in ("date_key", *masters):
        joined = joined.join(tables[key].select(key), key)
    assert joined.count() == 4 and tables["date_key"].count() == 4
    with pytest.raises(sales.KeyCheckError):
        sales.check_keys(tables["sales"], {"product_id": masters["product_id"]})
    with pytest.raises(sales.KeyCheckError):
        sales.check_keys(tables["sales"], {"product_id": tables["product_id"].union(tables["product_id"].filter(F.col("product_id") == 1))})
