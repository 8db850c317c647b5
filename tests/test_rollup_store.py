"""The advertiser counter store against a full recount, including a refresh that died
after recording its rows and an advertiser that appears after its campaigns."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from fieldmill.plans import marts
from fieldmill.plans.rollup_store import RollupStore

T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
ADV_SCHEMA = "advertiser_id bigint, full_name string, country_code string, created_at timestamp"
CAMP_SCHEMA = (
    "campaign_id bigint, advertiser_id bigint, product_id bigint, campaign_name string, "
    "launched_at timestamp, ended_at timestamp, budget decimal(18,2)"
)
EVENT_SCHEMA = (
    "event_id bigint, ts timestamp, received_at timestamp, shopper_id bigint, campaign_id bigint, "
    "event_type string, product_id bigint, revenue decimal(18,2)"
)

# Made-up advertisers, campaigns (one without an owner, one owned by an advertiser listed
# only later) and purchases (one of an unknown campaign, one repeated, one without revenue).
ADVERTISERS = [(1, "A", "DE", T), (2, "B", "FR", T), (3, "C", None, T)]
LATE_ADVERTISER = [(4, "D", "US", T)]
CAMPAIGNS = [(10, 1, 1, "a", T, None, None), (11, 2, 1, "b", T, None, None),
             (12, None, 1, "c", T, None, None), (13, 4, 1, "d", T, None, None)]


def _event(i, campaign, revenue, kind="purchase"):
    return (i, T, T + dt.timedelta(minutes=i), 7, campaign, kind, 1, None if revenue is None else Decimal(revenue))


EVENTS = [_event(1, 10, "5.00"), _event(2, 11, "2.50"), _event(3, 99, "9.99"), _event(4, 13, "1.00"),
          _event(5, 10, None), _event(6, 11, "3.00"), _event(6, 11, "3.00"), _event(7, 10, "4.00", "click")]


def _rows(df):
    return sorted((r.advertiser_id, r.num_campaigns, r.total_sales) for r in df.collect())


def _recount(spark, advertisers, campaigns, events):
    return _rows(marts.advertiser_rollups(
        spark.createDataFrame(advertisers, ADV_SCHEMA), spark.createDataFrame(campaigns, CAMP_SCHEMA),
        spark.createDataFrame(events, EVENT_SCHEMA),
    ))


def test_store_matches_recount_after_interrupted_refresh(spark, scratch_dir):
    adv = spark.createDataFrame(ADVERTISERS, ADV_SCHEMA)
    camps = spark.createDataFrame(CAMPAIGNS, CAMP_SCHEMA)
    events = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    store = RollupStore(spark, f"{scratch_dir}/store", buckets=4, fold_after=2)
    store.refresh(camps.filter("campaign_id = 10"), events.filter("event_id <= 2"))
    assert _rows(store.counters(adv)) == _recount(spark, ADVERTISERS, CAMPAIGNS[:1], EVENTS[:2])

    # A refresh that recorded campaign 11 and the next sales, then stopped while it wrote the log.
    store._record(camps.filter("campaign_id = 11"), events.filter("event_id between 3 and 5"), 2)
    spark.createDataFrame([(1, 1, Decimal(5))], "advertiser_id long, num_campaigns long, total_sales decimal(18,2)").write.parquet(f"{scratch_dir}/store/changes/_version=2")
    os.remove(f"{scratch_dir}/store/changes/_version=2/_SUCCESS")
    # Rerunning that batch records nothing new and completes the counters.
    store.refresh(camps.filter("campaign_id = 11"), events.filter("event_id between 3 and 5"))
    assert _rows(store.counters(adv)) == _recount(spark, ADVERTISERS, CAMPAIGNS[:2], EVENTS[:5])

    store.refresh(camps, events)  # folds the log
    assert os.listdir(f"{scratch_dir}/store/folded")
    assert _rows(store.counters(adv)) == _recount(spark, ADVERTISERS, CAMPAIGNS, EVENTS)
    # Applying everything again changes nothing.
    logged = store._logged()
    store.refresh(camps, events)
    assert store._logged() == logged
    assert _rows(store.counters(adv)) == _recount(spark, ADVERTISERS, CAMPAIGNS, EVENTS)

    # A fold that replaced the totals but stopped before it said so counts nothing twice.
    os.remove(f"{scratch_dir}/store/folded/{max(logged)}")
    assert _rows(store.counters(adv)) == _recount(spark, ADVERTISERS, CAMPAIGNS, EVENTS)
    store.fold()

    # An advertiser listed after its campaign and sales were recorded gets all of them.
    everyone = spark.createDataFrame(ADVERTISERS + LATE_ADVERTISER, ADV_SCHEMA)
    assert _rows(store.counters(everyone)) == _recount(spark, ADVERTISERS + LATE_ADVERTISER, CAMPAIGNS, EVENTS)


def test_one_sale_leaves_other_buckets_alone(spark, scratch_dir):
    advertisers = [(i, "A", "DE", T) for i in range(40)]
    campaigns = [(100 + i, i, 1, "a", T, None, None) for i in range(40)]
    events = [_event(i, 100 + i, "2.00") for i in range(40)]
    store = RollupStore(spark, f"{scratch_dir}/store", buckets=8)
    store.refresh(spark.createDataFrame(campaigns, CAMP_SCHEMA), spark.createDataFrame(events, EVENT_SCHEMA))
    store.fold()
    files = lambda: set(glob.glob(f"{scratch_dir}/store/totals/_bucket=*/*.parquet"))
    before = files()
    sale = [_event(99, 107, "1.50")]
    store.refresh(spark.createDataFrame([], CAMP_SCHEMA), spark.createDataFrame(sale, EVENT_SCHEMA))
    assert files() == before  # the sale is in the log
    expected = _recount(spark, advertisers, campaigns, events + sale)
    assert (7, 1, Decimal("3.50")) in expected
    assert _rows(store.counters(spark.createDataFrame(advertisers, ADV_SCHEMA))) == expected
    store.fold()
    assert len({os.path.dirname(f) for f in before - files()}) == 1 < len({os.path.dirname(f) for f in before})
    assert _rows(store.counters(spark.createDataFrame(advertisers, ADV_SCHEMA))) == expected
