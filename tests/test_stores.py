"""Tables that take rows as they arrive: the ticket store and the hourly click stream. Rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from fieldmill.plans import tickets
from fieldmill.plans.ticket_store import TicketStore
from fieldmill.streaming import loads


def _files(folder: str) -> dict[str, set[str]]:
    """Data files of each bucket."""
    return {os.path.basename(b): {os.path.basename(f) for f in glob.glob(f"{b}/*.parquet")} for b in glob.glob(f"{folder}/_bucket=*")}


def test_a_batch_replaces_only_the_buckets_it_touches(spark, scratch_dir):
    schema = "_row_id string, objectid long, restime long, fieldname string, fieldvalue string"
    rows = [(f"{t}-{i}", t, 1_700_000_000 + 5000 * i, "Status" if i % 2 else "GNAME2", f"v{i % 3}") for t in range(40) for i in range(6)]
    late = [("late", 3, 1_700_000_000 - 9000, "status", "v9"), ("new", 99, 1_700_000_000, "Comment", "no state"), rows[0]]
    store = TicketStore(spark, f"{scratch_dir}/tickets", buckets=16)
    store.merge(spark.createDataFrame(rows, schema))
    before = _files(store.timeline_path)
    for _ in range(2):  # merging a batch again changes nothing
        store.merge(spark.createDataFrame(late, schema))
        whole = tickets.timeline(spark.createDataFrame(rows + late[:2], schema))
        assert sorted(map(str, store.timeline().select(*whole.columns).collect())) == sorted(map(str, whole.collect()))
    after = _files(store.timeline_path)
    changed = {b for b in before if before[b] != after[b]}
    assert 1 <= len(changed) <= 3 < len(before)
    same_day = store.history("2023-11-14").filter("Tiket = 5").first().history
    assert same_day != store.history("2023-11-15").filter("Tiket = 5").first().history


def test_a_merge_adds_timelines_and_rewrites_none(spark, scratch_dir, monkeypatch):
    schema = "_row_id string, objectid long, restime long, fieldname string, fieldvalue string"
    changes = lambda rows: spark.createDataFrame(rows, schema)
    rows = [(f"{t}-{i}", t, 1_700_000_000 + 5000 * i, "Status", f"v{i}") for t in range(8) for i in range(3)]
    late = [("late", 3, 1_700_000_000 - 9000, "GNAME2", "g")]
    matches = lambda store, log: sorted(map(str, store.timeline().collect())) == sorted(map(str, tickets.timeline(changes(log)).collect()))
    store = TicketStore(spark, f"{scratch_dir}/tickets", buckets=2)
    store.merge(changes(rows))
    first = _files(store.timeline_path)
    store.merge(changes(late))
    second = _files(store.timeline_path)
    assert all(first[b] <= second[b] for b in first) and first != second
    store.merge(changes(late))
    assert _files(store.timeline_path) == second and matches(store, rows + late)

    # A merge that dies after storing its rows: the next one, of other tickets, makes up for it.
    later = [("later", 5, 1_700_900_000, "Status", "v9")]
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr("fieldmill.plans.ticket_store.timeline", lambda _: 1 / 0)
        store.merge(changes(later))
    monkeypatch.setattr(TicketStore, "FOLD_EVERY", 5)  # the next merge is the fifth
    store.merge(changes([("new", 9, 1_700_000_000, "Status", "v1")]))
    assert matches(store, [*rows, *late, *later, ("new", 9, 1_700_000_000, "Status", "v1")])
    assert spark.read.parquet(store.timeline_path).count() == store.timeline().count()


def test_later_rows_join_neither_stored_rows_nor_other_tickets(spark, scratch_dir, monkeypatch):
    schema = "_row_id long, objectid long, restime long, fieldname string, fieldvalue string"
    rows = [(i, i // 5, 1_700_000_000 + 7000 * (i % 5), "Status", f"v{i}") for i in range(40)]
    store, rebuilt = TicketStore(spark, f"{scratch_dir}/tickets"), []
    # Row ids grow, so no row of the second batch can be stored, though their times are the same.
    monkeypatch.setattr("fieldmill.plans.ticket_store.drop_stored_keys", lambda *_: 1 / 0)
    monkeypatch.setattr("fieldmill.plans.ticket_store.timeline", lambda log: rebuilt.append(log.count()) or tickets.timeline(log))
    for part in (rows[:18], rows[18:]):
        store.merge(spark.createDataFrame(part, schema))
    assert rebuilt == [18, 22 + 3]  # ticket 3 began in the first batch
    whole = tickets.timeline(spark.createDataFrame(rows, schema))
    assert sorted(map(str, store.timeline().collect())) == sorted(map(str, whole.collect()))


def test_hourly_clicks_count_the_first_copy(spark, scratch_dir):
    schema = "event_id long, ts timestamp, received_at timestamp, shopper_id long, campaign_id long, event_type string, product_id long, revenue decimal(18,2)"
    at = lambda day, hour=0, minute=0: dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)
    event = lambda i, ts, received, kind, revenue=None, campaign=7: (i, ts, received, 1, campaign, kind, None, revenue and Decimal(revenue))
    landings = [
        # copies of event 1 disagree: the click arrived first
        [event(1, at(1, 5), at(1, 7), "purchase", 9), event(1, at(1, 5, 30), at(1, 6), "Click"), event(2, at(1, 5), at(1, 6), "purchase", 4), event(3, at(1, 5), at(1, 6), "view")],
        [event(2, at(1, 8), at(2), "click"), event(4, at(1, 5, 59), at(2), "click"), event(5, at(2), at(2), "purchase", None, 8)],
        [event(-1, at(30), at(30), "view")],
    ]
    for rows in [*landings, None]:
        if rows:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch_dir}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/landing")
        loads.stream_hourly_clicks(stream, f"{scratch_dir}/clicks", f"{scratch_dir}/checkpoint").awaitTermination()
    found = {(r.campaign_id, r.window_start.day, r.window_start.hour, (r.window_end - r.window_start).seconds): tuple(r)[3:] for r in loads.hourly_clicks(spark, f"{scratch_dir}/clicks").collect()}
    assert found == {(7, 1, 5, 3600): (2, 1, Decimal("4.00")), (8, 2, 0, 3600): (0, 1, Decimal("0.00"))}


def test_hourly_averages_keep_no_state_outside_their_tables(spark, scratch_dir):
    schema = "response_id long, service string, city string, fetched_at timestamp, payload string, landed_at timestamp"
    at = lambda day, minute=0: dt.datetime(2024, 3, day, 5, minute, tzinfo=dt.timezone.utc)
    reading = lambda i, seen, landed, temp: (i, "Yandex", "Perm", seen, f'{{"fact":{{"temp":{temp}}}}}', landed)
    landings = [
        [reading(1, at(1), at(1, 2), 4), reading(2, at(1), at(1, 1), 2), reading(3, at(1, 30), at(1, 31), 6)],
        [reading(4, at(1), at(2), 50), reading(5, at(1, 59), at(2), 7), reading(6, at(2), at(2), 1)],
        [reading(7, at(20), at(20), '""')],  # unusable, but moves time on
        [reading(8, at(1, 10), at(21), 90)],  # too late for its hour
    ]
    for rows in [*landings, None]:
        if rows:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch_dir}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/landing")
        loads.stream_hourly_average(stream, f"{scratch_dir}/hourly", f"{scratch_dir}/checkpoint").awaitTermination()
    found = sorted((r.window_start.day, r.readings, r.avg_temp, r.min_temp, r.max_temp) for r in loads.final_rows(spark, f"{scratch_dir}/hourly").collect())
    assert found == [(1, 3, 5.0, 2.0, 7.0), (2, 1, 1.0, 1.0, 1.0)]
    assert not os.path.exists(f"{scratch_dir}/checkpoint/state")
