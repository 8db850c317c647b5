"""Structured Streaming jobs: incremental loads, de-duplication, routing and windowed counts.

Every job takes a *streaming* DataFrame (for example ``spark.readStream.parquet(folder)``),
a target folder and a checkpoint folder, and returns the started ``StreamingQuery``.
Restarting with the same checkpoint continues where the last run stopped.

Two kinds of exactly-once design are used:

* **Final results** (first readings, hourly averages, hourly clicks): each batch writes its own
  folders, which a repeated batch replaces, and each result is emitted once, when final. A
  window or key closes when a later event moves time far enough past it; to close the last
  ones of a finished input, deliver a later event (a heartbeat).
* **Idempotent table sinks** (``foreachBatch``): a batch is de-duplicated and anti-joined
  with the keys already stored before it is appended, so a batch that is replayed after a
  failure, a restart or a rerun with nothing new adds no row twice. State lives in the
  table itself instead of in memory, so it is not bounded by a watermark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldmill.operators.joins import drop_stored_keys
from fieldmill.operators.keyed import keyed_append, one_per_key, path_exists
from fieldmill.plans.rollup_store import RollupStore
from fieldmill.plans.ticket_store import TicketStore
from fieldmill.sources.lake import in_partitions_of, read_lake, write_partitions

MONEY = "decimal(18,2)"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    return _start(stream.writeStream.foreachBatch(fn), checkpoint, available_now)


# ---------------------------------------------------------------------------------------
# Weather
# ---------------------------------------------------------------------------------------


def stream_observations(
    responses: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each newly landed response as an observation, once per response id."""
    from fieldmill.plans.weather import parse

    def load(batch: DataFrame, _: int) -> None:
        obs = parse(batch).select("response_id", "Service", "City", "Date_time", "Temperature", "usable", "landed_at")
        keyed_append(obs, target, ["response_id"], ["landed_at"])

    return _for_each_batch(responses, load, checkpoint, available_now)


def stream_first_readings(
    responses: DataFrame, root: str, checkpoint: str, delay: str = "4 days", available_now: bool = True
) -> StreamingQuery:
    """One usable reading per (Service, City, Date_time): the copy that landed first, emitted once,
    when ``delay`` has passed since in the observation times seen. Read them with ``final_rows``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        _add_final(batch, batch_id, root, delay, "microsecond", lambda readings: readings)

    return _for_each_batch(responses, load, checkpoint, available_now)


def stream_hourly_average(
    responses: DataFrame, root: str, checkpoint: str, delay: str = "4 days", available_now: bool = True
) -> StreamingQuery:
    """Hourly (tumbling, UTC-aligned) reading count and average / min / max per city and
    provider over first readings; each window is appended once, when final. Read them with ``final_rows``."""

    def average(readings: DataFrame) -> DataFrame:
        hour = F.date_trunc("hour", "Date_time")
        hourly = readings.groupBy("City", "Service", hour.alias("window_start")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("Temperature").alias("avg_temp"),
            F.min("Temperature").alias("min_temp"),
            F.max("Temperature").alias("max_temp"),
        )
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        return hourly.select("City", "Service", "window_start", end.alias("window_end"), "readings", "avg_temp", "min_temp", "max_temp")

    def load(batch: DataFrame, batch_id: int) -> None:
        _add_final(batch, batch_id, root, delay, "hour", average)

    return _for_each_batch(responses, load, checkpoint, available_now)


def _add_final(
    batch: DataFrame, batch_id: int, root: str, delay: str, unit: str, result: Callable[[DataFrame], DataFrame]
) -> None:
    """Store the readings of a batch, and add ``result`` of those whose ``unit`` of time has become final.

    ``<root>/received`` keeps the first copy of each reading in a batch, so no state is held in memory
    or saved as a whole; only stored readings of the time that became final are read again. Copies that
    come later than that are left out. Each batch writes its own folders, which a repeated batch replaces.
    """
    from fieldmill.plans.weather import READING_KEY, parse

    spark = batch.sparkSession
    before = None
    if path_exists(spark, f"{root}/progress"):
        before = spark.read.schema("latest bigint, batch bigint").parquet(f"{root}/progress").filter(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]

    # Every response, usable or not, moves time on, so keys without a usable copy are kept as well.
    best = F.min(F.when(F.col("usable"), F.struct("landed_at", "response_id", "Temperature")))
    parse(batch).groupBy(*READING_KEY).agg(best.alias("_b")).write.mode("overwrite").parquet(f"{root}/received/batch={batch_id}")
    received = spark.read.parquet(f"{root}/received").filter(F.col("batch") <= batch_id)
    latest = received.filter(F.col("batch") == batch_id).agg(F.max(F.unix_micros("Date_time"))).first()[0]
    if latest is None:
        return
    latest = max(latest, before or latest)

    final = lambda micros: F.date_trunc(unit, F.timestamp_micros(F.lit(micros)) - F.expr(f"INTERVAL {delay}"))
    closed = received.filter(F.col("_b").isNotNull() & (F.col("Date_time") < final(latest)))
    if before is not None:
        closed = closed.filter(F.col("Date_time") >= final(before))
    first = closed.groupBy(*READING_KEY).agg(F.min("_b").alias("_b"))
    readings = first.select(*READING_KEY, F.col("_b.Temperature").alias("Temperature"), F.col("_b.response_id").alias("response_id"))
    result(readings).write.mode("overwrite").parquet(f"{root}/final/batch={batch_id}")
    spark.range(1).select(F.lit(latest).alias("latest")).write.mode("overwrite").parquet(f"{root}/progress/batch={batch_id}")


def final_rows(spark: SparkSession, root: str) -> DataFrame:
    """The final rows that ``stream_first_readings`` or ``stream_hourly_average`` has written under ``root``."""
    return spark.read.parquet(f"{root}/final").drop("batch")


def stream_routes(
    responses: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Send each response id once to ``warm``, ``cold`` or ``quarantine`` (unusable)."""
    from fieldmill.plans.weather import parse, route

    def load(batch: DataFrame, _: int) -> None:
        obs = parse(batch)
        routed = obs.withColumn("route", F.coalesce(route(obs), F.lit("quarantine")))
        fresh = one_per_key(routed, ["response_id"], ["landed_at"])
        spark = batch.sparkSession
        if path_exists(spark, target):
            fresh = drop_stored_keys(fresh, spark.read.parquet(target), ["response_id"])
        fresh.drop("usable", "landed_at").write.mode("append").partitionBy("route").parquet(target)

    return _for_each_batch(responses, load, checkpoint, available_now)


# ---------------------------------------------------------------------------------------
# Advert events
# ---------------------------------------------------------------------------------------


def stream_events_to_lake(events: DataFrame, lake: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving events to the date-partitioned lake, each event id once.

    Within a batch the earliest delivery wins; events already stored are dropped by an
    anti-join on (event_date, event_id), which only reads the dates present in the batch.
    """
    from fieldmill.plans.marts import lake_rows

    def load(batch: DataFrame, _: int) -> None:
        rows = one_per_key(lake_rows(batch), ["event_id"], ["received_at"])
        spark = batch.sparkSession
        if path_exists(spark, lake):
            stored = read_lake(spark, lake, rows).filter(in_partitions_of(rows, "event_date"))
            rows = drop_stored_keys(rows, stored, ["event_date", "event_id"])
        write_partitions(rows, lake, "event_date", "append")

    return _for_each_batch(events, load, checkpoint, available_now)


def stream_hourly_clicks(
    events: DataFrame, root: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(days=5), available_now: bool = True
) -> StreamingQuery:
    """Clicks, purchases and revenue per campaign and hour of event time, each hour once, when final
    (``delay`` after it in the event times seen). Read them with ``hourly_clicks``.

    Of repeated deliveries the one that arrived first is the event, whatever the others say. A
    built-in de-duplication would keep any copy of a batch, so first copies are kept in a table,
    ``<root>/events``, and searched for those of the last ``delay``. Each batch writes its own
    folders, which a repeated batch replaces.
    """
    from fieldmill.plans.marts import unique_events

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest, arrived = batch.agg(F.max(F.unix_micros("ts")), F.min("received_at")).first()
        if latest is None:
            return
        fresh = unique_events(batch, ["received_at", "ts", "campaign_id", "event_type", "revenue"])
        before = None
        if path_exists(spark, f"{root}/progress"):
            before = spark.read.schema("latest bigint, batch bigint").parquet(f"{root}/progress").filter(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        if before is not None:
            stored = spark.read.parquet(f"{root}/events").filter((F.col("batch") < batch_id) & (F.col("received_at") >= F.lit(arrived - delay)))
            fresh = drop_stored_keys(fresh, stored, ["event_id"])
        fresh.write.mode("overwrite").parquet(f"{root}/events/batch={batch_id}")

        final = lambda micros: F.date_trunc("hour", F.timestamp_micros(F.lit(micros)) - F.lit(delay))
        latest = max(latest, before or latest)
        kind, hour = F.lower(F.col("event_type")), F.date_trunc("hour", "ts")
        closed = spark.read.parquet(f"{root}/events").filter((F.col("batch") <= batch_id) & (F.col("ts") < final(latest)))
        if before is not None:
            closed = closed.filter(F.col("ts") >= final(before))
        hourly = closed.filter(kind.isin("click", "purchase")).groupBy("campaign_id", hour.alias("window_start")).agg(
            F.count_if(kind == "click").alias("clicks"),
            F.count_if(kind == "purchase").alias("purchases"),
            F.coalesce(F.sum(F.when(kind == "purchase", F.col("revenue"))), F.lit(0)).cast(MONEY).alias("revenue"),
        )
        hourly.write.mode("overwrite").parquet(f"{root}/hourly/batch={batch_id}")
        spark.range(1).select(F.lit(latest).alias("latest")).write.mode("overwrite").parquet(f"{root}/progress/batch={batch_id}")

    return _for_each_batch(events, load, checkpoint, available_now)


def hourly_clicks(spark: SparkSession, root: str) -> DataFrame:
    """The final hours that ``stream_hourly_clicks`` has written under ``root``."""
    return spark.read.parquet(f"{root}/hourly").select(
        "campaign_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "clicks", "purchases", "revenue"
    )


def stream_rollups(events: DataFrame, store: RollupStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the advertiser counters of a store current as sales stream in."""
    no_campaigns = store.spark.createDataFrame([], "campaign_id bigint, advertiser_id bigint")
    return _for_each_batch(events, lambda batch, _: store.refresh(no_campaigns, batch), checkpoint, available_now)


# ---------------------------------------------------------------------------------------
# Tickets
# ---------------------------------------------------------------------------------------


def stream_ticket_changes(changes: DataFrame, store: TicketStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the timelines and histories of a ticket store current as change rows arrive, late ones
    included."""
    return _for_each_batch(changes, lambda batch, _: store.merge(batch), checkpoint, available_now)
