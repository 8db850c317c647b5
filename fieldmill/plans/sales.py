"""Sales analyses: last-click attribution, cohort retention and a star schema.

Inputs as in ``plans.marts``. Of repeated deliveries the one that arrived first is the event.

Scale notes: the only shuffles of the event table are its de-duplication by event id and, for
last clicks, one by shopper and week, so a shopper with a large share of all events is spread
over many tasks. Cohort figures are aggregated per shopper and month before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmill.functions.timefmt import month_start
from fieldmill.operators.joins import left_join_skipping_null_keys
from fieldmill.operators.scan import Scan, ordered_scan
from fieldmill.plans.marts import country_key, event_kind, sales, unique_events, zero_money
from fieldmill.session import ensure_utc, read_table, work_dir

#: Keys of the dimension rows that stand for everything the master tables don't hold.
UNKNOWN_ID, UNKNOWN_COUNTRY = -1, "ZZ"


def last_clicks(events: DataFrame, block: str = "week") -> DataFrame:
    """Every purchase with the latest click of its shopper at or before it, on any campaign.

    Of clicks at the same instant the largest event id counts. Purchases of anonymous shoppers and
    those without an earlier click have nulls. Shoppers are scanned in blocks of time.
    """
    kept = unique_events(events, ["ts", "shopper_id", "campaign_id", "event_type", "revenue"]).filter(event_kind("click") | event_kind("purchase"))
    click = F.when(event_kind("click"), F.struct("ts", "event_id", "campaign_id"))
    # At one instant clicks come before purchases.
    known = kept.filter(F.col("shopper_id").isNotNull()).withColumns(
        {"_sale": event_kind("purchase").cast("int"), "_block": F.coalesce(F.date_trunc(block, "ts"), F.timestamp_seconds(F.lit(0)))}
    )
    found = ordered_scan(known, ["shopper_id"], ["ts", "_sale", "event_id"], [Scan.last("click", click)], block=["_block"])
    nobody = kept.filter(F.col("shopper_id").isNull()).withColumn("click", F.lit(None).cast(found.schema["click"].dataType))
    both = found.select(*nobody.columns).unionByName(nobody).filter(event_kind("purchase"))
    hours = (F.unix_micros("ts") - F.unix_micros("click.ts")) / F.lit(3_600_000_000.0)
    return both.select(
        "event_id", "ts", "shopper_id", "campaign_id", "revenue",
        F.col("click.event_id").alias("click_event_id"), F.col("click.campaign_id").alias("click_campaign_id"), hours.alias("hours_since_click"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Per cohort (the month of a shopper's first event) and month since: active shoppers, their share
    of the cohort and their revenue. Months without activity are there too, up to the last
    month with an event. Anonymous events don't count."""
    known = unique_events(events, ["ts", "shopper_id", "event_type", "revenue"]).filter(F.col("shopper_id").isNotNull())
    monthly = known.groupBy("shopper_id", month_start(F.col("ts")).alias("month")).agg(F.sum(F.when(event_kind("purchase"), F.col("revenue"))).alias("revenue"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("shopper_id")))
    cells = placed.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_shoppers"), F.sum("revenue").alias("revenue"))
    # From here on there is at most one row per pair of months.
    sizes = cells.withColumn("last", F.max("month").over(Window.partitionBy())).filter("month = cohort_month")
    grid = sizes.select("cohort_month", F.col("active_shoppers").alias("cohort_size"), F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month"))
    active = F.coalesce("active_shoppers", F.lit(0))
    return grid.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"), "cohort_size",
        active.alias("active_shoppers"), (active / F.col("cohort_size")).alias("retention"), zero_money(F.col("revenue")).alias("revenue"),
    )


def with_unknown(master: DataFrame, key: str, unknown: int | str) -> DataFrame:
    """A master table as a dimension: one more row, with nulls, for the unknown member."""
    row = master.sparkSession.range(1).select(*[F.lit(unknown if f.name == key else None).cast(f.dataType).alias(f.name) for f in master.schema])
    return master.filter(F.col(key).isNotNull() & (F.col(key) != unknown)).unionByName(row)


def sales_facts(events: DataFrame, shoppers: DataFrame, countries: DataFrame, campaigns: DataFrame, advertisers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per sale with the key of each dimension, or the unknown member's key."""

    def known(master: DataFrame, key: str, *more: str) -> DataFrame:
        return master.select(key, *more, F.lit(True).alias(f"has_{key}"))

    owners = left_join_skipping_null_keys(campaigns.select("campaign_id", "advertiser_id"), known(advertisers, "advertiser_id"), ["advertiser_id"])
    homes = left_join_skipping_null_keys(shoppers.select("shopper_id", country_key(F.col("country_code")).alias("country_code")), known(countries, "country_code"), ["country_code"])
    facts = sales(events, ["ts", "shopper_id", "campaign_id", "product_id", "revenue"])
    facts = left_join_skipping_null_keys(facts, known(homes, "shopper_id", "country_code", "has_country_code"), ["shopper_id"])
    facts = left_join_skipping_null_keys(facts, known(owners, "campaign_id", "advertiser_id", "has_advertiser_id"), ["campaign_id"])
    facts = left_join_skipping_null_keys(facts, known(products, "product_id"), ["product_id"])

    def member(key: str, unknown: int | str) -> Column:
        return F.when(F.col(f"has_{key}"), F.col(key)).otherwise(F.lit(unknown)).alias(key)

    return facts.select(
        "event_id", F.date_format("ts", "yyyyMMdd").cast("int").alias("date_key"), member("shopper_id", UNKNOWN_ID), member("country_code", UNKNOWN_COUNTRY),
        member("campaign_id", UNKNOWN_ID), member("advertiser_id", UNKNOWN_ID), member("product_id", UNKNOWN_ID), "revenue",
    )


def calendar(facts: DataFrame) -> DataFrame:
    """The date dimension: every day from the first to the last fact."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    days = facts.agg(F.min(day).alias("first"), F.max(day).alias("last")).filter("first is not null")
    return days.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.date_format("day", "yyyyMMdd").cast("int").alias("date_key"), "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.month("day").alias("month"), F.weekday("day").alias("weekday"),
    )


class KeyCheckError(ValueError):
    """A fact key that isn't in its dimension, or a dimension key that occurs twice."""


def check_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Fail unless every fact matches exactly one row of each dimension (given by its key)."""
    for key, rows in dimensions.items():
        if not rows.groupBy(key).count().filter("count > 1").isEmpty():
            raise KeyCheckError(f"{key} occurs twice in its dimension")
        if not facts.select(key).distinct().join(rows, facts[key].eqNullSafe(rows[key]), "left_anti").isEmpty():
            raise KeyCheckError(f"facts with a {key} that its dimension lacks")


def write_star_schema(facts: DataFrame, masters: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write ``facts`` and the dimensions (``masters``: key to master table) under ``root``, check
    all keys, and return the tables as stored, by name."""
    spark = facts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    tables = {"sales": stored(facts, "sales")}
    tables["date_key"] = stored(calendar(tables["sales"]), "dim_date_key")
    for key, master in masters.items():
        tables[key] = stored(with_unknown(master, key, UNKNOWN_COUNTRY if key == "country_code" else UNKNOWN_ID), f"dim_{key}")
    check_keys(tables["sales"], {key: rows for key, rows in tables.items() if key != "sales"})
    return tables


# ---------------------------------------------------------------------------------------
# Entry points: (spark, folder of input tables) -> result DataFrame
# ---------------------------------------------------------------------------------------


def purchase_last_click(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return last_clicks(read_table(spark, folder, "ad_events"))


def shopper_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return cohort_retention(read_table(spark, folder, "ad_events"))


def sales_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table and its six dimensions; returns the facts."""
    ensure_utc(spark)
    names = ["shoppers", "countries", "campaigns", "advertisers", "products"]
    masters = [read_table(spark, folder, name) for name in names]
    facts = sales_facts(read_table(spark, folder, "ad_events"), *masters)
    keys = ["shopper_id", "country_code", "campaign_id", "advertiser_id", "product_id"]
    return write_star_schema(facts, dict(zip(keys, masters, strict=True)), work_dir(spark, "star"))["sales"]
