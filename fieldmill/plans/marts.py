"""Marketing marts: advertiser counters, embedded dimensions, sales views, funnels, ARPU, LTV.

Inputs: ``advertisers``, ``campaigns``, ``shoppers``, ``products``, ``countries`` and the
``ad_events`` stream of views, clicks and purchases (repeated deliveries share
``event_id``; ``event_type`` compares ignoring case).

Scale notes
-----------
* De-duplication by ``event_id`` is the one unavoidable shuffle of the event table; event
  ids are spread evenly.
* A single campaign or product may receive a large share of the events. Events are never
  joined raw to campaigns: they are aggregated per campaign first (partial aggregation
  splits the hot key over all map tasks), then the per-campaign rows are joined.
* Broadcasts are left to Spark, which knows the sizes.
* Anonymous events (null shopper) skip the shopper join instead of piling into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmill.functions.timefmt import month_start, whole_seconds_between
from fieldmill.operators.joins import embed_dimension, left_join_skipping_null_keys
from fieldmill.operators.keyed import one_per_key

MONEY = "decimal(18,2)"
EVENT_COLUMNS = ["event_id", "ts", "received_at", "shopper_id", "campaign_id", "event_type", "product_id", "revenue"]
ADVERTISER_COLUMNS = ["advertiser_id", "full_name", "country_code", "created_at"]
DEFAULT_SINCE = "2024-10-01 00:00:00"
TOP_CAMPAIGNS = 10


def event_kind(kind: str) -> Column:
    return F.lower(F.col("event_type")) == F.lit(kind)


#: Which copy of a repeated delivery is kept: the earliest arrival, then the smallest values
#: column by column (nulls first). Copies normally agree; this makes the choice explicit.
COPY_ORDER = ["received_at", "ts", "shopper_id", "campaign_id", "event_type", "product_id", "revenue"]


def unique_events(events: DataFrame, columns: Sequence[str] = COPY_ORDER) -> DataFrame:
    """One row per event id: the copy that arrived first, with the ``columns`` asked for.

    Only these and the arrival time are read and shuffled.
    """
    order = [c for c in COPY_ORDER if c == "received_at" or c in columns]
    return one_per_key(events.select("event_id", *order), ["event_id"], order).select("event_id", *columns)


def sales(events: DataFrame, columns: Sequence[str] = COPY_ORDER) -> DataFrame:
    """Distinct purchase events. The copy that arrived first decides what an event is, so copies that
    disagree never make one event both a sale and something else."""
    return unique_events(events, list(dict.fromkeys([*columns, "event_type"]))).filter(event_kind("purchase")).select("event_id", *columns)


def zero_money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY)).cast(MONEY)


# ---------------------------------------------------------------------------------------
# Advertiser counters
# ---------------------------------------------------------------------------------------


def campaign_counts(campaigns: DataFrame) -> DataFrame:
    return (
        campaigns.filter(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(F.count(F.lit(1)).alias("num_campaigns"))
    )


def sales_per_campaign(sale_rows: DataFrame) -> DataFrame:
    """Revenue per campaign; partial aggregation spreads a hot campaign over all tasks."""
    return sale_rows.groupBy("campaign_id").agg(F.sum("revenue").alias("revenue"))


def sales_per_advertiser(per_campaign: DataFrame, campaigns: DataFrame) -> DataFrame:
    owners = campaigns.filter(F.col("advertiser_id").isNotNull()).select("campaign_id", "advertiser_id")
    return (
        per_campaign.join(owners, "campaign_id", "inner")
        .groupBy("advertiser_id")
        .agg(F.sum("revenue").alias("total_sales"))
    )


def attach_rollups(advertisers: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Advertisers with ``num_campaigns`` and ``total_sales`` (0 and 0.00 when absent)."""
    return (
        advertisers.select(*ADVERTISER_COLUMNS)
        .join(counts, "advertiser_id", "left")
        .join(totals, "advertiser_id", "left")
        .select(
            *ADVERTISER_COLUMNS,
            F.coalesce("num_campaigns", F.lit(0)).cast("bigint").alias("num_campaigns"),
            zero_money(F.col("total_sales")).alias("total_sales"),
        )
    )


def advertiser_rollups(advertisers: DataFrame, campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Every advertiser with its number of campaigns and total sales."""
    totals = sales_per_advertiser(sales_per_campaign(sales(events, ["campaign_id", "revenue"])), campaigns)
    return attach_rollups(advertisers, campaign_counts(campaigns), totals)


# ---------------------------------------------------------------------------------------
# Embedded dimensions and lookups
# ---------------------------------------------------------------------------------------


def country_key(c: Column) -> Column:
    """Country codes compare trimmed and upper-cased."""
    return F.upper(F.trim(c))


def shopper_country_embed(shoppers: DataFrame, countries: DataFrame) -> DataFrame:
    """Shoppers with ``country_key``, ``country_name`` and ``region_name`` copied on."""
    dim = countries.select(F.col("country_code").alias("country_key"), "country_name", "region_name")
    keyed = shoppers.withColumn("country_key", country_key(F.col("country_code")))
    return embed_dimension(keyed, dim, ["country_key"], ["country_name", "region_name"]).select(
        "shopper_id", "full_name", "email", "country_code", "signup_at", "country_key", "country_name", "region_name"
    )


def sales_with_advertiser_name(events: DataFrame, campaigns: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Sales with their advertiser's id and name. A duplicated advertiser id fails the job."""
    owners = campaigns.select("campaign_id", "advertiser_id")
    names = advertisers.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("_matches"), F.first("full_name").alias("full_name")
    )
    named = left_join_skipping_null_keys(owners, names, ["advertiser_id"])
    joined = left_join_skipping_null_keys(sales(events, ["ts", "campaign_id", "revenue"]), named, ["campaign_id"])
    # The check is a row filter above the joins, so no query over the result can skip it.
    ambiguous = F.raise_error(F.concat(F.lit("ambiguous advertiser lookup: "), F.col("advertiser_id").cast("string")))
    return joined.filter(F.when(F.col("_matches") > 1, ambiguous.cast("boolean")).otherwise(F.lit(True))).select(
        "event_id", "ts", "campaign_id", "advertiser_id", "full_name", "revenue"
    )


SALES_COUNTRY_VIEW = "sales_shopper_country"


def register_sales_country_view(
    events: DataFrame, shoppers: DataFrame, countries: DataFrame, cache: bool = False
) -> str:
    """Register the sales-shopper-country join as a named view for reuse; returns its name.

    ``cache=True`` also materialises it (memory, then disk) for several reports in a row.
    """
    embedded = shopper_country_embed(shoppers, countries).select("shopper_id", "country_name", "region_name")
    s = sales(events, ["ts", "shopper_id", "campaign_id", "revenue"])
    left_join_skipping_null_keys(s, embedded, ["shopper_id"]).createOrReplaceTempView(SALES_COUNTRY_VIEW)
    if cache:
        events.sparkSession.catalog.cacheTable(SALES_COUNTRY_VIEW)
    return SALES_COUNTRY_VIEW


def sales_by_country(spark: SparkSession, view: str) -> DataFrame:
    return spark.sql(
        f"""
        SELECT country_name, trunc(to_date(ts), 'month') AS month, count(*) AS purchases,
               CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
               count(DISTINCT shopper_id) AS buyers
        FROM {view} GROUP BY country_name, trunc(to_date(ts), 'month')
        """
    )


def revenue_rollup(spark: SparkSession, view: str) -> DataFrame:
    """Revenue by (region, country, month), (region, month), (month) and overall, with a level."""
    monthly = spark.table(view).groupBy(
        "region_name", "country_name", month_start(F.col("ts")).alias("month")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"))
    sets = [["region_name", "country_name", "month"], ["region_name", "month"], ["month"], []]
    grouped = monthly.groupingSets(sets, "region_name", "country_name", "month").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 2, 2).when(F.col("_gid") == 6, 1).otherwise(0)
    return grouped.select(
        level.cast("int").alias("level"), "region_name", "country_name", "month",
        F.col("purchases").cast("bigint"), zero_money(F.col("revenue")).alias("revenue"),
    )


def latest_product_audience(
    events: DataFrame, products: DataFrame, shoppers: DataFrame, since: dt.datetime | str = DEFAULT_SINCE
) -> DataFrame:
    """Shoppers who bought any product released at or after ``since``."""
    if isinstance(since, str):
        since = dt.datetime.fromisoformat(since)
    if since.tzinfo is None:
        since = since.replace(tzinfo=dt.timezone.utc)
    latest = products.filter(F.col("released_at") >= F.lit(since)).select("product_id")
    bought = sales(events, ["ts", "shopper_id", "product_id"]).filter(F.col("shopper_id").isNotNull()).join(latest, "product_id", "left_semi")
    per_shopper = bought.groupBy("shopper_id").agg(
        F.count_distinct("product_id").alias("latest_products"), F.max("ts").alias("last_bought")
    )
    return shoppers.select("shopper_id", "full_name", "email").join(per_shopper, "shopper_id", "inner")


# ---------------------------------------------------------------------------------------
# Campaign and shopper metrics
# ---------------------------------------------------------------------------------------


def campaign_counts_by_type(events: DataFrame) -> DataFrame:
    u = unique_events(events, ["campaign_id", "event_type", "revenue"])
    return u.groupBy("campaign_id").agg(
        F.count_if(event_kind("view")).alias("views"),
        F.count_if(event_kind("click")).alias("clicks"),
        F.count_if(event_kind("purchase")).alias("purchases"),
        F.sum(F.when(event_kind("purchase"), F.col("revenue"))).alias("revenue"),
    )


def campaign_click_totals(events: DataFrame) -> DataFrame:
    """Clicks and views per campaign with a competition rank by clicks (ties share a rank).

    The rank is 1 + the number of campaigns with more clicks: campaigns are counted per
    click value and a running sum runs over the distinct click values only, so no single
    task sorts every campaign.
    """
    per = unique_events(events, ["campaign_id", "event_type"]).groupBy("campaign_id").agg(
        F.count_if(event_kind("click")).alias("clicks"), F.count_if(event_kind("view")).alias("views")
    )
    per_value = per.groupBy("clicks").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.desc("clicks")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select("clicks", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("click_rank"))
    return per.join(ranks, "clicks", "inner").select("campaign_id", "clicks", "views", "click_rank")


def conversion_funnel(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Views, clicks, purchases, revenue and rates per campaign, with its advertiser."""
    per = campaign_counts_by_type(events)
    owners = campaigns.select("campaign_id", "advertiser_id")
    joined = per.join(owners, "campaign_id", "left")
    return joined.select(
        "campaign_id", "advertiser_id", "views", "clicks", "purchases",
        zero_money(F.col("revenue")).alias("revenue"),
        F.try_divide(F.col("clicks").cast("double"), F.when(F.col("views") > 0, F.col("views"))).alias("ctr"),
        F.try_divide(F.col("purchases").cast("double"), F.when(F.col("clicks") > 0, F.col("clicks"))).alias("conversion"),
    )


def _monthly_revenue_and_users(events: DataFrame, sketch_bits: int | None) -> DataFrame:
    u = unique_events(events, ["ts", "shopper_id", "event_type", "revenue"]).withColumn("month", month_start(F.col("ts")))
    users = (
        F.hll_sketch_estimate(F.hll_sketch_agg("shopper_id", sketch_bits)) if sketch_bits else F.count_distinct("shopper_id")
    )
    return u.groupBy("month").agg(
        zero_money(F.sum(F.when(event_kind("purchase"), F.col("revenue")))).alias("revenue"), users.alias("users")
    )


def arpu_by_month(events: DataFrame) -> DataFrame:
    """Revenue, distinct active shoppers and revenue per active shopper, per UTC month."""
    m = _monthly_revenue_and_users(events, None)
    return m.select(
        "month", "revenue", F.col("users").alias("active_users"),
        F.try_divide(F.col("revenue").cast("double"), F.when(F.col("users") > 0, F.col("users"))).alias("arpu"),
    )


def monthly_active_shoppers_approx(events: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """As ``arpu_by_month`` with an estimate of the active shoppers from a HyperLogLog sketch
    of 2**``sketch_bits`` registers (15: a standard error of about 0.6 per cent)."""
    m = _monthly_revenue_and_users(events, sketch_bits)
    return m.select(
        "month", "revenue", F.col("users").alias("active_users_approx"),
        F.try_divide(F.col("revenue").cast("double"), F.when(F.col("users") > 0, F.col("users"))).alias("arpu_approx"),
    )


def campaign_distinct_shoppers_approx(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Exact event count and estimated distinct shoppers per campaign, from a HyperLogLog sketch of up to
    2**``sketch_bits`` registers (14: a standard error of less than 1 per cent). The sketch of a campaign
    with few shoppers is a short list, so memory doesn't grow by a full sketch per campaign."""
    return unique_events(events, ["campaign_id", "shopper_id"]).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_estimate(F.hll_sketch_agg("shopper_id", sketch_bits)).alias("shoppers_approx")
    )


def shopper_lifetime_value(events: DataFrame) -> DataFrame:
    """Per buying shopper: purchases, revenue to date, first and last purchase."""
    s = sales(events, ["ts", "shopper_id", "revenue"]).filter(F.col("shopper_id").isNotNull())
    return s.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        zero_money(F.sum("revenue")).alias("lifetime_revenue"),
        F.min("ts").alias("first_purchase"),
        F.max("ts").alias("last_purchase"),
    )


def top_campaigns_by_revenue_monthly(events: DataFrame, n: int = TOP_CAMPAIGNS) -> DataFrame:
    """The ``n`` campaigns with the most revenue per month (ties: smaller campaign id first)."""
    per = sales(events, ["ts", "campaign_id", "revenue"]).groupBy(month_start(F.col("ts")).alias("month"), "campaign_id").agg(
        zero_money(F.sum("revenue")).alias("revenue"), F.count(F.lit(1)).alias("purchases")
    )
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("campaign_id"))
    ranked = per.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)
    return ranked.select("month", F.col("position").cast("int"), "campaign_id", "revenue", "purchases")


def events_dedup(events: DataFrame) -> DataFrame:
    """One row per event: the earliest delivery, the number of deliveries and its lateness."""
    first = F.min(F.struct("received_at", *[c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]))
    agg = events.groupBy("event_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("deliveries"))
    return agg.select(
        "event_id",
        *[F.col(f"_f.{c}").alias(c) for c in EVENT_COLUMNS if c != "event_id"],
        "deliveries",
        whole_seconds_between(F.col("_f.ts"), F.col("_f.received_at")).alias("lateness_s"),
    )


# ---------------------------------------------------------------------------------------
# Entry points: (spark, folder of input tables) -> result DataFrame
# ---------------------------------------------------------------------------------------


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    from fieldmill.session import ensure_utc, read_table

    ensure_utc(spark)
    return read_table(spark, folder, name)


def _reader(spark: SparkSession, folder: str):
    def read(name: str) -> DataFrame:
        return _t(spark, folder, name)

    return read


def advertiser_rollups_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the advertiser table with its stored counters and return the stored copy."""
    from fieldmill.session import work_dir

    t = _reader(spark, folder)
    target = f"{work_dir(spark, 'marts')}/advertiser_rollups"
    advertiser_rollups(t("advertisers"), t("campaigns"), t("ad_events")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def shopper_country_embed_table(spark: SparkSession, folder: str) -> DataFrame:
    from fieldmill.session import work_dir

    target = f"{work_dir(spark, 'marts')}/shoppers_with_country"
    shopper_country_embed(_t(spark, folder, "shoppers"), _t(spark, folder, "countries")).write.mode(
        "overwrite"
    ).parquet(target)
    return spark.read.parquet(target)


def sales_with_advertiser_name_query(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    return sales_with_advertiser_name(t("ad_events"), t("campaigns"), t("advertisers"))


def sales_by_country_query(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    view = register_sales_country_view(t("ad_events"), t("shoppers"), t("countries"))
    return sales_by_country(spark, view)


def revenue_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    view = register_sales_country_view(t("ad_events"), t("shoppers"), t("countries"))
    return revenue_rollup(spark, view)


def latest_product_audience_query(spark: SparkSession, folder: str) -> DataFrame:
    t = _reader(spark, folder)
    return latest_product_audience(t("ad_events"), t("products"), t("shoppers"))


def campaign_click_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_click_totals(_t(spark, folder, "ad_events"))


def campaign_conversion_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_funnel(_t(spark, folder, "ad_events"), _t(spark, folder, "campaigns"))


def arpu_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    return arpu_by_month(_t(spark, folder, "ad_events"))


def monthly_active_shoppers_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_active_shoppers_approx(_t(spark, folder, "ad_events"))


def campaign_distinct_shoppers_approx_query(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_distinct_shoppers_approx(_t(spark, folder, "ad_events"))


def shopper_lifetime_value_query(spark: SparkSession, folder: str) -> DataFrame:
    return shopper_lifetime_value(_t(spark, folder, "ad_events"))


def top_campaigns_by_revenue_monthly_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_campaigns_by_revenue_monthly(_t(spark, folder, "ad_events"))


def ad_events_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    return events_dedup(_t(spark, folder, "ad_events"))


# ---------------------------------------------------------------------------------------
# The event lake
# ---------------------------------------------------------------------------------------


def lake_rows(events: DataFrame) -> DataFrame:
    """Event rows as stored in the lake: every column plus ``event_date`` (UTC date of ts)."""
    return events.select(*EVENT_COLUMNS, F.to_date("ts").alias("event_date"))


def load_events_to_lake(events: DataFrame, path: str) -> None:
    """Load a batch of events, replacing only the dates it contains; one row per event id,
    the earliest delivery kept."""
    from fieldmill.sources.lake import partitioned_load

    partitioned_load(lake_rows(events), path, "event_date", ["event_id"], ["received_at"])
