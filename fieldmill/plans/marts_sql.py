"""Reference SQL (DuckDB dialect) for the marketing marts, over views named like the tables."""

# The copy kept per event id: earliest arrival, then the other columns in order, nulls first.
_COPY_ORDER = "event_id, received_at NULLS FIRST, ts NULLS FIRST, shopper_id NULLS FIRST, campaign_id NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST, revenue NULLS FIRST"
_UNIQUE = f"u AS (SELECT DISTINCT ON (event_id) * FROM ad_events ORDER BY {_COPY_ORDER})"
_SALES = f"s AS (SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM ad_events ORDER BY {_COPY_ORDER}) WHERE lower(event_type) = 'purchase')"

ADVERTISER_ROLLUPS_SQL = f"""
WITH {_SALES},
  c AS (SELECT advertiser_id, count(*) AS n FROM campaigns WHERE advertiser_id IS NOT NULL GROUP BY 1),
  t AS (SELECT campaigns.advertiser_id, sum(s.revenue) AS r FROM s JOIN campaigns USING (campaign_id)
        WHERE campaigns.advertiser_id IS NOT NULL GROUP BY 1)
SELECT a.advertiser_id, a.full_name, a.country_code, a.created_at, coalesce(c.n, 0) AS num_campaigns,
       CAST(coalesce(t.r, 0) AS DECIMAL(18,2)) AS total_sales
FROM advertisers a LEFT JOIN c USING (advertiser_id) LEFT JOIN t USING (advertiser_id)
"""

SHOPPER_COUNTRY_EMBED_SQL = """
SELECT s.shopper_id, s.full_name, s.email, s.country_code, s.signup_at, upper(trim(s.country_code)) AS country_key,
       c.country_name, c.region_name
FROM shoppers s LEFT JOIN countries c ON c.country_code = upper(trim(s.country_code))
"""

SALES_WITH_ADVERTISER_NAME_SQL = f"""
WITH {_SALES}
SELECT s.event_id, s.ts, s.campaign_id, c.advertiser_id, a.full_name, s.revenue
FROM s LEFT JOIN campaigns c USING (campaign_id) LEFT JOIN advertisers a ON a.advertiser_id = c.advertiser_id
"""

_SALES_COUNTRY = f"""{_SALES},
  v AS (SELECT s.*, c.country_name, c.region_name FROM s
        LEFT JOIN shoppers sh ON sh.shopper_id = s.shopper_id
        LEFT JOIN countries c ON c.country_code = upper(trim(sh.country_code)))"""

SALES_BY_COUNTRY_SQL = f"""
WITH {_SALES_COUNTRY}
SELECT country_name, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS purchases,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue, count(DISTINCT shopper_id) AS buyers
FROM v GROUP BY ALL
"""

REVENUE_ROLLUP_SQL = f"""
WITH {_SALES_COUNTRY}
SELECT CAST(CASE grouping(region_name, country_name, month) WHEN 0 THEN 3 WHEN 2 THEN 2 WHEN 6 THEN 1 ELSE 0 END AS INTEGER) AS level,
       region_name, country_name, month, count(*) AS purchases, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM v)
GROUP BY GROUPING SETS ((region_name, country_name, month), (region_name, month), (month), ())
"""

LATEST_PRODUCT_AUDIENCE_SQL = f"""
WITH {_SALES},
  b AS (SELECT shopper_id, count(DISTINCT product_id) AS latest_products, max(ts) AS last_bought FROM s
        WHERE product_id IN (SELECT product_id FROM products WHERE released_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00')
          AND shopper_id IS NOT NULL GROUP BY 1)
SELECT sh.shopper_id, sh.full_name, sh.email, b.latest_products, b.last_bought FROM shoppers sh JOIN b USING (shopper_id)
"""

_PER_CAMPAIGN = f"""{_UNIQUE},
  pc AS (SELECT campaign_id,
           count(*) FILTER (WHERE lower(event_type) = 'view') AS views,
           count(*) FILTER (WHERE lower(event_type) = 'click') AS clicks,
           count(*) FILTER (WHERE lower(event_type) = 'purchase') AS purchases,
           sum(revenue) FILTER (WHERE lower(event_type) = 'purchase') AS revenue
         FROM u GROUP BY 1)"""

CAMPAIGN_CLICK_TOTALS_SQL = f"""
WITH {_PER_CAMPAIGN}
SELECT campaign_id, clicks, views, CAST(rank() OVER (ORDER BY clicks DESC) AS INTEGER) AS click_rank FROM pc
"""

CAMPAIGN_CONVERSION_FUNNEL_SQL = f"""
WITH {_PER_CAMPAIGN}
SELECT pc.campaign_id, c.advertiser_id, views, clicks, purchases, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN views > 0 THEN clicks / views END AS ctr,
       CASE WHEN clicks > 0 THEN purchases / clicks END AS conversion
FROM pc LEFT JOIN campaigns c USING (campaign_id)
"""

ARPU_BY_MONTH_SQL = f"""
WITH {_UNIQUE}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(coalesce(sum(revenue) FILTER (WHERE lower(event_type) = 'purchase'), 0) AS DECIMAL(18,2)) AS revenue,
       count(DISTINCT shopper_id) AS active_users,
       CASE WHEN count(DISTINCT shopper_id) > 0 THEN
         CAST(coalesce(sum(revenue) FILTER (WHERE lower(event_type) = 'purchase'), 0) AS DOUBLE) / count(DISTINCT shopper_id) END AS arpu
FROM u GROUP BY 1
"""

SHOPPER_LIFETIME_VALUE_SQL = f"""
WITH {_SALES}
SELECT shopper_id, count(*) AS purchases, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS lifetime_revenue,
       min(ts) AS first_purchase, max(ts) AS last_purchase
FROM s WHERE shopper_id IS NOT NULL GROUP BY 1
"""

TOP_CAMPAIGNS_BY_REVENUE_MONTHLY_SQL = f"""
WITH {_SALES},
  m AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, campaign_id,
               CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue, count(*) AS purchases FROM s GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, campaign_id) AS INTEGER) AS position,
       campaign_id, revenue, purchases
FROM m QUALIFY position <= 10
"""

AD_EVENTS_DEDUP_SQL = f"""
WITH {_UNIQUE}, n AS (SELECT event_id, count(*) AS deliveries FROM ad_events GROUP BY 1)
SELECT u.event_id, ts, received_at, shopper_id, campaign_id, event_type, product_id, revenue, deliveries,
       CAST(epoch(received_at) - epoch(ts) AS BIGINT) AS lateness_s
FROM u JOIN n USING (event_id)
"""

AD_EVENTS_LAKE_SQL = f"""
SELECT event_id, ts, received_at, shopper_id, campaign_id, event_type, product_id, revenue,
       CAST(timezone('UTC', ts) AS DATE) AS event_date
FROM ({AD_EVENTS_DEDUP_SQL})
"""

CAMPAIGN_HOURLY_CLICKS_SQL = f"""
WITH {_UNIQUE}
SELECT campaign_id, CAST(timezone('UTC', time_bucket(INTERVAL 1 HOUR, ts)) AS TIMESTAMP) AS window_start,
       CAST(timezone('UTC', time_bucket(INTERVAL 1 HOUR, ts)) AS TIMESTAMP) + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE lower(event_type) = 'click') AS clicks,
       count(*) FILTER (WHERE lower(event_type) = 'purchase') AS purchases,
       CAST(coalesce(sum(revenue) FILTER (WHERE lower(event_type) = 'purchase'), 0) AS DECIMAL(18,2)) AS revenue
FROM u WHERE lower(event_type) IN ('click', 'purchase') GROUP BY ALL
"""
