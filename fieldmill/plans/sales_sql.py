"""Reference SQL (DuckDB dialect) for the sales analyses, over views named like the tables."""

_EVENTS = """u AS (SELECT DISTINCT ON (event_id) * FROM ad_events
  ORDER BY event_id, received_at, ts NULLS FIRST, shopper_id NULLS FIRST, campaign_id NULLS FIRST, event_type NULLS FIRST,
           product_id NULLS FIRST, revenue NULLS FIRST)"""

PURCHASE_LAST_CLICK_SQL = f"""
WITH {_EVENTS},
  best AS (SELECT p.event_id, max(struct_pack(ts := c.ts, id := c.event_id, campaign := c.campaign_id)) AS c
           FROM u p JOIN u c ON p.shopper_id = c.shopper_id AND c.ts <= p.ts
           WHERE lower(p.event_type) = 'purchase' AND lower(c.event_type) = 'click' GROUP BY 1)
SELECT event_id, ts, shopper_id, campaign_id, revenue, c.id AS click_event_id, c.campaign AS click_campaign_id,
       (epoch_us(ts) - epoch_us(c.ts)) / 3600000000.0 AS hours_since_click
FROM u LEFT JOIN best USING (event_id) WHERE lower(event_type) = 'purchase'
"""

SHOPPER_COHORT_RETENTION_SQL = f"""
WITH {_EVENTS},
  e AS (SELECT shopper_id, CAST(date_trunc('month', ts) AS DATE) AS m, CASE WHEN lower(event_type) = 'purchase' THEN revenue END AS r
        FROM u WHERE shopper_id IS NOT NULL),
  c AS (SELECT shopper_id, min(m) AS cohort FROM e GROUP BY 1),
  s AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1),
  g AS (SELECT cohort, n, CAST(unnest(generate_series(cohort, (SELECT max(m) FROM e), INTERVAL 1 MONTH)) AS DATE) AS m FROM s),
  a AS (SELECT cohort, m, count(DISTINCT shopper_id) AS n, sum(r) AS r FROM e JOIN c USING (shopper_id) GROUP BY 1, 2)
SELECT g.cohort AS cohort_month, CAST(date_diff('month', g.cohort, g.m) AS INT) AS months_after, g.n AS cohort_size,
       coalesce(a.n, 0) AS active_shoppers, coalesce(a.n, 0) / g.n AS retention, CAST(coalesce(a.r, 0) AS DECIMAL(18,2)) AS revenue
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.m = g.m
"""

SALES_STAR_SCHEMA_SQL = f"""
WITH {_EVENTS}
SELECT event_id, CAST(strftime(ts, '%Y%m%d') AS INT) AS date_key, coalesce(s.shopper_id, -1) AS shopper_id,
       coalesce(k.country_code, 'ZZ') AS country_code, coalesce(c.campaign_id, -1) AS campaign_id,
       coalesce(a.advertiser_id, -1) AS advertiser_id, coalesce(p.product_id, -1) AS product_id, revenue
FROM u LEFT JOIN shoppers s ON s.shopper_id = u.shopper_id LEFT JOIN countries k ON k.country_code = upper(trim(s.country_code))
  LEFT JOIN campaigns c ON c.campaign_id = u.campaign_id LEFT JOIN advertisers a ON a.advertiser_id = c.advertiser_id
  LEFT JOIN products p ON p.product_id = u.product_id
WHERE lower(event_type) = 'purchase'
"""
