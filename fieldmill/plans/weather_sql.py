"""Reference SQL (DuckDB dialect) for the weather reports, over a view ``weather_responses``."""

# The copy kept per response id: the one that landed first, then the other columns, nulls first.
_COPY_ORDER = "landed_at NULLS FIRST, service NULLS FIRST, city NULLS FIRST, fetched_at NULLS FIRST, payload NULLS FIRST"

_PARSED = """
  o AS (
    SELECT response_id, service AS Service, city AS City, landed_at,
      CASE WHEN service = 'OpenWeather' AND json_valid(payload)
                AND json_type(payload, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN round(CAST(json_extract(payload, '$.main.temp') AS DOUBLE) - 273.15, 2)
           WHEN service = 'Yandex' AND json_valid(payload)
                AND json_type(payload, '$.fact.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(json_extract(payload, '$.fact.temp') AS DOUBLE) END AS Temperature,
      CASE WHEN service = 'OpenWeather' AND json_valid(payload)
                AND json_type(payload, '$.dt') IN ('BIGINT', 'UBIGINT')
             THEN make_timestamp(CAST(json_extract(payload, '$.dt') AS BIGINT) * 1000000)
           ELSE CAST(timezone('UTC', fetched_at) AS TIMESTAMP) END AS Date_time,
      row_number() OVER (PARTITION BY response_id ORDER BY """ + _COPY_ORDER + """) AS copy_rank
    FROM weather_responses
  )"""

WEATHER_OBSERVATIONS_SQL = f"""
WITH {_PARSED}
SELECT response_id, Service, City, Date_time, Temperature, Temperature IS NOT NULL AS usable
FROM o WHERE copy_rank = 1
"""

WEATHER_ROUTE_SQL = f"""
WITH {_PARSED}
SELECT response_id, Service, City, Date_time, Temperature,
  CASE WHEN trunc(Temperature) >= 15 THEN 'warm' WHEN trunc(Temperature) < 15 THEN 'cold' END AS route
FROM o WHERE copy_rank = 1
"""

_READINGS = f"""{_PARSED},
  r AS (SELECT Service, City, Date_time, arg_min(Temperature, (landed_at, response_id)) AS Temperature,
               arg_min(response_id, (landed_at, response_id)) AS response_id
        FROM o WHERE Temperature IS NOT NULL GROUP BY ALL)"""

WEATHER_DAILY_CITY_STATS_SQL = f"""
WITH {_READINGS}
SELECT City, Service, CAST(Date_time AS DATE) AS day, count(*) AS readings, min(Temperature) AS min_temp,
       max(Temperature) AS max_temp, avg(Temperature) AS avg_temp
FROM r GROUP BY ALL
"""

WEATHER_PROVIDER_WIDE_SQL = f"""
WITH {_READINGS}
SELECT City, date_trunc('hour', Date_time) AS hour,
       avg(Temperature) FILTER (WHERE Service = 'Yandex') AS yandex,
       avg(Temperature) FILTER (WHERE Service = 'OpenWeather') AS open_weather
FROM r GROUP BY ALL
"""

WEATHER_PROVIDER_GAP_SQL = f"""
WITH w AS ({WEATHER_PROVIDER_WIDE_SQL})
SELECT City, CAST(date_trunc('month', hour) AS DATE) AS month, count(*) AS hours,
       avg(open_weather - yandex) AS mean_diff, avg(abs(open_weather - yandex)) AS mean_abs_diff
FROM w WHERE yandex IS NOT NULL AND open_weather IS NOT NULL GROUP BY ALL
"""

WEATHER_POLL_GAPS_SQL = """
WITH p AS (SELECT DISTINCT service, city, fetched_at FROM weather_responses),
  g AS (SELECT service, city, lag(fetched_at) OVER (PARTITION BY service, city ORDER BY fetched_at) AS gap_start,
               fetched_at AS gap_end FROM p)
SELECT service, city, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS hours
FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 6
"""

WEATHER_MESSAGES_SQL = f"""
WITH {_PARSED},
  u AS (SELECT * FROM o WHERE copy_rank = 1 AND Temperature IS NOT NULL),
  l AS (SELECT City, Service, arg_max(Temperature, (Date_time, response_id)) AS t, max(Date_time) AS d FROM u GROUP BY ALL),
  c AS (SELECT City,
          max(CAST(t AS VARCHAR)) FILTER (WHERE Service = 'Yandex') AS y,
          max(strftime(d, '%Y-%m-%d %H:%M:%S')) FILTER (WHERE Service = 'Yandex') AS yt,
          max(CAST(t AS VARCHAR)) FILTER (WHERE Service = 'OpenWeather') AS ow,
          max(strftime(d, '%Y-%m-%d %H:%M:%S')) FILTER (WHERE Service = 'OpenWeather') AS ot
        FROM l GROUP BY City)
SELECT City, 'Weather in ' || City || ' ' || chr(10) || 'Yandex: ' || coalesce(y, 'no data') || ' degrees at '
  || coalesce(yt, 'no data') || chr(10) || 'Open weather: ' || coalesce(ow, 'no data') || ' degrees at '
  || coalesce(ot, 'no data') AS message
FROM c
"""

WEATHER_STREAM_DEDUP_SQL = f"""
WITH {_READINGS}
SELECT Service, City, Date_time, Temperature, response_id FROM r
"""

WEATHER_STREAM_HOURLY_AVG_SQL = f"""
WITH {_READINGS}
SELECT City, Service, time_bucket(INTERVAL 1 HOUR, Date_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, Date_time) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(Temperature) AS avg_temp, min(Temperature) AS min_temp, max(Temperature) AS max_temp
FROM r GROUP BY ALL
"""

WEATHER_STREAM_ROUTE_SQL = f"""
SELECT response_id, Service, City, Date_time, Temperature, coalesce(route, 'quarantine') AS route
FROM ({WEATHER_ROUTE_SQL})
"""

WEATHER_ROUTE_DAILY_COUNTS_SQL = f"""
SELECT City, CAST(Date_time AS DATE) AS day, coalesce(route, 'quarantine') AS route, count(*) AS observations
FROM ({WEATHER_ROUTE_SQL}) GROUP BY ALL
"""

WEATHER_LOAD_LEDGER_SQL = """
WITH r AS (SELECT *, date_trunc('day', landed_at - INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND) + INTERVAL 30 HOUR AS loaded_at
           FROM weather_responses),
  o AS (SELECT r.service, r.city, r.loaded_at, p.t AS temperature, p.d AS date_time FROM r, LATERAL (
          SELECT CASE WHEN json_valid(payload) AND service = 'OpenWeather' THEN TRY_CAST(json_extract(payload, '$.main.temp') AS DOUBLE)
                      WHEN json_valid(payload) AND service = 'Yandex' THEN TRY_CAST(json_extract(payload, '$.fact.temp') AS DOUBLE) END AS t,
                 CASE WHEN json_valid(payload) AND service = 'OpenWeather'
                      THEN coalesce(make_timestamp(TRY_CAST(json_extract(payload, '$.dt') AS BIGINT) * 1000000), CAST(fetched_at AS TIMESTAMP))
                      ELSE CAST(fetched_at AS TIMESTAMP) END AS d) p),
  k AS (SELECT service, city, date_time, min(loaded_at) AS loaded_at FROM o WHERE temperature IS NOT NULL GROUP BY 1, 2, 3),
  s AS (SELECT loaded_at, count(*) AS n FROM k GROUP BY 1),
  c AS (SELECT loaded_at, count(*) AS n, count(*) FILTER (WHERE temperature IS NULL) AS bad FROM o GROUP BY 1),
  d AS (SELECT unnest(generate_series((SELECT min(loaded_at) FROM c), (SELECT max(loaded_at) FROM c), INTERVAL 1 DAY)) AS loaded_at)
SELECT d.loaded_at, coalesce(c.n, 0) AS deliveries, coalesce(s.n, 0) AS stored,
       coalesce(c.n - coalesce(s.n, 0) - c.bad, 0) AS skipped, coalesce(c.bad, 0) AS unusable
FROM d LEFT JOIN c USING (loaded_at) LEFT JOIN s USING (loaded_at)
"""
