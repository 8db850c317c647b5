"""Reference SQL (DuckDB dialect) for the ticket reports, over a view ``ticket_changes``.

Each statement states the result of the matching function in :mod:`fieldmill.plans.tickets`
with plain window functions; tests run both and compare. ``today`` is the run date (UTC).
"""

_PIVOT = """
  p AS (
    SELECT objectid, restime,
           max(fieldvalue) FILTER (WHERE lower(fieldname) = 'status') AS st,
           max(fieldvalue) FILTER (WHERE lower(fieldname) = 'gname2') AS gv,
           bool_or(lower(fieldname) = 'gname2') AS has_g
    FROM ticket_changes
    WHERE lower(fieldname) IN ('status', 'gname2')
    GROUP BY objectid, restime
  ),
  s AS (
    SELECT *,
           last_value(st IGNORE NULLS) OVER w AS status_c,
           last_value(gv IGNORE NULLS) OVER w AS group_c,
           first_value(has_g) OVER w AS first_has_g,
           lead(restime) OVER (PARTITION BY objectid ORDER BY restime) AS nxt
    FROM p
    WINDOW w AS (PARTITION BY objectid ORDER BY restime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ),
  tl AS (
    SELECT objectid AS Tiket, restime, nxt, make_timestamp(restime * 1000000) AS StatusTime,
           round(coalesce((nxt - restime) / 3600.0::DOUBLE, 0), 4) AS Timers,
           status_c AS Status,
           coalesce(group_c, CASE WHEN NOT first_has_g THEN '' END) AS "Group",
           CASE WHEN has_g THEN 1 END AS Destination,
           st, gv
    FROM s
  )
"""

TICKET_TIMELINE_SQL = f"""
WITH {_PIVOT}
SELECT Tiket, StatusTime, Timers, Status, "Group", Destination FROM tl
"""

_CODE = """CASE {0}
  WHEN 'Зарегистрирован' THEN 'З' WHEN 'Назначен' THEN 'Н' WHEN 'В работе' THEN 'ВР'
  WHEN 'Закрыт' THEN 'ЗТ' WHEN 'Исследование ситуации' THEN 'ИС' WHEN 'Решен' THEN 'Р'
  {1} END"""

_TIME_TEXT = """CASE WHEN CAST(StatusTime AS DATE) = CAST(timezone('UTC', now()) AS DATE)
  THEN strftime(StatusTime, '%Y-%m-%d %H:%M:%S') ELSE strftime(StatusTime, '%d-%m-%Y %H:%M') END"""

TICKET_HISTORY_TEXT_SQL = f"""
WITH {_PIVOT},
  e AS (
    SELECT Tiket, StatusTime,
           {_TIME_TEXT} || ', ' || concat_ws(' -> ', {_CODE.format('Status', '')}, "Group") AS entry
    FROM tl
  )
SELECT Tiket, string_agg(entry, '.' || chr(13) || chr(10) ORDER BY StatusTime) || '.' AS history
FROM e GROUP BY Tiket
"""

TICKET_HISTORY_ALL_FIELDS_SQL = f"""
WITH p AS (
    SELECT objectid, restime,
           max(fieldvalue) FILTER (WHERE lower(fieldname) = 'status') AS st,
           max(fieldvalue) FILTER (WHERE lower(fieldname) = 'gname2') AS gv
    FROM ticket_changes GROUP BY objectid, restime
  ),
  s AS (
    SELECT objectid AS Tiket, make_timestamp(restime * 1000000) AS StatusTime,
           coalesce(last_value(st IGNORE NULLS) OVER w, '') AS Status,
           coalesce(last_value(gv IGNORE NULLS) OVER w, '') AS "Group"
    FROM p
    WINDOW w AS (PARTITION BY objectid ORDER BY restime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ),
  e AS (
    SELECT Tiket, StatusTime,
           ' ' || {_TIME_TEXT} || ', ' || {_CODE.format('Status', 'ELSE Status')} || ' -> ' || "Group" || '. ' AS entry
    FROM s
  )
SELECT Tiket, string_agg(entry, chr(13) || chr(10) ORDER BY StatusTime) AS history
FROM e GROUP BY Tiket
"""

TICKET_LOG_DISTINCT_SQL = """
SELECT objectid, restime, fieldname, fieldvalue, count(*) AS n
FROM ticket_changes GROUP BY ALL
"""

TICKET_CHANGE_PIVOT_SQL = """
SELECT objectid, make_timestamp(restime * 1000000) AS change_time,
       max(fieldvalue) FILTER (WHERE lower(fieldname) = 'status') AS value_status,
       bool_or(lower(fieldname) = 'status') AS changed_status,
       max(fieldvalue) FILTER (WHERE lower(fieldname) = 'gname2') AS value_gname2,
       bool_or(lower(fieldname) = 'gname2') AS changed_gname2,
       max(fieldvalue) FILTER (WHERE lower(fieldname) = 'priority') AS value_priority,
       bool_or(lower(fieldname) = 'priority') AS changed_priority,
       max(fieldvalue) FILTER (WHERE lower(fieldname) = 'assignee') AS value_assignee,
       bool_or(lower(fieldname) = 'assignee') AS changed_assignee
FROM ticket_changes
WHERE lower(fieldname) IN ('status', 'gname2', 'priority', 'assignee')
GROUP BY objectid, restime
"""

TICKET_SPINE_JOIN_SQL = """
WITH t AS (SELECT * FROM ticket_changes WHERE lower(fieldname) IN ('status', 'gname2')),
  spine AS (SELECT DISTINCT objectid, restime FROM t),
  st AS (SELECT DISTINCT objectid, restime, fieldvalue FROM t WHERE lower(fieldname) = 'status'),
  gr AS (SELECT DISTINCT objectid, restime, fieldvalue FROM t WHERE lower(fieldname) = 'gname2')
SELECT DISTINCT spine.objectid AS Tiket, spine.restime, st.fieldvalue AS Status, gr.fieldvalue AS "Group",
       CASE WHEN gr.objectid IS NOT NULL THEN 1 END AS Destination
FROM spine
LEFT JOIN st ON st.objectid = spine.objectid AND st.restime = spine.restime
LEFT JOIN gr ON gr.objectid = spine.objectid AND gr.restime = spine.restime
"""

TICKET_STATUS_DURATIONS_SQL = f"""
WITH {_PIVOT}
SELECT Tiket, Status, round(sum(coalesce(nxt - restime, 0)) / 3600.0::DOUBLE, 4) AS hours, count(*) AS entries
FROM tl GROUP BY Tiket, Status
"""

TICKET_GROUP_DURATIONS_SQL = f"""
WITH {_PIVOT}
SELECT Tiket, "Group", round(sum(coalesce(nxt - restime, 0)) / 3600.0::DOUBLE, 4) AS hours, count(*) AS entries
FROM tl GROUP BY Tiket, "Group"
"""

TICKET_CURRENT_STATE_SQL = f"""
WITH {_PIVOT}
SELECT Tiket, arg_max(Status, restime) AS Status, arg_max("Group", restime) AS "Group",
       min(StatusTime) AS opened_at, max(StatusTime) AS last_change, count(*) AS changes
FROM tl GROUP BY Tiket
"""

TICKET_STATE_AS_OF_SQL = f"""
WITH {_PIVOT}
SELECT Tiket, arg_max(Status, restime) AS Status, arg_max("Group", restime) AS "Group", max(StatusTime) AS since
FROM tl WHERE StatusTime <= TIMESTAMP '2024-01-01 00:00:00' GROUP BY Tiket
"""

TICKET_REOPEN_COUNTS_SQL = f"""
WITH {_PIVOT},
  r AS (SELECT *, lag(Status) OVER (PARTITION BY Tiket ORDER BY restime) AS prev FROM tl)
SELECT Tiket,
       count(*) FILTER (WHERE Status IS NOT NULL AND Status <> prev AND prev IN ('Закрыт', 'Решен')) AS reopens,
       coalesce(arg_max(Status, restime) IN ('Закрыт', 'Решен'), false) AS closed_now
FROM r GROUP BY Tiket
"""

GROUP_HANDOFF_COUNTS_SQL = f"""
WITH {_PIVOT},
  r AS (
    SELECT *, last_value(CASE WHEN "Group" <> '' THEN "Group" END IGNORE NULLS) OVER (
      PARTITION BY Tiket ORDER BY restime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM tl
  )
SELECT prev AS from_group, "Group" AS to_group, count(*) AS handoffs, count(DISTINCT Tiket) AS tickets
FROM r WHERE "Group" IS NOT NULL AND "Group" <> '' AND prev IS NOT NULL AND "Group" <> prev
GROUP BY ALL
"""

TICKET_GROUP_HANDOFFS_DAILY_SQL = f"""
WITH {_PIVOT},
  r AS (
    SELECT *, last_value(CASE WHEN "Group" <> '' THEN "Group" END IGNORE NULLS) OVER (
      PARTITION BY Tiket ORDER BY restime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM tl
  )
SELECT CAST(StatusTime AS DATE) AS day, prev AS from_group, "Group" AS to_group,
       count(*) AS handoffs, count(DISTINCT Tiket) AS tickets
FROM r WHERE "Group" IS NOT NULL AND "Group" <> '' AND prev IS NOT NULL AND "Group" <> prev
GROUP BY ALL
"""

TICKET_OPEN_BACKLOG_DAILY_SQL = f"""
WITH {_PIVOT},
  days AS (
    SELECT CAST(unnest(generate_series(min(StatusTime)::DATE, max(StatusTime)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
    FROM tl
  ),
  firsts AS (SELECT Tiket, min(StatusTime)::DATE AS d FROM tl GROUP BY Tiket),
  at_end AS (
    SELECT days.day, tl.Tiket, arg_max(tl.Status, tl.restime) AS st, count(*) AS k
    FROM days JOIN tl ON tl.StatusTime <= days.day + INTERVAL '23:59:59'
    GROUP BY days.day, tl.Tiket
  )
SELECT day,
       (SELECT count(*) FROM at_end a WHERE a.day = days.day AND (a.st IS NULL OR a.st NOT IN ('Закрыт', 'Решен'))) AS open_tickets,
       (SELECT count(*) FROM firsts f WHERE f.d = days.day) AS opened
FROM days
"""

TICKET_DURATION_QUANTILES_EXACT_SQL = f"""
WITH {_PIVOT},
  v AS (SELECT Tiket, Status, sum(coalesce(nxt - restime, 0)) / 3600.0::DOUBLE AS h FROM tl
        WHERE Status IS NOT NULL GROUP BY Tiket, Status)
SELECT Status, count(*) AS tickets, quantile_disc(h, 0.5) AS p50, quantile_disc(h, 0.9) AS p90
FROM v GROUP BY Status
"""
