"""Reports without a fixed SQL statement: error bounds, laws, and plan checks."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fieldmill.plans import marts, players, staff, tickets, tickets_sql
from fieldmill.session import read_table

from oracle import duck_rows, normalise


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_quality_report_matches_sql_over_stored_order(spark, folder):
    path = os.path.join(folder, "ticket_changes.parquet")
    sql = f"""
    WITH t AS (SELECT *, file_row_number AS pos FROM read_parquet('{path}', file_row_number = true)),
      e AS (SELECT objectid, restime, fieldname, fieldvalue, count(*) AS n FROM t GROUP BY ALL),
      c AS (SELECT lower(fieldname) AS field, sum(n) AS rows, sum(n - 1) AS repeated,
                   sum(n) FILTER (WHERE fieldvalue IS NULL) AS nulls,
                   sum(n) FILTER (WHERE lower(fieldname) = 'status' AND fieldvalue IS NOT NULL AND fieldvalue NOT IN
                     ('Зарегистрирован', 'Назначен', 'В работе', 'Закрыт', 'Исследование ситуации', 'Решен')) AS unknown
            FROM e GROUP BY 1),
      k AS (SELECT field, count(*) FILTER (WHERE d >= 2) AS conflicts FROM
              (SELECT lower(fieldname) AS field, objectid, restime, count(DISTINCT fieldvalue) AS d FROM t
               WHERE fieldvalue IS NOT NULL GROUP BY ALL) GROUP BY 1),
      o AS (SELECT lower(fieldname) AS field, count(*) FILTER (WHERE restime < m) AS late FROM
              (SELECT *, max(restime) OVER (PARTITION BY objectid ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM t)
            GROUP BY 1)
    SELECT c.field, rows, repeated, coalesce(nulls, 0), coalesce(conflicts, 0), coalesce(unknown, 0), coalesce(late, 0)
    FROM c LEFT JOIN k USING (field) LEFT JOIN o USING (field)
    """
    expected = duckdb.sql(sql).fetchall()
    got = tickets.ticket_log_quality_report(spark, folder).collect()
    assert normalise(got) == normalise(expected)


def test_duration_quantiles_within_one_percent_of_rank(spark, folder):
    _, exact = duck_rows(tickets_sql.TICKET_DURATION_QUANTILES_EXACT_SQL, folder)
    values_sql = tickets_sql.TICKET_DURATION_QUANTILES_EXACT_SQL.replace(
        "SELECT Status, count(*) AS tickets, quantile_disc(h, 0.5) AS p50, quantile_disc(h, 0.9) AS p90\nFROM v GROUP BY Status",
        "SELECT Status, list(h ORDER BY h) AS hs FROM v GROUP BY Status",
    )
    _, lists = duck_rows(values_sql, folder)
    sorted_values = dict(lists)
    got = {r.Status: r for r in tickets.ticket_duration_quantiles_approx(spark, folder).collect()}
    assert set(got) == {r[0] for r in exact}
    for status, n, _, _ in exact:
        hs = sorted_values[status]
        assert got[status].tickets == n
        for q, value in ((0.5, got[status].p50), (0.9, got[status].p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, h in enumerate(hs) if abs(h - value) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approximate_distinct_counts_within_bounds(spark, folder):
    events = read_table(spark, folder, "ad_events")
    exact = {
        r[0]: r[1]
        for r in marts.unique_events(events).groupBy("campaign_id").agg(F.count_distinct("shopper_id")).collect()
    }
    for r in marts.campaign_distinct_shoppers_approx(events).collect():
        n = exact[r.campaign_id]
        assert abs(r.shoppers_approx - n) <= 0.05 * n + 2
    monthly = {r.month: r.active_users for r in marts.arpu_by_month(events).collect()}
    for r in marts.monthly_active_shoppers_approx(events).collect():
        n = monthly[r.month]
        assert abs(r.active_users_approx - n) <= 0.02 * n + 2


def test_3nf_relations_join_back_to_filled_rows(spark, folder):
    rows = read_table(spark, folder, "staff_rows")
    rel = staff.normalize(rows, staff.RELATIONS_3NF)
    joined = (
        rel["link"].join(rel["employee"], "Employee_ID").join(rel["job"], "Job_Code").join(rel["city"], "City_code")
    )
    cols = ["Employee_ID", "Name", "Job_Code", "Job", "City_code", "Home_city"]
    filled = staff.fill_down(rows).filter(F.col("Employee_ID").isNotNull()).select(*cols).distinct()
    # Every filled row is recovered; a broken dependency in the data can only add rows.
    assert filled.subtract(joined.select(*cols)).count() == 0


def test_cleaning_is_idempotent(spark, folder):
    raw = read_table(spark, folder, "players")
    once = players.dedup_casefold(players.complete_rows(raw))
    twice = players.dedup_casefold(players.complete_rows(once))
    assert normalise(once.collect()) == normalise(twice.collect())


def test_unrounded_hours_sum_to_ticket_span(spark, folder):
    log = read_table(spark, folder, "ticket_changes")
    tl = tickets.timeline_frame(log)
    per = tl.groupBy("Tiket").agg(
        F.sum(F.coalesce(F.col("_next") - F.col("restime"), F.lit(0))).alias("s"),
        (F.max("restime") - F.min("restime")).alias("span"),
    )
    assert per.filter(F.col("s") != F.col("span")).count() == 0


def test_timeline_independent_of_partitioning(spark, folder):
    log = read_table(spark, folder, "ticket_changes")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = tickets.timeline(log).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = tickets.timeline(log.repartition(7)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert normalise(one) == normalise(many)


@pytest.mark.parametrize(
    "build",
    [
        lambda s, f: tickets.timeline(read_table(s, f, "ticket_changes")),
        lambda s, f: tickets.history_text(tickets.timeline(read_table(s, f, "ticket_changes")), "2024-01-01"),
        lambda s, f: marts.advertiser_rollups(
            read_table(s, f, "advertisers"), read_table(s, f, "campaigns"), read_table(s, f, "ad_events")
        ),
        lambda s, f: players.missing_profile(read_table(s, f, "players")),
    ],
)
def test_no_python_in_plans(spark, folder, build):
    plan = build(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda s, f: tickets.timeline(read_table(s, f, "ticket_changes")),
        lambda s, f: tickets.history_text(tickets.timeline(read_table(s, f, "ticket_changes")), "2024-01-01"),
        lambda s, f: tickets.quality_report(
            read_table(s, f, "ticket_changes").select(
                "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row_index")
            ),
            ["_file", "_row_index"],
        ),
        lambda s, f: staff.fill_down(read_table(s, f, "staff_rows")),
        lambda s, f: marts.top_campaigns_by_revenue_monthly(read_table(s, f, "ad_events")),
    ],
)
def test_no_single_partition_window_over_rows(spark, folder, build):
    """Per-key windows only: no step gathers a whole input into one partition."""
    plan = build(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_distinct_shoppers_keep_no_full_sketch_for_small_campaigns(spark, capsys):
    schema = "event_id long, received_at timestamp, ts timestamp, shopper_id long, campaign_id long, event_type string, product_id long, revenue decimal(18,2)"
    rows = [(i, None, None, i % 7 or None, i % 3, "view", None, None) for i in range(60)]
    found = marts.campaign_distinct_shoppers_approx(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == [(c, 20, 6) for c in range(3)]
    found.explain("simple")
    assert "ObjectHashAggregate" in capsys.readouterr().out  # buffers of their own size, sorted if many
