"""The daily batch: the ticket history job, then the loan totals job, each with retries.

Schedule it with any scheduler at 06:00, for example a crontab line::

    0 6 * * *  python -m fieldmill.plans.daily --input /data/raw --output /data/marts

Each step is retried up to ``retries`` extra times; a step that still fails stops the run
(the loan job never runs on top of a failed ticket job). Every step replaces its own output
tables, so a retry or a rerun of the same day leaves no duplicates.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldmill.plans import loans, tickets
from fieldmill.session import ensure_utc, read_table

RUN_LOG_SCHEMA = "step string, attempts int, status string, output_rows bigint, seconds double, error string"


def _with_retries(step: Callable[[], DataFrame], retries: int, wait_seconds: float) -> tuple[int, DataFrame | None, str | None]:
    error = None
    for attempt in range(1, retries + 2):
        try:
            return attempt, step(), None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if attempt <= retries:
                time.sleep(wait_seconds)
    return retries + 1, None, error


def run_daily(
    spark: SparkSession,
    folder: str,
    out_root: str,
    today: dt.date | str | None = None,
    retries: int = 2,
    wait_seconds: float = 5.0,
) -> DataFrame:
    """Run the chain and return its run log: one row per step."""
    ensure_utc(spark)

    def ticket_step() -> DataFrame:
        log = read_table(spark, folder, "ticket_changes")
        return tickets.run_history_job(spark, log, f"{out_root}/tickets", today)

    def loan_step() -> DataFrame:
        totals = loans.typed_totals(loans.scenario_totals(read_table(spark, folder, "loan_schedules")))
        totals.write.mode("overwrite").parquet(f"{out_root}/loans/scenario_totals")
        return spark.read.parquet(f"{out_root}/loans/scenario_totals")

    rows = []
    for name, step in (("ticket_history", ticket_step), ("loan_totals", loan_step)):
        start = time.perf_counter()
        attempts, result, error = _with_retries(step, retries, wait_seconds)
        seconds = round(time.perf_counter() - start, 3)
        if result is None:
            rows.append((name, attempts, "failed", None, seconds, error))
            break
        rows.append((name, attempts, "succeeded", result.count(), seconds, None))
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def daily_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    from fieldmill.session import work_dir

    return run_daily(spark, folder, work_dir(spark, "daily"))


def main(argv: list[str] | None = None) -> int:
    """Run the chain from the command line; the exit code is 1 if a step failed."""
    parser = argparse.ArgumentParser(description="Daily ticket history and loan totals run")
    parser.add_argument("--input", required=True, help="folder with ticket_changes and loan_schedules")
    parser.add_argument("--output", required=True, help="folder for the output tables")
    parser.add_argument("--today", default=None, help="run date (yyyy-mm-dd); default: today, UTC")
    parser.add_argument("--retries", type=int, default=2)
    args = parser.parse_args(argv)
    from fieldmill.session import build_session

    spark = build_session("fieldmill-daily")
    log = run_daily(spark, args.input, args.output, args.today, args.retries).collect()
    for row in log:
        print(row)
    return int(any(row["status"] == "failed" for row in log))


if __name__ == "__main__":
    sys.exit(main())
