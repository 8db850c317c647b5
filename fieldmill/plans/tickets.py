"""Help-desk ticket history: from a field-change log to state timelines and history texts.

Input: an entity-attribute-value change log ``(objectid, restime, fieldname, fieldvalue)``
where ``restime`` is epoch seconds and ``fieldvalue`` the new value of ``fieldname``.
Field names are matched ignoring case (``Status`` and ``status`` are the same field).

Scale notes
-----------
* One ticket may hold a large share of all rows. Every per-ticket ordered computation goes
  through :func:`fieldmill.operators.scan.ordered_scan` with day blocks, so no task ever
  holds a whole ticket; per-ticket aggregates use partial (map-side) aggregation.
* The raw rows are shuffled once, by ``(objectid, day block)``; the per-second pivot, the
  in-block windows and the join with the block summary all reuse that partitioning.
* Long history texts are concatenated in two levels (per day block, then per ticket), so the
  sort behind the ordered concatenation is spread over blocks. The others are shuffled only once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmill.functions.text import recode
from fieldmill.functions.timefmt import display_time, epoch_to_time, seconds_to_hours
from fieldmill.operators.scan import Scan, ordered_scan

# Status abbreviations used in history texts: full Cyrillic status -> short code
# (registered, assigned, in progress, closed, investigating, resolved).
STATUS_CODES = {
    "Зарегистрирован": "З",
    "Назначен": "Н",
    "В работе": "ВР",
    "Закрыт": "ЗТ",
    "Исследование ситуации": "ИС",
    "Решен": "Р",
}
# Statuses after which a ticket counts as finished (closed, resolved).
FINISHED_STATUSES = ("Закрыт", "Решен")

STATUS_FIELD = "status"
GROUP_FIELD = "gname2"
PIVOT_FIELDS = ("status", "gname2", "priority", "assignee")

#: Day blocks bound the size of every window task, whatever one ticket's share of the log. Most tickets
#: have few of them, so that what is passed on between blocks stays much smaller than the log.
BLOCK_SECONDS = 86_400
#: Histories of more entries than this are joined block by block.
LONG_HISTORY = 10_000

TIMELINE_COLUMNS = ["Tiket", "StatusTime", "Timers", "Status", "Group", "Destination"]
HISTORY_ENTRY_SEPARATOR = ".\r\n"


def _field() -> Column:
    return F.lower(F.col("fieldname"))


def _block(seconds: Column) -> Column:
    # Never null: a nullable join key would make Spark add a null filter to one side only,
    # and the two identical shuffles of the ordered scan could no longer be shared.
    return F.coalesce(F.floor(seconds / F.lit(BLOCK_SECONDS)), F.lit(0).cast("bigint"))


# ---------------------------------------------------------------------------------------
# Cleaning and reshaping the raw log
# ---------------------------------------------------------------------------------------


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per distinct change row, with ``n`` = how many input rows it stands for.

    Nulls compare equal; case and white space count.
    """
    return log.groupBy("objectid", "restime", "fieldname", "fieldvalue").agg(F.count(F.lit(1)).alias("n"))


def change_pivot(log: DataFrame, fields: Sequence[str] = PIVOT_FIELDS) -> DataFrame:
    """One row per ticket and second with, per tracked field, its value and a changed flag.

    The value is the greatest non-null value of the field in that second (by code point).
    """
    fields = [f.lower() for f in fields]
    aggs = []
    for f in fields:
        is_f = _field() == F.lit(f)
        aggs.append(F.max(F.when(is_f, F.col("fieldvalue"))).alias(f"value_{f}"))
        aggs.append(F.max(is_f).alias(f"changed_{f}"))
    pivot = log.filter(_field().isin(fields)).groupBy("objectid", "restime").agg(*aggs)
    cols = [F.col("objectid"), epoch_to_time("restime").alias("change_time")]
    for f in fields:
        cols += [F.col(f"value_{f}"), F.col(f"changed_{f}")]
    return pivot.select(*cols)


def spine_join(log: DataFrame) -> DataFrame:
    """The multiplying left join of status rows and group rows onto the (ticket, second) spine.

    A second with two status values and two group values yields four rows; Destination is 1
    when a group row matched.
    """
    # Every second of the spine has a status or a group row, so a full join of the two sides holds the
    # whole spine. Seconds of no ticket, or tickets of no second, match nothing and stay without values.
    known = F.col("objectid").isNotNull() & F.col("restime").isNotNull()
    is_group = known & (_field() == GROUP_FIELD)
    tracked = log.filter(_field().isin(STATUS_FIELD, GROUP_FIELD))
    value = F.when(known, F.col("fieldvalue"))
    status = tracked.filter(~is_group).select("objectid", "restime", value.alias("Status")).distinct()
    group = tracked.filter(is_group).select("objectid", "restime", value.alias("Group")).distinct()
    joined = status.join(group.withColumn("Destination", F.lit(1)), ["objectid", "restime"], "full")
    return joined.select(F.col("objectid").alias("Tiket"), "restime", "Status", "Group", "Destination")


# ---------------------------------------------------------------------------------------
# Timeline
# ---------------------------------------------------------------------------------------


def _second_pivot(log: DataFrame, all_fields: bool = False) -> DataFrame:
    """Per (ticket, second): greatest status, greatest group, and whether a group row exists.

    Rows are shuffled once by (ticket, day block); everything downstream reuses it.
    """
    rows = log if all_fields else log.filter(_field().isin(STATUS_FIELD, GROUP_FIELD))
    rows = rows.select(
        "objectid",
        "restime",
        F.when(_field() == STATUS_FIELD, F.col("fieldvalue")).alias("_st"),
        F.when(_field() == GROUP_FIELD, F.col("fieldvalue")).alias("_gv"),
        (_field() == GROUP_FIELD).alias("_is_g"),
        _block(F.col("restime")).alias("_blk"),
    ).repartition("objectid", "_blk")
    return rows.groupBy("objectid", "_blk", "restime").agg(
        F.max("_st").alias("_st"), F.max("_gv").alias("_gv"), F.max("_is_g").alias("_has_g")
    )


def timeline_frame(log: DataFrame, extra: Sequence[Scan] = ()) -> DataFrame:
    """The timeline plus internal columns (``_blk``, ``_st``, ``_gv``, ``_has_g``, ``_next``).

    ``extra`` scans run in the same pass, so dependent reports need no second scan.
    """
    pivot = _second_pivot(log)
    scans = [
        Scan.last("Status", "_st"),
        Scan.last("_group_seen", "_gv"),
        Scan.first("_first_has_g", "_has_g"),
        Scan.next("_next", "restime"),
        *extra,
    ]
    scanned = ordered_scan(pivot, ["objectid"], ["restime"], scans, block=["_blk"])
    # The first row seeds Group with '' when it carries no group change; later non-null
    # group values replace the seed.
    seed = F.when(~F.col("_first_has_g"), F.lit(""))
    return scanned.withColumns(
        {
            "Tiket": F.col("objectid"),
            "StatusTime": epoch_to_time("restime"),
            "Timers": F.coalesce(seconds_to_hours(F.col("_next") - F.col("restime"), 4), F.lit(0.0)),
            "Group": F.coalesce(F.col("_group_seen"), seed),
            "Destination": F.when(F.col("_has_g"), F.lit(1)).cast("int"),
        }
    )


def timeline(log: DataFrame) -> DataFrame:
    """One state row per ticket and change second.

    Status and Group are carried forward within the ticket; Timers is the number of hours
    until the ticket's next row (0 on its last row), rounded half up to 4 places.
    """
    return timeline_frame(log).select(*TIMELINE_COLUMNS)


def history_entries(tl: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """One formatted entry per timeline row: ``<time>, <code> -> <group>``."""
    code = recode(F.col("Status"), STATUS_CODES, unknown="null")
    inner = F.concat_ws(" -> ", code, F.col("Group"))
    entry = F.concat(display_time(F.col("StatusTime"), today), F.lit(", "), inner)
    return tl.select("Tiket", "StatusTime", entry.alias("entry"))


def _ordered_concat(entries: DataFrame, key: str, order: str, text: str, sep: str) -> DataFrame:
    """Concatenate ``text`` per ``key`` in ``order``; keys of more than ``LONG_HISTORY`` rows in two levels
    (day block, then key)."""
    joined = lambda part, by: F.expr(f"listagg({part}, '{_sql_escape(sep)}') WITHIN GROUP (ORDER BY {by})")
    # At most one key per LONG_HISTORY rows, so the list is small.
    long = F.broadcast(entries.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > LONG_HISTORY).select(key))
    whole = entries.join(long, key, "left_anti").groupBy(key).agg(joined(text, order).alias("_text"))
    blocked = entries.join(long, key, "left_semi").withColumn("_blk", _block(F.unix_seconds(F.col(order))))
    per_block = blocked.groupBy(key, "_blk").agg(joined(text, order).alias("_part"))
    return whole.unionByName(per_block.groupBy(key).agg(joined("_part", "_blk").alias("_text")))


def _sql_escape(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'").replace("\r", "\\r").replace("\n", "\\n")


def history_text(tl: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """One history text per ticket: entries in time order, joined with '.\\r\\n', ending in '.'."""
    joined = _ordered_concat(history_entries(tl, today), "Tiket", "StatusTime", "entry", HISTORY_ENTRY_SEPARATOR)
    return joined.select("Tiket", F.concat(F.col("_text"), F.lit(".")).alias("history"))


def all_fields_timeline(log: DataFrame) -> DataFrame:
    """The database-style timeline: every field's change makes an entry.

    Status is the latest non-null status so far, else ''; Group the latest non-null group so
    far, else ''. No Destination and no durations.
    """
    pivot = _second_pivot(log, all_fields=True)
    scans = [Scan.last("_status_seen", "_st"), Scan.last("_group_seen", "_gv")]
    scanned = ordered_scan(pivot, ["objectid"], ["restime"], scans, block=["_blk"])
    return scanned.select(
        F.col("objectid").alias("Tiket"),
        epoch_to_time("restime").alias("StatusTime"),
        F.coalesce(F.col("_status_seen"), F.lit("")).alias("Status"),
        F.coalesce(F.col("_group_seen"), F.lit("")).alias("Group"),
    )


def history_all_fields(tl_all: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """History text of the all-fields timeline: `` <time>, <code> -> <group>. `` joined by CRLF.

    Unknown statuses pass through unchanged.
    """
    code = recode(F.col("Status"), STATUS_CODES, unknown="keep")
    entry = F.concat(
        F.lit(" "), display_time(F.col("StatusTime"), today), F.lit(", "), code, F.lit(" -> "), F.col("Group"), F.lit(". ")
    )
    entries = tl_all.select("Tiket", "StatusTime", entry.alias("entry"))
    joined = _ordered_concat(entries, "Tiket", "StatusTime", "entry", "\r\n")
    return joined.select("Tiket", F.col("_text").alias("history"))


# ---------------------------------------------------------------------------------------
# Reports over the timeline
# ---------------------------------------------------------------------------------------


def _unrounded_hours(tl: DataFrame) -> Column:
    return F.coalesce(F.col("_next") - F.col("restime"), F.lit(0))


def status_durations(log: DataFrame) -> DataFrame:
    """Total hours per ticket and Status (null Status included), summed unrounded."""
    tl = timeline_frame(log)
    return tl.groupBy("Tiket", "Status").agg(
        seconds_to_hours(F.sum(_unrounded_hours(tl)), 4).alias("hours"), F.count(F.lit(1)).alias("entries")
    )


def group_durations(log: DataFrame) -> DataFrame:
    """Total hours per ticket and Group ('' and null kept apart), summed unrounded."""
    tl = timeline_frame(log)
    return tl.groupBy("Tiket", "Group").agg(
        seconds_to_hours(F.sum(_unrounded_hours(tl)), 4).alias("hours"), F.count(F.lit(1)).alias("entries")
    )


def duration_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours per (ticket, Status), per Status."""
    tl = timeline_frame(log).filter(F.col("Status").isNotNull())
    per_ticket = tl.groupBy("Tiket", "Status").agg(seconds_to_hours(F.sum(_unrounded_hours(tl)), None).alias("h"))
    return per_ticket.groupBy("Status").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("h", 0.5, accuracy).alias("p50"),
        F.percentile_approx("h", 0.9, accuracy).alias("p90"),
    )


def _last_row_state(tl: DataFrame) -> Column:
    return F.max(F.struct("StatusTime", "Status", "Group"))


def current_state(log: DataFrame) -> DataFrame:
    """Latest Status and Group of every ticket, with first and last change and row count."""
    tl = timeline_frame(log)
    agg = tl.groupBy("Tiket").agg(
        _last_row_state(tl).alias("_last"),
        F.min("StatusTime").alias("opened_at"),
        F.count(F.lit(1)).alias("changes"),
    )
    return agg.select(
        "Tiket",
        F.col("_last.Status").alias("Status"),
        F.col("_last.Group").alias("Group"),
        "opened_at",
        F.col("_last.StatusTime").alias("last_change"),
        "changes",
    )


def state_as_of(log: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Status and Group of every ticket as they stood at ``at`` (UTC).

    Later changes cannot influence earlier carried values, so they are filtered out at the
    scan (the filter reaches the Parquet reader).
    """
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    cutoff = int(at.timestamp())
    tl = timeline_frame(log.filter(F.col("restime") <= F.lit(cutoff)))
    agg = tl.groupBy("Tiket").agg(_last_row_state(tl).alias("_last"))
    return agg.select(
        "Tiket", F.col("_last.Status").alias("Status"), F.col("_last.Group").alias("Group"),
        F.col("_last.StatusTime").alias("since"),
    )


def reopen_counts(log: DataFrame) -> DataFrame:
    """How often each ticket left a finished status for another status."""
    tl = timeline_frame(log, extra=[Scan.last("_prev_status", "_st", inclusive=False)])
    finished = F.col("_prev_status").isin(*FINISHED_STATUSES)
    is_reopen = F.col("Status").isNotNull() & (F.col("Status") != F.col("_prev_status")) & finished
    agg = tl.groupBy("Tiket").agg(
        F.count_if(F.coalesce(is_reopen, F.lit(False))).alias("reopens"), _last_row_state(tl).alias("_last")
    )
    return agg.select(
        "Tiket", "reopens", F.coalesce(F.col("_last.Status").isin(*FINISHED_STATUSES), F.lit(False)).alias("closed_now")
    )


def group_handoffs(log: DataFrame, by_day: bool = False) -> DataFrame:
    """Hand-offs between responsible groups: (from_group, to_group, handoffs, tickets).

    With ``by_day`` the counts are per UTC day of the hand-off (a leading ``day`` column),
    which shows when queues move work.
    """
    prev_group = Scan.last("_prev_group", F.when(F.col("_gv") != "", F.col("_gv")), inclusive=False)
    tl = timeline_frame(log, extra=[prev_group])
    moves = tl.filter(
        F.col("Group").isNotNull() & (F.col("Group") != "") & F.col("_prev_group").isNotNull()
        & (F.col("Group") != F.col("_prev_group"))
    )
    day = [F.to_date("StatusTime").alias("day")] if by_day else []
    return moves.groupBy(*day, F.col("_prev_group").alias("from_group"), F.col("Group").alias("to_group")).agg(
        F.count(F.lit(1)).alias("handoffs"), F.count_distinct("Tiket").alias("tickets")
    )


def open_backlog_daily(log: DataFrame) -> DataFrame:
    """Tickets open at the end of every day, and tickets opened that day.

    Each timeline row with an open status covers the day ends from its own date up to the
    day before its next row's date. One pass over the timeline turns rows into +1/-1 changes
    per day; a running sum over the (calendar-sized) day table gives the backlog.
    """
    tl = timeline_frame(log, [Scan.prev("_before", F.lit(1))])
    is_open = (~F.coalesce(F.col("Status").isin(*FINISHED_STATUSES), F.lit(False))).cast("int")
    begins = F.struct(F.to_date("StatusTime").alias("day"), is_open.alias("change"), F.col("_before").isNull().cast("int").alias("opened"))
    ends = F.struct(F.to_date(epoch_to_time("_next")).alias("day"), (-is_open).alias("change"), F.lit(0).alias("opened"))
    days = (
        tl.select(F.inline(F.array(begins, ends))).filter("day is not null")
        .groupBy("day").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    )
    # The day table has at most one row per calendar day in the log's span: its size is bounded
    # by the calendar, not by the data volume, so one ordered window over it is cheap.
    w = Window.orderBy("day")
    totals = days.select("day", "opened", F.sum("change").over(w).alias("open_tickets"), F.lead("day").over(w).alias("next_day"))
    last = F.coalesce(F.date_sub("next_day", 1), F.col("day"))  # days without changes keep the total
    return totals.select(F.explode(F.sequence("day", last)).alias("on"), "day", "open_tickets", "opened").select(
        F.col("on").alias("day"),
        F.col("open_tickets").cast("bigint"),
        F.when(F.col("on") == F.col("day"), F.col("opened")).otherwise(0).cast("bigint").alias("opened"),
    )


def quality_report(log: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Per folded field name: rows, repeats, nulls, same-second conflicts, unknown statuses
    and rows that arrived after a later change of the same ticket.

    ``file_order`` names the columns that give the stored row order (for a Parquet scan:
    the file path and ``_metadata.row_index``).
    """
    file_order = list(file_order)
    field = _field().alias("field")
    exact = log.groupBy("objectid", "restime", "fieldname", "fieldvalue").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("fieldvalue").isin(*STATUS_CODES.keys())
    counts = exact.groupBy(_field().alias("field")).agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("repeated"),
        F.sum(F.when(F.col("fieldvalue").isNull(), F.col("n")).otherwise(0)).alias("null_values"),
        F.sum(
            F.when((_field() == STATUS_FIELD) & F.col("fieldvalue").isNotNull() & ~known, F.col("n")).otherwise(0)
        ).alias("unknown_values"),
    )
    conflicts = (
        log.filter(F.col("fieldvalue").isNotNull())
        .select(field, "objectid", "restime", "fieldvalue")
        .distinct()
        .groupBy("field", "objectid", "restime")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("field")
        .agg(F.count_if(F.col("k") >= 2).alias("conflicts"))
    )
    position_block = [*file_order[:-1], "_pos_blk"]
    positioned = log.withColumn(
        "_pos_blk", F.coalesce(F.floor(F.col(file_order[-1]) / F.lit(1 << 16)), F.lit(0).cast("bigint"))
    )
    scanned = ordered_scan(
        positioned, ["objectid"], file_order, [Scan.max_before("_max_before", "restime")], block=position_block
    )
    late = scanned.groupBy(field).agg(
        F.count_if(F.coalesce(F.col("restime") < F.col("_max_before"), F.lit(False))).alias("out_of_order")
    )
    report = counts.join(conflicts, "field", "left").join(late, "field", "left")
    return report.select(
        "field",
        F.col("rows").cast("bigint"),
        F.col("repeated").cast("bigint"),
        F.col("null_values").cast("bigint"),
        F.coalesce("conflicts", F.lit(0)).cast("bigint").alias("conflicts"),
        F.col("unknown_values").cast("bigint"),
        F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"),
    )


# ---------------------------------------------------------------------------------------
# Jobs that write tables
# ---------------------------------------------------------------------------------------


def stage(df: DataFrame, path: str) -> DataFrame:
    """Store an intermediate layer as Parquet (replacing it) and continue from the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_history_job(
    spark: SparkSession, log: DataFrame, out_root: str, today: dt.date | str | None = None
) -> DataFrame:
    """The whole ticket job: stage the raw log, write the timeline, write the histories.

    Tables (each replaced): ``<out_root>/raw_log``, ``<out_root>/timeline``,
    ``<out_root>/history``. Returns the stored history table.
    """
    raw = stage(log.select("objectid", "restime", "fieldname", "fieldvalue"), f"{out_root}/raw_log")
    tl = stage(timeline(raw), f"{out_root}/timeline")
    return stage(history_text(tl, today), f"{out_root}/history")


def run_all_fields_history_job(
    spark: SparkSession, log: DataFrame, out_root: str, today: dt.date | str | None = None
) -> DataFrame:
    """The database-style variant: write the all-field timeline and the history table."""
    tl = stage(all_fields_timeline(log), f"{out_root}/timeline_all_fields")
    return stage(history_all_fields(tl, today), f"{out_root}/history_all_fields")


# ---------------------------------------------------------------------------------------
# Entry points: (spark, folder of input tables) -> result DataFrame
# ---------------------------------------------------------------------------------------

#: Instant used by the scheduled "state as of" report unless a caller passes another one.
DEFAULT_AS_OF = "2024-01-01 00:00:00"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    from fieldmill.session import ensure_utc, read_table

    ensure_utc(spark)
    return read_table(spark, folder, "ticket_changes")


def ticket_log_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_log(_log(spark, folder))


def ticket_change_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return change_pivot(_log(spark, folder))


def ticket_spine_join(spark: SparkSession, folder: str) -> DataFrame:
    return spine_join(_log(spark, folder))


def ticket_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build the timeline and write it as a table, replacing its previous contents."""
    from fieldmill.session import work_dir

    return stage(timeline(_log(spark, folder)), f"{work_dir(spark, 'tickets')}/timeline")


def ticket_history_text(spark: SparkSession, folder: str, today: dt.date | str | None = None) -> DataFrame:
    from fieldmill.session import work_dir

    return run_history_job(spark, _log(spark, folder), work_dir(spark, "tickets"), today)


def ticket_history_all_fields(spark: SparkSession, folder: str, today: dt.date | str | None = None) -> DataFrame:
    from fieldmill.session import work_dir

    return run_all_fields_history_job(spark, _log(spark, folder), work_dir(spark, "tickets"), today)


def ticket_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    return status_durations(_log(spark, folder))


def ticket_group_durations(spark: SparkSession, folder: str) -> DataFrame:
    return group_durations(_log(spark, folder))


def ticket_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return current_state(_log(spark, folder))


def ticket_state_as_of(spark: SparkSession, folder: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    return state_as_of(_log(spark, folder), at)


def ticket_reopen_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reopen_counts(_log(spark, folder))


def group_handoff_counts(spark: SparkSession, folder: str) -> DataFrame:
    return group_handoffs(_log(spark, folder))


def ticket_group_handoffs_daily(spark: SparkSession, folder: str) -> DataFrame:
    return group_handoffs(_log(spark, folder), by_day=True)


def ticket_open_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    return open_backlog_daily(_log(spark, folder))


def ticket_log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile; stored row order comes from the Parquet file path and row index."""
    log = _log(spark, folder).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row_index"))
    # One number per row instead of its file's path: the path would be sorted with every row.
    paths = sorted(r[0] for r in log.select("_file").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(paths)), "_number bigint, _file string")
    position = F.shiftleft("_number", 40) + F.col("_row_index")
    placed = log.join(F.broadcast(numbers), "_file").withColumn("_position", position)
    return quality_report(placed.drop("_file", "_number", "_row_index"), ["_position"])


def ticket_duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return duration_quantiles(_log(spark, folder))


def stage_log_in_database(
    spark: SparkSession,
    log: DataFrame,
    url: str,
    table: str = "ticket_log",
    partitions: int | None = None,
    split: str = "ranges",
) -> DataFrame:
    """Replace ``table`` with the change log, then read it back in parallel.

    ``split="ranges"`` reads ranges of objectid; ``split="remainders"`` reads remainders of
    restime, which spreads one very busy ticket over all partitions.
    """
    from fieldmill.sources.jdbc import jdbc_overwrite, jdbc_read_by_remainder, jdbc_read_partitioned

    jdbc_overwrite(log.select("objectid", "restime", "fieldname", "fieldvalue"), url, table)
    n = partitions or spark.sparkContext.defaultParallelism
    if split == "remainders":
        return jdbc_read_by_remainder(spark, url, table, "restime", n)
    return jdbc_read_partitioned(spark, url, table, "objectid", n)


def ticket_log_jdbc_stage(spark: SparkSession, folder: str, url: str) -> DataFrame:
    """Stage the change log in the database at ``url`` and read it back in parallel."""
    return stage_log_in_database(spark, _log(spark, folder), url)
