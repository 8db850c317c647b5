"""A stored ticket timeline that takes change rows as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.operators.joins import drop_stored_keys
from fieldmill.operators.keyed import path_exists
from fieldmill.plans.tickets import TIMELINE_COLUMNS, history_text, timeline
from fieldmill.session import cut_lineage
from fieldmill.sources.lake import in_partitions_of, read_lake, write_partitions


STORED_TIMELINE = "Tiket bigint, StatusTime timestamp, Timers double, Status string, `Group` string, Destination int, _merge int, _bucket int"


class TicketStore:
    """All change rows received so far, and the timeline of every ticket, in hash buckets of tickets.

    ``<root>/changes`` keeps the rows, known by their ``row_id`` (which stands for one row with one
    time), and ``<root>/timeline`` what follows from them. A merge adds its new rows, then the whole
    timelines of the tickets that have any; it opens only their buckets and rewrites nothing. Of a
    ticket's timelines the one of the latest merge counts. Every ``FOLD_EVERY`` merges the outdated ones
    are removed.

    Merges are numbered, and ``<root>/merges`` tells which have begun and ended. Timelines of a merge
    that died half-way never count; the next merge rebuilds its tickets. Merging a batch again changes
    nothing. One writer at a time, and always with the same number of ``buckets``.
    """

    FOLD_EVERY = 16

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, row_id: str = "_row_id"):
        self.spark, self.buckets, self.row_id = spark, buckets, row_id
        root = root.rstrip("/")
        self.changes_path, self.timeline_path, self.merges_path = f"{root}/changes", f"{root}/timeline", f"{root}/merges"

    def _bucketed(self, rows: DataFrame, ticket: str) -> DataFrame:
        return rows.withColumn("_bucket", F.pmod(F.xxhash64(ticket), F.lit(self.buckets)).cast("int"))

    def _merges(self) -> DataFrame:
        return self.spark.read.schema("merge int, ended boolean").parquet(self.merges_path)

    def _note(self, merge: int, ended: bool) -> None:
        note = self.spark.range(1).select(F.lit(merge).alias("merge"), F.lit(ended).alias("ended"))
        note.write.mode("append").parquet(self.merges_path)

    def _append(self, rows: DataFrame, path: str) -> None:
        """Add rows to their buckets from where they are: every task adds a file to each bucket it has
        rows of, which spares another shuffle of the batch."""
        rows.write.mode("append").partitionBy("_bucket").parquet(path)

    def merge(self, batch: DataFrame) -> None:
        """Take in a batch of change rows (row_id, objectid, restime, fieldname, fieldvalue)."""
        begun, complete = 0, 0
        if path_exists(self.spark, self.merges_path):
            begun, complete = self._merges().agg(F.max("merge"), F.coalesce(F.max(F.when(F.col("ended"), F.col("merge"))), F.lit(0))).first()
        number = begun + 1
        self._note(number, False)

        rows = self._bucketed(batch.select(self.row_id, "objectid", "restime", "fieldname", "fieldvalue"), "objectid")
        rows = rows.withColumn("_merge", F.lit(number))
        fresh = rows
        if path_exists(self.spark, self.changes_path):
            # Copies of a row have the same id, bucket and time, so only that part of the store is searched.
            # Where ids grow with the log it is empty, and the batch needs no join.
            found = rows.agg(
                F.collect_set("_bucket").alias("buckets"), F.min("restime").alias("low"), F.max("restime").alias("high"),
                F.min(self.row_id).alias("first"), F.max(self.row_id).alias("last"),
            ).first()
            same_time = F.col("restime").isNull() | F.col("restime").between(F.lit(found.low), F.lit(found.high))
            same_id = F.col(self.row_id).between(F.lit(found["first"]), F.lit(found["last"]))
            stored = read_lake(self.spark, self.changes_path, rows).filter(F.col("_bucket").isin(found.buckets) & same_time & same_id)
            if not stored.isEmpty():
                fresh = drop_stored_keys(rows, stored, ["_bucket", self.row_id])
        self._append(fresh, self.changes_path)

        changes = read_lake(self.spark, self.changes_path, rows).filter(F.col("objectid").isNotNull())
        if complete:  # else every ticket is new
            unseen = changes.filter(F.col("_merge") > complete)
            touched = in_partitions_of(unseen, "_bucket")  # at most ``buckets`` numbers
            # Most tickets of a batch are new or short-lived. Only those with a timeline need their earlier
            # rows; their list is stored first, so that Spark knows its size and can broadcast it.
            known = self._timelines().filter(touched).select(F.col("Tiket").alias("objectid")).distinct()
            again = cut_lineage(unseen.select("objectid").distinct().join(known, "objectid", "left_semi"), "known-tickets")
            earlier = changes.filter(touched & (F.col("_merge") <= complete)).join(again, "objectid", "left_semi")
            changes = unseen.unionByName(earlier)
        rebuilt = self._bucketed(timeline(changes), "Tiket").withColumn("_merge", F.lit(number))
        self._append(rebuilt, self.timeline_path)
        self._note(number, True)
        if number % self.FOLD_EVERY == 0:
            # The write replaces files this plan reads, so continue from a stored copy.
            write_partitions(cut_lineage(self._latest(), "latest-timelines"), self.timeline_path, "_bucket", "overwrite")

    def _timelines(self) -> DataFrame:
        return self.spark.read.schema(STORED_TIMELINE).parquet(self.timeline_path)

    def _latest(self) -> DataFrame:
        """Of every ticket the timeline that its last complete merge has written."""
        complete = self._merges().filter("ended").select(F.col("merge").alias("_merge"))
        stored = self._timelines().join(F.broadcast(complete), "_merge", "left_semi")
        merges = stored.groupBy("Tiket").agg(F.min("_merge").alias("_first"), F.max("_merge").alias("_last"))
        # Stored first, so that Spark knows the size of this list and can broadcast it.
        rebuilt = cut_lineage(merges.filter("_first < _last").select(F.col("Tiket").alias("_ticket"), "_last"), "rebuilt-tickets")
        return stored.join(rebuilt, (F.col("Tiket") == F.col("_ticket")) & (F.col("_merge") < F.col("_last")), "left_anti")

    def timeline(self) -> DataFrame:
        return self._latest().select(*TIMELINE_COLUMNS)

    def history(self, today: dt.date | str | None = None) -> DataFrame:
        """One history text per ticket. Texts are made on reading, since they show times of
        ``today`` in another form than earlier ones."""
        return history_text(self.timeline(), today)
