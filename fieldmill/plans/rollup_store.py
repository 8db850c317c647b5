"""Stored advertiser counters that take new campaigns and sales as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmill.operators.joins import drop_stored_keys
from fieldmill.plans.marts import MONEY, attach_rollups, sales, sales_per_campaign
from fieldmill.session import cut_lineage
from fieldmill.sources.lake import in_partitions_of, write_partitions


class RollupStore:
    """Number of campaigns and total sales of every advertiser, kept as totals and a log of changes.

    A refresh writes one small table of what it adds to each advertiser; the stored totals stay as they
    are. Reading adds the log to the totals. Once the log holds more than ``fold_after`` refreshes it is
    folded into the totals, which rewrites only the hash buckets of advertisers that changed.

    Folders under ``root``: ``campaigns`` and ``sales`` record what has arrived, by the version of the
    refresh; ``changes`` holds the log, ``totals`` the buckets, and ``folded`` a marker for the version
    up to which the log is part of them. Rows are recorded before they are counted, and each row of the
    totals knows its version: a refresh or a fold that dies is completed by the next refresh, and
    nothing counts twice. Campaigns and sales count once by their id. A sale of an unknown campaign waits
    for it, and an advertiser may be listed after its campaigns. One writer at a time, always with the
    same number of ``buckets``.
    """

    SCHEMAS = {
        "campaigns": "campaign_id bigint, advertiser_id bigint, _version int",
        "sales": f"event_id bigint, campaign_id bigint, revenue {MONEY}, _version int, _waiting boolean",
        "changes": f"advertiser_id bigint, num_campaigns bigint, total_sales {MONEY}, _version int",
        "totals": f"advertiser_id bigint, num_campaigns bigint, total_sales {MONEY}, _version int, _bucket int",
    }

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, fold_after: int = 16):
        self.spark, self.root, self.buckets, self.fold_after = spark, root.rstrip("/"), buckets, fold_after

    def _folder(self, name: str):
        """A folder of the store as a Hadoop path, and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read(self, name: str) -> DataFrame:
        path, files = self._folder(name)
        if not files.exists(path):
            return self.spark.createDataFrame([], self.SCHEMAS[name])
        return self.spark.read.schema(self.SCHEMAS[name]).parquet(f"{self.root}/{name}")

    def _versions(self, name: str) -> list[int]:
        """Versions that have a folder, 0 included."""
        path, files = self._folder(name)
        found = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return [0, *(int(f.split("=")[1]) for f in found if f.startswith("_version="))]

    def _logged(self) -> list[int]:
        """Versions of the log's entries that were written to the end, 0 included."""
        files = self._folder("changes")[1]
        return [v for v in self._versions("changes") if not v or files.exists(self._folder(f"changes/_version={v}/_SUCCESS")[0])]

    def refresh(self, campaigns: DataFrame, events: DataFrame) -> None:
        """Take in campaigns and events; those taken in before change nothing."""
        version = 1 + max(v for name in ("campaigns", "sales", "changes") for v in self._versions(name))
        self._record(campaigns, events, version)
        self._log_changes(version)
        if len(self._unfolded()) > self.fold_after:
            self.fold()

    def _record(self, campaigns: DataFrame, events: DataFrame, version: int) -> None:
        fresh = drop_stored_keys(campaigns.select("campaign_id", "advertiser_id").dropDuplicates(["campaign_id"]), self._read("campaigns"), ["campaign_id"])
        self._append(fresh, "campaigns", version, [])
        known = self._read("campaigns").select("campaign_id", F.lit(False).alias("_waiting"))
        fresh = drop_stored_keys(sales(events, ["campaign_id", "revenue"]), self._read("sales"), ["event_id"])
        fresh = fresh.join(known, "campaign_id", "left").withColumn("_waiting", F.coalesce("_waiting", F.col("campaign_id").isNotNull()))
        self._append(fresh.select("event_id", "campaign_id", "revenue", "_waiting"), "sales", version, ["_waiting"])

    def _append(self, rows: DataFrame, name: str, version: int, parts: list[str]) -> None:
        """Store rows under their version; no rows leave no folder."""
        rows.withColumn("_version", F.lit(version)).write.mode("append").partitionBy("_version", *parts).parquet(f"{self.root}/{name}")

    def _log_changes(self, version: int) -> None:
        """Log what the rows recorded since the last entry add to each advertiser."""
        counted = max(self._logged())
        if max(*self._versions("campaigns"), *self._versions("sales"), 0) <= counted:
            return
        owners = self._read("campaigns").filter("advertiser_id is not null")
        arrived = owners.filter(F.col("_version") > counted)
        sold = self._read("sales")
        # Sales are summed by campaign before the join, so that a busy campaign is a single row there.
        of_known = sales_per_campaign(sold.filter(~F.col("_waiting") & (F.col("_version") > counted))).join(owners, "campaign_id")
        of_arrived = sales_per_campaign(sold.filter("_waiting")).join(arrived, "campaign_id")
        changes = (
            arrived.select("advertiser_id", F.lit(1).alias("n"), F.lit(None).cast(MONEY).alias("revenue"))
            .unionByName(of_known.unionByName(of_arrived).select("advertiser_id", F.lit(0).alias("n"), "revenue"))
            .groupBy("advertiser_id").agg(F.sum("n").alias("num_campaigns"), F.sum("revenue").cast(MONEY).alias("total_sales"))
        )
        # An entry that a refresh left unfinished has a lower version and is never read.
        changes.write.parquet(f"{self.root}/changes/_version={version}")

    def _unfolded(self) -> list[int]:
        path, files = self._folder("folded")
        folded = max((int(s.getPath().getName()) for s in files.listStatus(path)), default=0) if files.exists(path) else 0
        return [v for v in self._logged() if v > folded]

    def _news(self) -> DataFrame:
        """Logged changes that an advertiser's stored total lacks."""
        log = self._read("changes").filter(F.col("_version").isin(self._unfolded()))
        stored = self._read("totals").select("advertiser_id", F.col("_version").alias("_stored"))
        return log.join(stored, "advertiser_id", "left").filter("_stored is null or _version > _stored").drop("_stored")

    @staticmethod
    def _add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("advertiser_id").agg(F.sum("num_campaigns").alias("num_campaigns"), F.sum("total_sales").cast(MONEY).alias("total_sales"))

    def fold(self) -> None:
        """Add the log to the totals of the advertisers in it."""
        latest = max(self._unfolded(), default=None)
        if latest is None:
            return
        news = self._news().withColumn("_bucket", F.pmod(F.xxhash64("advertiser_id"), F.lit(self.buckets)).cast("int"))
        news = cut_lineage(news, "counter-changes")
        touched = in_partitions_of(news, "_bucket")  # at most ``buckets`` numbers
        stored = self._read("totals").filter(touched)
        totals = stored.unionByName(news).groupBy("_bucket", "advertiser_id").agg(
            F.sum("num_campaigns").alias("num_campaigns"), F.sum("total_sales").cast(MONEY).alias("total_sales"), F.lit(latest).alias("_version")
        )
        # The write replaces files this plan reads, so continue from a stored copy.
        write_partitions(cut_lineage(totals, "counter-totals"), f"{self.root}/totals", "_bucket", "overwrite")
        path, files = self._folder(f"folded/{latest}")
        files.create(path, True).close()

    def counters(self, advertisers: DataFrame) -> DataFrame:
        """All ``advertisers`` with their number of campaigns and total sales."""
        totals = self._add_up(self._read("totals").drop("_bucket").unionByName(self._news()))
        return attach_rollups(advertisers, totals.select("advertiser_id", "num_campaigns"), totals.select("advertiser_id", "total_sales"))
