"""Resumable review collection as a Structured Streaming job.

The feed (files of scraped review blocks, arriving in arrival order per
device) is read with ``readStream`` and a fixed schema.  Each micro-batch
runs the admission rules of :mod:`quarry.operators.admission` as ordinary
DataFrame jobs inside ``foreachBatch``, with the rows admitted so far as
state:

* ``admitted/batch=<id>``: admitted rows of each micro-batch (Parquet),
* ``csv/device=<device>/batch=<id>``: the same rows as CSV with header
  ``date,rating,period,content``; everything below ``csv/device=<device>`` is
  that device's CSV,
* ``broken/batch=<id>``: broken-block counts per device and reason,
* ``seen/batch=<id>``: for the deduplication stream, first arrivals emitted.

Every output of batch ``id`` is written with ``overwrite`` to its own folder,
so a batch replayed after a failure replaces its own output instead of
adding to it, and the source offsets in the checkpoint make a restart read
only new files.  Together this gives exactly-once results across restarts.
All folders live below a root on shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import admission
from quarry.sources.files import write_csv


@dataclass
class FeedLayout:
    """Folder layout of one collection run below ``root``."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def admitted(self) -> str:
        return f"{self.root}/admitted"

    @property
    def csv(self) -> str:
        return f"{self.root}/csv"

    @property
    def broken(self) -> str:
        return f"{self.root}/broken"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"


ADMITTED_SCHEMA = ("device string, arrival_seq bigint, review_date date, rating double, "
                   "period string, content string, slot int, batch long")
SEEN_SCHEMA = ("device string, review_date date, content string, arrival_seq bigint, "
               "rating double, batch long, bucket int")
# Kept review keys are spread over this many hash buckets, so a micro-batch
# reads back only the buckets its own keys fall into.
SEEN_BUCKETS = 64


def feed_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the review-block files below ``source_dir`` (optionally only names matching ``glob``).

    Deliveries may sit in sub-folders of ``source_dir``; each new file is read once.
    """
    reader = spark.readStream.schema(admission.REVIEW_BLOCK_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (an empty frame before the first)."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.filter(F.col("batch") < batch_id)


def admit_micro_batch(batch: DataFrame, batch_id: int, layout: FeedLayout, quota: int,
                      periods, classes) -> None:
    """Admission for one micro-batch, against the rows admitted by earlier batches."""
    spark = batch.sparkSession
    parsed = admission.parse_blocks(batch, classes).persist()
    try:
        admission.broken_counts(parsed).write.mode("overwrite").parquet(
            f"{layout.broken}/batch={batch_id}")
        before = _earlier(spark, layout.admitted, ADMITTED_SCHEMA, batch_id)
        used = before.groupBy("device", "period").agg(F.count(F.lit(1)).alias("used"))
        candidates = admission.with_period(admission.first_arrivals(admission.parsed_only(parsed)),
                                           periods).filter(F.col("period").isNotNull())
        fresh = candidates.join(before.select("device", "review_date", "content"),
                                ["device", "review_date", "content"], "left_anti")
        admitted = admission.admit(fresh, quota, used).select(*admission.ADMITTED_COLUMNS, "slot")
        target = f"{layout.admitted}/batch={batch_id}"
        admitted.write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target)
        rows = written.select("device", F.date_format("review_date", "yyyy-MM-dd").alias("date"),
                              "rating", "period", "content")
        # Devices are few (one output folder each), so their names may reach the driver.
        for (device,) in written.select("device").distinct().collect():
            write_csv(rows.filter(F.col("device") == device).drop("device"),
                      f"{layout.csv}/device={device}/batch={batch_id}", header=True)
    finally:
        parsed.unpersist()


def collect_reviews(spark: SparkSession, source_dir: str, root: str, glob: str | None = None,
                    quota: int = admission.QUOTA, periods=admission.PERIODS,
                    classes: dict[str, str] | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the collection stream over every file present, then return all admitted rows.

    Uses ``trigger(availableNow=True)``: the stream processes what the feed
    holds and stops.  Calling it again with the same ``root`` resumes from the
    saved offsets and admits only new rows within the remaining quota.
    """
    layout = FeedLayout(root.rstrip("/"))
    stream = feed_stream(spark, source_dir, glob, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: admit_micro_batch(df, bid, layout, quota, periods, classes))
             .option("checkpointLocation", layout.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return admitted_rows(spark, layout)


def admitted_rows(spark: SparkSession, layout: FeedLayout) -> DataFrame:
    """All rows admitted so far by the run stored at ``layout``."""
    return _earlier(spark, layout.admitted, ADMITTED_SCHEMA, 1 << 62).select(*admission.ADMITTED_COLUMNS)


def _key_bucket(buckets: int):
    return F.pmod(F.xxhash64("device", "review_date", "content"), F.lit(buckets)).cast("int")


def dedup_micro_batch(batch: DataFrame, batch_id: int, layout: FeedLayout, classes,
                      buckets: int = SEEN_BUCKETS) -> None:
    """First arrival per ``(device, review_date, content)`` for one micro-batch.

    Keys kept by earlier batches are stored per hash bucket; only the buckets
    of this batch's keys are read back (partition pruning), so a small
    micro-batch does not scan the whole history.
    """
    spark = batch.sparkSession
    firsts = (admission.first_arrivals(admission.parsed_only(admission.parse_blocks(batch, classes)))
              .withColumn("bucket", _key_bucket(buckets))
              .persist())
    try:
        # At most ``buckets`` small numbers reach the driver.
        touched = [r[0] for r in firsts.select("bucket").distinct().collect()]
        before = _earlier(spark, layout.seen, SEEN_SCHEMA, batch_id).filter(F.col("bucket").isin(touched))
        # A copy with an earlier arrival than the kept one is stored too; reading takes the earliest.
        keys = ["device", "review_date", "content", "bucket"]
        kept = before.groupBy(*keys).agg(F.min("arrival_seq").alias("kept_seq"))
        fresh = firsts.join(kept, keys, "left").where("kept_seq is null or arrival_seq < kept_seq")
        # Rebalancing joins small buckets in one writer and splits large ones over several.
        (fresh.select("device", "review_date", "content", "arrival_seq", "rating", "bucket")
         .hint("rebalance", "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{layout.seen}/batch={batch_id}"))
    finally:
        firsts.unpersist()


def dedup_reviews(spark: SparkSession, source_dir: str, root: str, glob: str | None = None,
                  classes: dict[str, str] | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed keeping the first arrival of each review per device; return the kept rows."""
    layout = FeedLayout(root.rstrip("/"))
    stream = feed_stream(spark, source_dir, glob, max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: dedup_micro_batch(df, bid, layout, classes))
             .option("checkpointLocation", f"{layout.checkpoint}-dedup")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    seen = _earlier(spark, layout.seen, SEEN_SCHEMA, 1 << 62)
    first = F.min_by(F.struct("arrival_seq", "rating"), "arrival_seq").alias("first")
    return seen.groupBy("device", "review_date", "content").agg(first).select(
        "device", "review_date", "content", "first.*")


def progress_micro_batch(batch: DataFrame, batch_id: int, layout: FeedLayout) -> None:
    """Write the running per-group counts (complete output mode) of one trigger."""
    batch.write.mode("overwrite").parquet(f"{layout.progress}/latest")


def admission_progress(spark: SparkSession, layout: FeedLayout, devices: DataFrame,
                       quota: int = admission.QUOTA, periods=admission.PERIODS) -> DataFrame:
    """Stream the admitted rows and keep running counts per ``(device, period)``.

    Returns one row per device in ``devices`` and per period, with zero for
    pairs with nothing admitted, and whether each quota is met.
    """
    admitted = spark.readStream.schema(ADMITTED_SCHEMA).parquet(layout.admitted)
    counts = admitted.groupBy("device", "period").agg(F.max("slot").cast("long").alias("admitted"))
    query = (counts.writeStream.outputMode("complete")
             .foreachBatch(lambda df, bid: progress_micro_batch(df, bid, layout))
             .option("checkpointLocation", f"{layout.checkpoint}-progress")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    try:
        final = spark.read.parquet(f"{layout.progress}/latest")
    except AnalysisException as missing:  # nothing admitted yet
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        final = spark.createDataFrame([], "device string, period string, admitted long")
    labels = F.array(*[F.lit(p[0]) for p in periods])
    grid = devices.select("device").distinct().select("device", F.explode(labels).alias("period"))
    out = grid.join(final, ["device", "period"], "left").withColumn(
        "admitted", F.coalesce(F.col("admitted"), F.lit(0)).cast("long"))
    return out.select("device", "period", "admitted", (F.col("admitted") >= quota).alias("quota_met"))
