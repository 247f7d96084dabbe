"""Arrival notices read as a stream: de-duplication, hourly counts and watermarked windows.

``dedupe_notices`` keeps each notice once however often it is redelivered, in any order. Every
batch reduces its deliveries to one row per event id and looks up what earlier batches know of
those ids only. Its changes are published in one step, and a replayed batch that is published
changes nothing (``tidemark.sources.batch_store``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.arrivals import delay_seconds
from tidemark.operators.lookups import utc_hour
from tidemark.session import configure, materialize
from tidemark.sources.batch_store import BatchStore

FIRST_SCHEMA = ("event_id string, bucket string, name string, generation bigint, size_bytes bigint, "
                "content_type string, time_created timestamp, first_delivered_at timestamp")
FACTS = ("bucket", "name", "generation", "size_bytes", "content_type", "time_created", "first_delivered_at")


def dedupe_notices(spark: SparkSession, notices: DataFrame, work: str) -> BatchStore:
    """Run the de-duplicating stream over every notice available now; returns its published batches.

    A batch adds a row to ``first`` for every notice that is new, or was delivered earlier than known so
    far, and to ``hours`` how much each hour's counts change by that.
    """
    configure(spark)
    store = BatchStore(spark, work)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.published():
            return
        now = batch.groupBy("event_id").agg(*[
            F.min("delivered_at" if c == "first_delivered_at" else c).alias(c) for c in FACTS])
        seen = store.read("first")
        known = (now.select("event_id", F.lit(None).cast("timestamp").alias("known_at")).limit(0) if seen is None else
                 seen.join(now.select("event_id"), "event_id", "left_semi")
                 .groupBy("event_id").agg(F.min("first_delivered_at").alias("known_at")))
        changed = now.join(known, "event_id", "left").where("known_at IS NULL OR first_delivered_at < known_at")
        changed = materialize(changed, f"{work}/batches/{batch_id}")
        store.write("first", batch_id, changed.drop("known_at"))

        new = F.col("known_at").isNull()

        def late(moment: str):
            return F.coalesce((delay_seconds(F.col(moment), F.col("time_created")) > 3600).cast("long"), F.lit(0))

        store.write("hours", batch_id, changed.groupBy(utc_hour(F.col("time_created")).alias("hour")).agg(
            F.sum(new.cast("long")).alias("notices"), F.sum(F.when(new, F.col("size_bytes"))).alias("bytes"),
            F.sum(late("first_delivered_at") - late("known_at")).alias("late")))
        store.publish(batch_id)

    q = (notices.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store


def first_notices(store: BatchStore) -> DataFrame:
    """One row per notice with its first delivery, also when that was read after a later one."""
    found = store.read("first")
    if found is None:
        return store.spark.createDataFrame([], FIRST_SCHEMA)
    return found.groupBy("event_id").agg(*[F.min(c).alias(c) for c in FACTS])


def hourly_arrivals(store: BatchStore) -> DataFrame:
    """Per UTC hour of object creation: notices, bytes, and notices first delivered over an hour late.

    Sums the changes of all published batches, each of which counts once, whatever is replayed.
    """
    found = store.read("hours")
    if found is None:
        return store.spark.createDataFrame([], "hour timestamp, notices bigint, bytes bigint, late bigint")
    return found.groupBy("hour").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("notices", "bytes", "late")])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER" in str(e):
            return None
        raise


def windowed_arrivals(spark: SparkSession, notices: DataFrame, work: str, lateness: str = "6 hours") -> DataFrame:
    """Hourly notice counts by creation time, each hour emitted once the watermark passes it.

    The watermark trails the latest creation time seen by ``lateness``; a notice created
    before the watermark is dropped, and repeated deliveries of a notice within the
    watermark count once. Output: window_start, window_end, notices, bytes.
    """
    configure(spark)
    counted = (notices.withWatermark("time_created", lateness)
               .dropDuplicatesWithinWatermark(["event_id"])
               .groupBy(F.window("time_created", "1 hour"))
               .agg(F.count("*").alias("notices"), F.sum("size_bytes").cast("bigint").alias("bytes")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     "notices", "bytes").write.mode("overwrite").parquet(f"{work}/windows/batch={batch_id}")

    q = (counted.writeStream.outputMode("append").foreachBatch(publish)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    found = _read_or_none(spark, f"{work}/windows")
    if found is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, notices bigint, bytes bigint")
    return found.drop("batch")
