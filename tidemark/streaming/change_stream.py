"""Change requests applied as a stream, restartable, with the result of the ordered replay.

Requests may arrive in any order across micro-batches. Every batch keeps one copy of each
new seq (dropping seqs stored by earlier batches, so a request captured twice or redelivered
after a restart is applied once) under its own ``batch=N`` folder, then recomputes the table
from the base table and every request received so far with the set-based replay
(``tidemark.operators.change_log.replay``), and publishes it as a new table version with the
refused requests beside it. A late request with a smaller seq than ones already applied is
therefore placed where its seq puts it, and no request is dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import change_log as C
from tidemark.session import configure
from tidemark.sources.table_store import TableStore

REQUEST_SCHEMA = ("seq bigint, received_at timestamp, method string, route string, path_id string, "
                  "body string")


def change_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _received(spark: SparkSession, work: str, before: int) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{work}/requests").where(F.col("batch") < before).drop("batch")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER" in str(e):
            return None
        raise


def apply_change_stream(spark: SparkSession, requests: DataFrame, base: DataFrame, seeds: DataFrame,
                        work: str) -> TableStore:
    """Apply every request available now; returns the store holding the published table."""
    configure(spark)
    store = TableStore(spark, f"{work}/table")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = C.distinct_requests(batch)
        earlier = _received(spark, work, batch_id)
        if earlier is not None:
            new = new.join(earlier.select("seq"), "seq", "left_anti")
        new.write.mode("overwrite").parquet(f"{work}/requests/batch={batch_id}")
        received = _received(spark, work, batch_id + 1)
        run = f"{work}/runs/batch={batch_id}"
        table, resolved = C.replay(C.request_ops(received, seeds), base, run)
        (resolved.ops.where(F.col("reason").isNotNull()).select("seq", "method", "route", "reason")
         .write.mode("overwrite").parquet(f"{run}/refused"))
        store.publish(table, sort_within=[C.KEY])

    q = (requests.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store
