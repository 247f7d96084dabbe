"""Save requests read as a stream, each answered with the row as saved and the id it got.

Whether a save inserts depends on the stored table alone, so every batch decides its own requests and
publishes them once. Only a new row's id depends on all requests: ids follow ``seq`` over the whole
input, so a request that is read late moves the ids of later ones. The batches therefore keep no ids
of new rows; ``responses`` numbers them by one distributed ranking of what has been read so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import change_log as C
from tidemark.session import configure, materialize
from tidemark.sources.batch_store import BatchStore


def answer_saves(spark: SparkSession, requests: DataFrame, base: DataFrame, work: str) -> BatchStore:
    """Decide every save request available now from ``requests`` (``change_stream.change_stream``).

    The store holds ``answers`` (accepted saves) and ``refused`` (seq and reason). A request read twice,
    in one batch or several, counts once. Call it again with the same ``work`` to go on.
    """
    configure(spark)
    store = BatchStore(spark, work)
    stored = base.select(F.col(C.KEY).cast("bigint").alias("x")).distinct().withColumn("stored", F.lit(True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in store.published():
            return
        for part in ("answers", "refused"):
            known = store.read(part)
            if known is not None:
                batch = batch.join(known.select("seq"), "seq", "left_anti")
        ops = materialize(C.ops_of_kind(batch, "save"), f"{work}/batches/{batch_id}")
        live = ops.where(F.col("reason").isNull()).join(stored, "x", "left")
        store.write("answers", batch_id, live.select(
            "seq", F.when(F.col("stored"), F.col("x")).alias(C.KEY), F.col("stored").isNull().alias("created"), *C.VALUES))
        store.write("refused", batch_id, ops.where(F.col("reason").isNotNull()).select("seq", "reason"))
        store.publish(batch_id)

    q = (requests.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store


def responses(store: BatchStore, base: DataFrame, work: str) -> DataFrame:
    """What each accepted save returns, by all requests read so far: seq, id, created and the saved values."""
    answers = store.read("answers")
    if answers is None:
        return base.selectExpr("0L seq", f"cast({C.KEY} AS bigint) {C.KEY}", "true created", *C.VALUES).limit(0)
    top = base.agg(F.max(F.col(C.KEY).cast("bigint"))).first()[0]
    ids = C.new_row_ids(answers.where("created"), int(top or 0), work)
    return answers.join(ids, "seq", "left").select(
        "seq", F.coalesce(C.KEY, "new_id").alias(C.KEY), "created", *C.VALUES)
