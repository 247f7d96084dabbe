"""Reports over the change-request log: per-customer activity and requests that arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.integers import digits_id, strict_int32
from tidemark.functions.json_text import clean_line, read_object
from tidemark.operators.change_log import SAVE_ROUTE, distinct_requests
from tidemark.operators.ranking import max_before


def target_ids(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``customer_id``, the id each targets (null when none is valid)."""
    rows = distinct_requests(requests).withColumn("_read", read_object(clean_line(F.col("body")), ["customerId"]))
    body_id = strict_int32(F.col("_read")["customerId"])
    method = F.col("method")
    target = (F.when(method.isin("PUT", "PATCH", "DELETE"), digits_id(F.col("path_id")))
              .when((method == "POST") & (F.col("route") == SAVE_ROUTE), body_id.cast("bigint")))
    return rows.select(*requests.columns, target.alias("customer_id"))


def activity_by_customer(requests: DataFrame) -> DataFrame:
    """Per targeted id: requests by method, and the first and last time one arrived.

    A partial aggregate: a key targeted by a large share of requests is counted per task
    before one row per task is shuffled.
    """
    t = target_ids(requests).where(F.col("customer_id").isNotNull())
    m = F.col("method")
    return t.groupBy("customer_id").agg(
        F.count(F.when(m == "POST", 1)).alias("saves"),
        F.count(F.when(m == "PUT", 1)).alias("puts"),
        F.count(F.when(m == "PATCH", 1)).alias("patches"),
        F.count(F.when(m == "DELETE", 1)).alias("deletes"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"))


def late_requests(requests: DataFrame, work_path: str) -> DataFrame:
    """Requests received before some request with a smaller seq, and by how many whole seconds."""
    r = distinct_requests(requests).select("seq", "received_at")
    m = max_before(r, "seq", "received_at", work_path, name="_ahead")
    behind = F.floor((F.unix_micros("_ahead") - F.unix_micros("received_at")) / F.lit(1_000_000)).cast("bigint")
    return m.where(F.col("_ahead") > F.col("received_at")).select("seq", "received_at", behind.alias("behind_seconds"))
