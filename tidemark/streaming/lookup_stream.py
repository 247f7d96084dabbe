"""Id and phone lookups answered as a stream against a stored table.

Requests are read as a stream and joined to the static table (a stream-static join: the
table is read once per micro-batch and never changes during the run). Answers go to a
Parquet file sink, whose commit log together with the query checkpoint makes each request
answered exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.lookups import lookup_outcomes
from tidemark.session import configure

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, route string, arg string"


def lookup_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(REQUEST_SCHEMA).parquet(folder)


def answer_lookups(spark: SparkSession, requests: DataFrame, table: DataFrame, work: str) -> DataFrame:
    """Answer every request available now; returns all answers written so far."""
    configure(spark)
    answers = lookup_outcomes(requests, table).select("request_id", "kind", "status", "customer_id")
    q = (answers.writeStream.format("parquet").option("path", f"{work}/answers")
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{work}/answers")
