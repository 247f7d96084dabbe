"""Finding what other tables still hold on customers that were deleted through the service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.integers import strict_int32
from tidemark.functions.json_text import clean_line, read_object
from tidemark.operators.change_log import KEY, distinct_requests
from tidemark.sources.landed import LINE_KEY, distinct_lines

COLUMNS = ["table_name", KEY, *LINE_KEY, "seq"]

#: What names a record in each table.
RECORD_KEYS = {"legacy_details": [KEY], "landed_lines": LINE_KEY, "change_requests": ["seq"]}


def records_of_deleted(outcomes: DataFrame, legacy: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per record of the three tables that is about a customer whom a request deleted.

    ``outcomes`` says what became of every request (``change_log.outcomes``). A landed line is about the
    customer whose id it holds, in any file and version; a request with a body about the one it touched.
    Customers who only share a name, phone or email are other customers.
    """
    deleted = outcomes.where(F.col("outcome") == "deleted").select(KEY).distinct()
    line_id = strict_int32(F.col("_read")["customerId"]).cast("bigint")
    parsed = (distinct_lines(lines).withColumn("_read", read_object(clean_line(F.col("value")), ["customerId"]))
              .select(*LINE_KEY, line_id.alias(KEY)).where(F.col(KEY).isNotNull()))
    with_body = distinct_requests(requests).where(F.col("body").isNotNull()).select("seq")
    held = {"legacy_details": legacy.select(F.col(KEY).cast("bigint").alias(KEY)).distinct(), "landed_lines": parsed,
            "change_requests": outcomes.select("seq", KEY).join(with_body, "seq", "left_semi")}
    parts = [rows.join(deleted, KEY, "left_semi").withColumn("table_name", F.lit(name)) for name, rows in held.items()]
    found = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    return found.select(*COLUMNS)
