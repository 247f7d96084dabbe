"""Id lookups answered against the table as it stood when each lookup arrived.

The table at time ``t`` is the initial table with exactly the change requests received by
``t`` applied in seq order. A request that arrives late (after requests with a higher seq)
rewrites the past of every later state, so the states do not form one chain of versions
and cannot be read off the ordered replay's history.

Ids of the initial table: such a row can only be replaced, patched or deleted, and once
deleted it never comes back, since new rows get ids above the initial maximum. Its state
at ``t`` is therefore a fold over the requests naming it that were received by ``t``: gone
if any of them deletes it, else per column the value of the highest-seq request that set
it, else the initial value. Requests and lookups of one id are merged in arrival order and
that fold is a running maximum, computed by a segmented scan that spreads a hot id over
several tasks instead of one window over the whole id.

Ids above the initial maximum: which request generated such an id at ``t`` depends on the
number of inserts received by ``t`` with a lower seq, so every distinct arrival state that
such a lookup asks about is replayed by the set-based replay. A state is named by the
number of requests received by then (the received sets only grow), so lookups between two
arrivals share one replay, and an id above the initial maximum plus the whole-row writes
received by then cannot exist yet and needs none. Other ids never exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.change_log import VALUES, replay
from tidemark.operators.lookups import BY_ID_ROUTE, id_argument
from tidemark.operators.ranking import running_aggregates, segmented_scan
from tidemark.session import materialize
from tidemark.spec import CUSTOMER

KEY = CUSTOMER.key
WHOLE_ROW_KINDS = ("save", "put", "seed_row")
OUT_SCHEMA = ("request_id bigint, valid boolean, found boolean, customer_id bigint, customer_name string, "
              "reg_email string, reg_mob string, reg_status int")
VALUE_TYPES = {"customer_name": "string", "reg_email": "string", "reg_mob": "string", "reg_status": "int"}


def _answer(found, values: dict) -> list:
    return [F.col("request_id"), F.col("valid"), found.alias("found"),
            F.when(found, F.col("x")).cast("bigint").alias(KEY),
            *[F.when(found, values[c]).cast(VALUE_TYPES[c]).alias(c) for c in VALUES]]


def _initial_ids(lookups: DataFrame, live: DataFrame, t0: DataFrame, work: str) -> DataFrame:
    """Lookups of ids held by the initial table, folded over the requests received by then."""
    asked = lookups.join(t0, "x")
    # Only requests naming an initial id take part; they carry no initial values.
    ops = live.join(t0.select("x"), "x", "left_semi")
    none = {c: F.lit(None).cast(t) for c, t in VALUE_TYPES.items()}
    events = ops.select(
        "x", F.struct(F.col("received_at").alias("t"), F.lit(0).alias("ev"), F.col("_ord").alias("tie")).alias("_at"),
        F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("boolean").alias("valid"),
        F.col("kind"), "_ord", *VALUES, *[f"set_{c}" for c in VALUES],
        *[none[c].alias(f"_init_{c}") for c in VALUES],
    ).unionByName(asked.select(
        # A request received at the very moment of a lookup is seen by it: ``ev`` 0 sorts first.
        "x", F.struct(F.col("requested_at").alias("t"), F.lit(1).alias("ev"), F.col("request_id").alias("tie")).alias("_at"),
        "request_id", "valid", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("bigint").alias("_ord"),
        *[none[c].alias(c) for c in VALUES], *[F.lit(False).alias(f"set_{c}") for c in VALUES],
        *[F.col(c).alias(f"_init_{c}") for c in VALUES],
    ))
    maxes = {"_gone": F.when(F.col("kind") == "delete", F.lit(True))}
    for c in VALUES:
        writes = (F.col("kind") != "delete") & F.col(f"set_{c}")
        maxes[f"_w_{c}"] = F.when(writes, F.struct(F.col("_ord").alias("o"), F.col(c).alias("v")))
    scanned = segmented_scan(events, "x", "_at", f"{work}/initial-ids", maxes, {})
    found = F.col("_gone").isNull()
    values = {c: F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}.v")).otherwise(F.col(f"_init_{c}"))
              for c in VALUES}
    return scanned.where(F.col("request_id").isNotNull()).select(*_answer(found, values))


def _arrival_states(lookups: DataFrame, live: DataFrame, work: str) -> DataFrame:
    """Each lookup with ``_state`` (live requests received by its time, which names the set
    of them, since the sets only grow) and ``_writes`` (whole-row writes among them)."""
    ops = live.select(F.struct(F.col("received_at").alias("t"), F.lit(0).alias("ev"), F.col("_ord").alias("tie")).alias("_at"),
                      F.lit(1).alias("_one"), F.col("kind").isin(*WHOLE_ROW_KINDS).cast("int").alias("_w"),
                      F.lit(None).cast("bigint").alias("request_id"))
    asked = lookups.select(F.struct(F.col("requested_at").alias("t"), F.lit(1).alias("ev"),
                                    F.col("request_id").alias("tie")).alias("_at"),
                           F.lit(0).alias("_one"), F.lit(0).alias("_w"), "request_id")
    counted = running_aggregates(ops.unionByName(asked), ["_at"],
                                 {"_state": ("sum", "_one"), "_writes": ("sum", "_w")}, f"{work}/states")
    return lookups.join(counted.where(F.col("request_id").isNotNull()).select("request_id", "_state", "_writes"),
                        "request_id")


def _generated_ids(lookups: DataFrame, ops: DataFrame, table: DataFrame, work: str) -> DataFrame:
    """Lookups of ids that their arrival state may have generated: one replay per such state.

    ``lookups`` carry ``_state`` and ``_writes`` (see ``_arrival_states``) and ask only for
    ids within reach of the writes received by then.
    """
    spark = lookups.sparkSession
    # One row per distinct state asked about, with a moment inside it.
    states = lookups.groupBy("_state").agg(F.max("requested_at").alias("_t")).orderBy("_state")
    parts = None
    for r in states.toLocalIterator():
        state, _ = replay(ops.where(F.col("received_at") <= F.lit(r["_t"])), table, f"{work}/state-{r['_state']}")
        rows = state.select(F.col(KEY).cast("bigint").alias("x"), *VALUES).withColumn("_held", F.lit(True))
        at_t = lookups.where(F.col("_state") == F.lit(r["_state"])).join(rows, "x", "left")
        found = F.col("_held").isNotNull()
        part = at_t.select(*_answer(found, {c: F.col(c) for c in VALUES}))
        parts = part if parts is None else parts.unionByName(part)
    if parts is None:
        return spark.createDataFrame([], OUT_SCHEMA)
    return parts


def lookup_as_of(requests: DataFrame, ops: DataFrame, table: DataFrame, work: str) -> DataFrame:
    """One row per id lookup, answered against the table as of its ``requested_at``.

    ``ops`` are the change requests as operations (``change_log.request_ops``), ``table``
    the initial table.
    """
    valid, key = id_argument(F.col("arg"))
    lookups = requests.where(F.col("route") == BY_ID_ROUTE).select(
        "request_id", "requested_at", valid.alias("valid"), key.alias("x"))
    t0 = table.select(F.col(KEY).cast("bigint").alias("x"), *VALUES)
    max0 = int(t0.agg(F.max("x")).first()[0] or 0)
    # Decoded once: both parts and every replayed state read the written operations.
    ops = materialize(ops, f"{work}/ops")
    live = ops.where(F.col("reason").isNull() & (F.col("kind") != "seed"))
    n_writes = live.where(F.col("kind").isin(*WHOLE_ROW_KINDS)).count()

    valid_ids = lookups.where("valid")
    initial = _initial_ids(valid_ids, live, t0, work)
    high = valid_ids.where((F.col("x") > F.lit(max0)) & (F.col("x") <= F.lit(max0 + n_writes)))
    if high.take(1):
        high = materialize(_arrival_states(high, live, work), f"{work}/high")
    else:
        high = high.withColumn("_state", F.lit(None).cast("bigint")).withColumn("_writes", F.lit(None).cast("bigint"))
    # An id above the initial maximum plus the writes received by then cannot exist yet.
    within = F.col("x") <= F.lit(max0) + F.col("_writes")
    generated = _generated_ids(high.where(within), ops, table, work)
    never = lookups.where(~F.col("valid") | (F.col("x") > F.lit(max0 + n_writes))
                          | ((F.col("x") <= F.lit(max0)) & F.col("x").isNotNull())).join(t0.select("x"), "x", "left_anti")
    never = never.unionByName(high.where(~within).select(*never.columns))
    absent = never.select(*_answer(F.lit(False), {c: F.lit(None) for c in VALUES}))
    return initial.unionByName(generated).unionByName(absent)
