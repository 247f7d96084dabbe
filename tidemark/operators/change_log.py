"""Change requests against the customer table, applied as whole-table operations.

Requests are POST ``/insert`` (save), PUT and PATCH ``/customerDetailses/{id}`` (replace,
patch), DELETE of the same route, and POST ``/postCD`` (save the four seed rows).

Two application modes share one engine:

``replay``  the result of applying every request in ``seq`` order, each seeing the effect
            of the ones before: a save or replace of an id that was deleted earlier inserts
            a new row, and a save may target an id that an earlier insert generated.
``batch``   every request is matched against the table as it was before the batch; per id
            the last full write (save, replace or delete) by ``seq`` decides whether the row
            exists and its values, and later patches change the fields they name.

New rows get generated ids: one more than the largest id the table has held, in request
order. Ids are numbered with an exact distributed ranking (``tidemark.operators.ranking``).

Replay without a sequential loop. Per id, a row's history depends only on the requests
that name it, except for one thing: whether a request naming an id above the initial
maximum finds a row depends on how many inserts came before it. The engine therefore
decides inserts by a fixpoint: guess, number the inserts, re-decide the requests that name
generated ids, and repeat until nothing changes. A decision depends only on earlier
requests, so the fixpoint is exact; in practice it settles in one or two rounds, and each
round is a handful of joins and one ranking, never a pass of the log through one task.
The final table is then one grouped aggregate: per id, each column takes the value of the
latest request that set it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.integers import digits_id, is_digits, strict_int32
from tidemark.functions.json_text import body_keys_present, clean_line, read_object
from tidemark.operators.ranking import global_positions, segmented_scan
from tidemark.session import materialize
from tidemark.spec import CUSTOMER

KEY = CUSTOMER.key
VALUES = ["customer_name", "reg_email", "reg_mob", "reg_status"]
JSON_KEYS = {c.name: c.json_key for c in CUSTOMER.columns}
SAVE_ROUTE = "/insert"
ITEM_ROUTE = "/customerDetailses/{id}"
SEED_ROUTE = "/postCD"
FULL_KINDS = ("save", "put", "seed")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq; rows sharing a seq are identical copies captured twice."""
    return requests.dropDuplicates(["seq"])


# ---------------------------------------------------------------------------------------
# Decoding bodies
# ---------------------------------------------------------------------------------------


def decode_bodies(requests: DataFrame) -> DataFrame:
    """Lenient decode of the request bodies by key name, each parsed once.

    Adds ``is_object``, ``present`` (the sorted customer keys that occur, null-valued ones included),
    ``id_text``, ``status_text``, ``body_id`` and ``reg_status`` (32-bit integers, or null) and the
    string columns. All are null, or false, for a body that is not exactly one object.
    """
    keys = [c.json_key for c in CUSTOMER.columns]
    text = clean_line(F.col("body"))
    read = requests.withColumns({"_read": read_object(text, keys), "_keys": body_keys_present(text, keys)})
    parts = read.select(
        *requests.columns, F.col("_read").isNotNull().alias("is_object"),
        F.when(F.col("_read").isNotNull(), F.col("_keys")).alias("present"),
        F.col("_read")[JSON_KEYS[KEY]].alias("id_text"), F.col("_read")[JSON_KEYS["reg_status"]].alias("status_text"),
        *[F.col("_read")[c.json_key].alias(c.name) for c in CUSTOMER.string_columns])
    return parts.withColumns({"body_id": strict_int32(F.col("id_text")), "reg_status": strict_int32(F.col("status_text"))})


def decode_records(requests: DataFrame) -> DataFrame:
    """Per seq with a body: ok, the typed customer columns, and which keys were present.

    A body is ok when it is one object whose id is absent, null or a strict 32-bit integer.
    """
    d = decode_bodies(distinct_requests(requests).where(F.col("body").isNotNull()))
    ok = F.col("is_object") & (F.col("id_text").isNull() | F.col("body_id").isNotNull())
    return d.withColumn("ok", ok).select(
        "seq", "ok", *[F.when(F.col("ok"), F.col(c)).alias(n) for c, n in
                       [("body_id", KEY), *[(v, v) for v in VALUES], ("present", "present")]])


def _too_long() -> Column:
    checks = [F.coalesce(F.length(c.name) > c.max_length, F.lit(False)) for c in CUSTOMER.string_columns]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


# ---------------------------------------------------------------------------------------
# Requests as operations
# ---------------------------------------------------------------------------------------


def request_ops(requests: DataFrame, seeds: DataFrame | None = None, refuse_bad_status: bool = True) -> DataFrame:
    """Normalise change requests into operations, one per request and one per seed row.

    Columns: seq, sub, _ord (total order), method, route, received_at, kind (save, put,
    patch, delete, seed), x (the id the request names, bigint or null), reason (refusal
    reason or null), the four value columns and ``set_<col>`` flags for the columns it writes.
    """
    d = decode_bodies(distinct_requests(requests))
    method, route = F.col("method"), F.col("route")
    is_save = (method == "POST") & (route == SAVE_ROUTE)
    is_seed = (method == "POST") & (route == SEED_ROUTE)
    is_put = (method == "PUT") & (route == ITEM_ROUTE)
    is_patch = (method == "PATCH") & (route == ITEM_ROUTE)
    is_delete = (method == "DELETE") & (route == ITEM_ROUTE)
    kind = (F.when(is_save, "save").when(is_seed, "seed").when(is_put, "put")
            .when(is_patch, "patch").when(is_delete, "delete"))
    path_ok = is_digits(F.col("path_id"))
    bad_status = F.col("status_text").isNotNull() & F.col("reg_status").isNull()
    bad_body_id = F.col("id_text").isNotNull() & F.col("body_id").isNull()
    reason = (
        F.when(kind.isNull(), F.lit("malformed_body"))
        .when(kind == "seed", F.lit(None))
        .when(kind.isin("put", "patch", "delete") & ~path_ok, F.lit("bad_id"))
        .when(kind == "delete", F.lit(None))
        .when(~F.col("is_object"), F.lit("malformed_body"))
        .when(kind.isin("save", "put") & bad_body_id, F.lit("bad_id"))
        .when(bad_status & (F.lit(refuse_bad_status) | (kind == "patch")), F.lit("bad_int"))
        .when(_too_long(), F.lit("too_long"))
    )
    x = (F.when(kind == "save", F.col("body_id").cast("bigint"))
         .when(kind.isin("put", "patch", "delete"), digits_id(F.col("path_id"))))
    sets = {}
    for c in VALUES:
        sets[c] = F.when(kind.isin("save", "put"), F.lit(True)).when(
            kind == "patch", F.array_contains("present", JSON_KEYS[c])).otherwise(F.lit(False))
    ops = d.select(
        "seq", F.lit(0).alias("sub"), "method", "route", "received_at", kind.alias("kind"),
        x.alias("x"), reason.alias("reason"),
        *VALUES,
        *[sets[c].alias(f"set_{c}") for c in VALUES],
    )
    if seeds is not None:
        seed_reqs = ops.where(F.col("kind") == "seed").select("seq", "method", "route", "received_at")
        saved, slots = seed_saves(seeds)
        ops = ops.withColumn("sub", F.col("sub").cast("bigint")).unionByName(seed_reqs.join(saved, "route"))
        return ops.withColumn("_ord", F.col("seq") * slots + F.col("sub"))
    return ops.withColumn("_ord", F.col("seq"))


def seed_saves(seeds: DataFrame) -> tuple[DataFrame, int]:
    """What a seeding request saves, one row per seed row, and the number of places it takes.

    ``sub`` orders the seed rows by id within their request, after the request itself at 0.
    """
    least, most = seeds.agg(F.min(KEY).cast("bigint"), F.max(KEY).cast("bigint")).first()
    saved = seeds.select(
        F.lit(SEED_ROUTE).alias("route"), (F.col(KEY).cast("bigint") - F.lit(least) + 1).alias("sub"),
        F.lit("seed_row").alias("kind"), F.col(KEY).cast("bigint").alias("x"), F.lit(None).cast("string").alias("reason"),
        *VALUES, *[F.lit(True).alias(f"set_{c}") for c in VALUES])
    return saved, 1 if least is None else most - least + 2


# ---------------------------------------------------------------------------------------
# Resolving targets
# ---------------------------------------------------------------------------------------


@dataclass
class Resolved:
    ops: DataFrame      # every operation with outcome, target id and created flag
    max_id: int         # largest id of the table before the requests


def _writes(kind: Column) -> Column:
    """Operations that write a whole row: they insert when their id does not exist."""
    return kind.isin("save", "put", "seed_row")


def resolve(ops: DataFrame, table: DataFrame, mode: str, work: str) -> Resolved:
    """Decide for every operation whether it inserts, replaces, patches, deletes or does nothing,
    and which id it touches. See the module docstring for the two modes."""
    # The decoded operations are written once: every later step reads them instead of
    # planning the body decoding again.
    ops = materialize(ops, f"{work}/ops")
    keys = table.select(F.col(KEY).cast("bigint").alias("x")).withColumn("_in_t0", F.lit(True))
    max_row = table.agg(F.max(F.col(KEY).cast("bigint"))).first()
    max0 = int(max_row[0]) if max_row[0] is not None else 0
    live = ops.where(F.col("reason").isNull() & (F.col("kind") != "seed"))
    live = live.join(keys, "x", "left").withColumn("_in_t0", F.coalesce("_in_t0", F.lit(False)))
    kind = F.col("kind")
    if mode == "batch":
        exists = F.col("_in_t0")
        base = live.withColumn("_exists", exists)
    else:
        first_del = (live.where((kind == "delete") & F.col("_in_t0"))
                     .groupBy("x").agg(F.min("_ord").alias("_first_del")))
        base = live.join(first_del, "x", "left").withColumn(
            "_exists", F.col("_in_t0") & (F.col("_first_del").isNull() | (F.col("_ord") <= F.col("_first_del"))))
        base = base.drop("_first_del")
    base = materialize(base.withColumn("_ins", _writes(kind) & ~F.col("_exists")), f"{work}/ops-0")

    high = F.col("x") > F.lit(max0)
    if mode == "replay":
        n_writes = base.where(_writes(kind)).count()
        reachable = base.where(high & (F.col("x") <= F.lit(max0 + n_writes))).limit(1).count() > 0
    else:
        reachable = False

    step = 0
    while True:
        step += 1
        inserting = base.where("_ins").select("_ord")
        numbered = global_positions(inserting, [F.col("_ord")], f"{work}/ids-{step}", name="_rank")
        gen = numbered.select("_ord", (F.col("_rank") + F.lit(max0)).alias("_gen_id"))
        if not reachable:
            break
        # Requests naming an id above the initial maximum find a row only if an earlier
        # insert generated that id and no delete of it came in between.
        made = gen.select(F.col("_gen_id").alias("x"), F.col("_ord").alias("_g_ord"))
        hi = base.where(high).select("_ord", "x", "kind")
        dels = (hi.where(kind == "delete").join(made, "x")
                .where(F.col("_ord") > F.col("_g_ord")).groupBy("x").agg(F.min("_ord").alias("_del_after")))
        hi = hi.join(made, "x", "left").join(dels, "x", "left")
        hi_exists = (F.col("_g_ord").isNotNull() & (F.col("_g_ord") < F.col("_ord"))
                     & (F.col("_del_after").isNull() | (F.col("_ord") <= F.col("_del_after"))))
        decided = hi.select("_ord", hi_exists.alias("_new_exists"))
        nxt = (base.join(decided, "_ord", "left")
               .withColumn("_changed", F.col("_new_exists").isNotNull() & (F.col("_new_exists") != F.col("_exists")))
               .withColumn("_exists", F.coalesce("_new_exists", "_exists"))
               .withColumn("_ins", _writes(kind) & ~F.col("_exists"))
               .drop("_new_exists"))
        nxt = materialize(nxt, f"{work}/ops-{step}")
        changed = nxt.where("_changed").limit(1).count() > 0
        base = nxt.drop("_changed")
        if not changed:
            break

    res = base.join(gen, "_ord", "left")
    outcome = (F.when(kind == "seed_row", F.when(F.col("_ins"), "inserted").otherwise("replaced"))
               .when(_writes(kind), F.when(F.col("_ins"), "inserted").otherwise("replaced"))
               .when(kind == "patch", F.when(F.col("_exists"), "patched").otherwise("no_op"))
               .when(kind == "delete", F.when(F.col("_exists"), "deleted").otherwise("no_op")))
    target = F.when(F.col("_ins"), F.col("_gen_id")).when(F.col("_exists"), F.col("x"))
    res = res.select("*", outcome.alias("outcome"), target.alias("target"),
                     F.col("_ins").alias("created")).drop("_gen_id")
    refused = ops.where(F.col("reason").isNotNull() | (F.col("kind") == "seed")).select(
        *[c for c in res.columns if c in ops.columns],
        F.when(F.col("reason").isNotNull(), "refused").otherwise("seeded").alias("outcome"))
    allops = res.unionByName(refused, allowMissingColumns=True)
    return Resolved(materialize(allops, f"{work}/resolved"), max0)


# ---------------------------------------------------------------------------------------
# Folding operations into the table
# ---------------------------------------------------------------------------------------


def _effective(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("target").isNotNull() & F.col("outcome").isin("inserted", "replaced",
                                                                              "patched", "deleted"))


def fold(resolved: Resolved, table: DataFrame) -> DataFrame:
    """The table after the operations: per id, each column takes its latest setter's value."""
    eff = _effective(resolved.ops)
    is_full = F.col("outcome").isin("inserted", "replaced", "deleted")
    agg = eff.groupBy(F.col("target").alias(KEY)).agg(
        F.max(F.when(is_full, F.struct("_ord", (F.col("outcome") == "deleted").alias("deleted")))).alias("_last_full"),
        *[F.max(F.when((F.col("outcome") != "deleted") & F.col(f"set_{c}"), F.struct("_ord", F.col(c).alias("v"))))
          .alias(f"_s_{c}") for c in VALUES])
    t0 = CUSTOMER.select_in_order(table)
    j = t0.join(agg, KEY, "full")
    keep = F.coalesce(~F.col("_last_full.deleted"), F.lit(True))
    cols = [F.when(F.col(f"_s_{c}").isNotNull(), F.col(f"_s_{c}.v")).otherwise(F.col(c)).alias(c) for c in VALUES]
    return CUSTOMER.select_in_order(j.where(keep).select(KEY, *cols))


def outcomes(resolved: Resolved) -> DataFrame:
    """One row per request: what the engine did with it, which id it touched, and why refused."""
    ops = resolved.ops.where(F.col("sub") == 0)
    cid = F.when(F.col("outcome").isin("inserted", "replaced", "patched", "deleted"), F.col("target")).when(
        F.col("outcome") == "no_op", F.col("x"))
    return ops.select("seq", "method", "route", "outcome", cid.cast("bigint").alias(KEY), "reason")


def versions(resolved: Resolved, table: DataFrame, work_path: str) -> DataFrame:
    """Every version of every row: version 0 is the initial row, each write starts the next one.

    Columns: customer_id, version, from_seq, to_seq, deleted, and the four value columns.
    """
    eff = _effective(resolved.ops).select(F.col("target").alias(KEY), "seq", "_ord", "outcome",
                                          *VALUES, *[f"set_{c}" for c in VALUES])
    t0 = CUSTOMER.select_in_order(table)
    initial = t0.select(KEY, F.lit(-1).cast("bigint").alias("seq"), F.lit(-1).cast("bigint").alias("_ord"),
                        F.lit("initial").alias("outcome"), *VALUES, *[F.lit(True).alias(f"set_{c}") for c in VALUES])
    hist = initial.unionByName(eff)
    deleted = F.col("outcome") == "deleted"
    # Per column, the latest value set so far: a running maximum of (order, value).
    maxes = {f"_v_{c}": F.when(~deleted & F.col(f"set_{c}"), F.struct("_ord", F.col(c).alias("v"))) for c in VALUES}
    scanned = segmented_scan(hist, KEY, "_ord", work_path, maxes, {"to_seq": "seq"}, count_name="_n")
    has_initial = initial.select(KEY, F.lit(1).alias("_init"))
    out = scanned.join(has_initial, KEY, "left").select(
        KEY,
        (F.col("_n") - F.coalesce(F.col("_init"), F.lit(0))).cast("int").alias("version"),
        F.when(F.col("seq") >= 0, F.col("seq")).alias("from_seq"),
        "to_seq",
        deleted.alias("deleted"),
        *[F.when(~deleted, F.col(f"_v_{c}.v")).alias(c) for c in VALUES],
    )
    return out


def seed_ops(seeds: DataFrame, seq: int = 0) -> DataFrame:
    """The seed rows as save operations of one seeding request, in ascending seed id order."""
    saved, slots = seed_saves(seeds)
    return saved.select(
        F.lit(seq).cast("bigint").alias("seq"), "sub", F.lit("POST").alias("method"), "route",
        F.lit(None).cast("timestamp").alias("received_at"), "kind", "x", "reason", *VALUES, *[f"set_{c}" for c in VALUES],
        (F.lit(seq * slots) + F.col("sub")).cast("bigint").alias("_ord"))


# ---------------------------------------------------------------------------------------
# Batch writes by request kind
# ---------------------------------------------------------------------------------------


def ops_of_kind(requests: DataFrame, kind: str, refuse_bad_status: bool = False) -> DataFrame:
    return request_ops(requests, refuse_bad_status=refuse_bad_status).where(F.col("kind") == kind)


def apply_batch(ops: DataFrame, table: DataFrame, work: str) -> tuple[DataFrame, Resolved]:
    """Apply operations as one batch against ``table`` as it was before; returns (table, resolved)."""
    resolved = resolve(ops, table, "batch", work)
    return fold(resolved, table), resolved


def replay(ops: DataFrame, table: DataFrame, work: str) -> tuple[DataFrame, Resolved]:
    """Apply operations in order, each seeing the effect of the ones before."""
    resolved = resolve(ops, table, "replay", work)
    return fold(resolved, table), resolved


def save_responses(resolved: Resolved) -> DataFrame:
    """What each accepted save returns: the row as saved by that request and the id it got."""
    ok = resolved.ops.where(F.col("outcome").isin("inserted", "replaced"))
    return ok.select("seq", F.col("target").alias(KEY), "created", *VALUES)


def keep_ids_upsert(ops: DataFrame, table: DataFrame, work: str) -> DataFrame:
    """Batch upsert where a supplied unknown id is kept: per id the highest seq wins, and only
    requests without an id get generated ids, above the largest stored or kept id."""
    # Written once: each step below would decode the bodies again, several times in its filters.
    ops = materialize(ops, f"{work}/ops")
    live = ops.where(F.col("reason").isNull())
    with_id = live.where(F.col("x").isNotNull())
    top_row = with_id.agg(F.max("x")).first()
    max_row = table.agg(F.max(F.col(KEY).cast("bigint"))).first()
    top = max(int(max_row[0] or 0), int(top_row[0] or 0))
    no_id = global_positions(live.where(F.col("x").isNull()), [F.col("_ord")], f"{work}/ids", name="_rank")
    targeted = with_id.withColumn("target", F.col("x")).unionByName(
        no_id.withColumn("target", F.col("_rank") + F.lit(top)).drop("_rank"))
    resolved = Resolved(targeted.withColumn("outcome", F.lit("replaced")), top)
    return fold(resolved, table)


def new_row_ids(new_rows: DataFrame, max_id: int, work: str) -> DataFrame:
    """Consecutive ids ``max_id + 1, + 2, ...`` for ``new_rows`` in ``seq`` order.

    The numbering is exact and independent of partitioning; an id beyond 32 bits fails the
    job instead of wrapping.
    """
    ranked = global_positions(new_rows.select("seq"), [F.col("seq")], f"{work}/new-ids", name="_rank")
    new_id = F.col("_rank") + F.lit(max_id)
    checked = F.when(new_id > F.lit(2147483647),
                     F.raise_error(F.lit("generated id exceeds the 32-bit range"))).otherwise(new_id)
    return ranked.select("seq", checked.cast("bigint").alias("new_id"))


def diff_tables(before: DataFrame, after: DataFrame, with_values: bool = False) -> DataFrame:
    """Per key in either table: added, removed, or changed with the differing columns.

    With ``with_values`` also the values of ``after``.
    """
    b = before.select(KEY, F.lit(True).alias("_b"), *[F.col(c).alias(f"_b_{c}") for c in VALUES])
    a = after.select(KEY, F.lit(True).alias("_a"), *[F.col(c).alias(f"_a_{c}") for c in VALUES])
    j = b.join(a, KEY, "full")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    diffs = F.filter(F.array(*[F.when(both & ~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c))
                               for c in VALUES]), lambda x: x.isNotNull())
    change = (F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
              .when(F.size(diffs) > 0, "changed"))
    values = [F.col(f"_a_{c}").alias(c) for c in VALUES] if with_values else []
    return (j.select(F.col(KEY).cast("bigint").alias(KEY), change.alias("change"), diffs.alias("changed_columns"), *values)
            .where(F.col("change").isNotNull()))
