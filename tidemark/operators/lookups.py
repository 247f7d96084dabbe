"""Key and phone lookups, listing pages and counts, answered for whole request tables at once.

Each request table is joined to the customer table once: a lookup is an equi-join on the
key (or a null-safe join on the phone), so millions of requests cost one shuffle rather
than millions of point reads. Hot arguments (one id or phone asked for by a large share of
requests) are handled by adaptive execution, which splits the skewed join partition.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.integers import is_strict_int32, strict_int32
from tidemark.operators.ranking import global_positions
from tidemark.operators.slices import Order, Slices
from tidemark.session import materialize
from tidemark.spec import CUSTOMER, TableSpec

BY_ID_ROUTE = "/getById/{id}"
BY_MOBILE_ROUTE = "/customerDetailses/search/findByregMob"
VALUE_COLUMNS = ["customer_name", "reg_email", "reg_mob", "reg_status"]


def id_argument(arg: Column) -> tuple[Column, Column]:
    """(valid, id) for an id typed in a lookup: optional sign, ASCII digits, 32-bit."""
    return is_strict_int32(arg), strict_int32(arg).cast("bigint")


def find_by_id(requests: DataFrame, table: DataFrame) -> DataFrame:
    """One row per id lookup: whether the argument is valid, whether it was found, and the row."""
    valid, key = id_argument(F.col("arg"))
    req = requests.where(F.col("route") == BY_ID_ROUTE).select(
        "request_id", "requested_at", valid.alias("valid"), key.alias("_id"))
    rows = table.select(F.col("customer_id").cast("bigint").alias("_id"), "customer_id", *VALUE_COLUMNS)
    joined = req.join(rows, "_id", "left")
    return joined.select("request_id", "requested_at", "valid",
                         F.col("customer_id").isNotNull().alias("found"),
                         F.col("customer_id").cast("bigint").alias("customer_id"), *VALUE_COLUMNS)


def as_typed(phone: Column) -> Column:
    """The phone text itself."""
    return phone


def phone_key(phone: Column) -> Column:
    """The phone however it is typed: without white space, dashes and leading plus signs. Null stays null."""
    return F.regexp_replace(F.regexp_replace(phone, r"[\p{IsWhite_Space}\p{Pd}]", ""), r"^\++", "")


def phone_index(table: DataFrame, key: Callable[[Column], Column] = as_typed) -> DataFrame:
    """One row per distinct phone ``key`` (null included): how many rows hold it, and the row
    itself when exactly one does. A partial aggregate, so a phone on many rows costs little."""
    return table.groupBy(key(F.col("reg_mob")).alias("_phone")).agg(
        F.count("*").alias("matches"),
        F.min(F.struct(F.col("customer_id").cast("bigint").alias("customer_id"), *VALUE_COLUMNS)).alias("_row"))


def find_by_mobile(requests: DataFrame, table: DataFrame, key: Callable[[Column], Column] = as_typed) -> DataFrame:
    """One row per phone lookup: found (one match), not_found, or ambiguous (several).

    Phones match if their ``key`` is equal: by default the exact text, or ``phone_key``.
    """
    req = requests.where(F.col("route") == BY_MOBILE_ROUTE).select("request_id", "requested_at", key(F.col("arg")).alias("arg"))
    idx = phone_index(table, key)
    joined = req.join(idx, req["arg"].eqNullSafe(idx["_phone"]), "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    found = matches == 1
    status = F.when(matches == 0, "not_found").when(found, "found").otherwise("ambiguous")
    return joined.select(
        "request_id", "requested_at", status.alias("status"), matches.alias("matches"),
        F.when(found, F.col("_row.customer_id")).alias("customer_id"),
        F.when(found, F.col("_row.customer_name")).alias("customer_name"),
        F.when(found, F.col("_row.reg_email")).alias("reg_email"),
        F.when(found, F.col("_row.reg_mob")).alias("reg_mob"),
        F.when(found, F.col("_row.reg_status")).alias("reg_status"),
    )


def ambiguous_mobiles(table: DataFrame) -> DataFrame:
    """Phones (null as one group) held by two or more rows, with the sorted list of their ids."""
    return (table.groupBy("reg_mob")
            .agg(F.count("*").alias("customers"),
                 F.sort_array(F.collect_list(F.col("customer_id").cast("bigint"))).alias("ids"))
            .where(F.col("customers") >= 2))


def lookup_outcomes(requests: DataFrame, table: DataFrame) -> DataFrame:
    """(request_id, requested_at, kind, status, customer_id) for every id and phone lookup."""
    by_id = find_by_id(requests, table).select(
        "request_id", "requested_at", F.lit("id").alias("kind"),
        F.when(~F.col("valid"), "invalid").when(F.col("found"), "found").otherwise("not_found").alias("status"),
        "customer_id")
    by_mob = find_by_mobile(requests, table).select(
        "request_id", "requested_at", F.lit("mobile").alias("kind"), "status", "customer_id")
    return by_id.unionByName(by_mob)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def lookup_outcomes_by_day(requests: DataFrame, table: DataFrame) -> DataFrame:
    out = lookup_outcomes(requests, table)
    route = F.when(F.col("kind") == "id", "by_id").otherwise("by_mobile")
    return out.groupBy(utc_day(F.col("requested_at")).alias("day"), route.alias("route")).agg(
        F.count("*").alias("requests"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("found", "not_found", "ambiguous", "invalid")])


def top_requested_ids(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested valid ids (ties by smaller id), with counts and rank 1..k."""
    valid, key = id_argument(F.col("arg"))
    counts = (requests.where((F.col("route") == BY_ID_ROUTE) & valid)
              .groupBy(key.alias("customer_id")).agg(F.count("*").alias("requests")))
    top = counts.orderBy(F.col("requests").desc(), F.col("customer_id").asc()).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "requests")


def hot_arguments(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Arguments asked for in more than ``min_share`` of their route's requests.

    Counts are exact: a map-side partial count per (route, arg) followed by one shuffle of
    the distinct pairs, which bounds the error far below what a sketch would allow.
    """
    per_arg = requests.groupBy("route", "arg").agg(F.count("*").alias("requests"))
    totals = requests.groupBy("route").agg(F.count("*").alias("_total"))
    return (per_arg.join(totals, "route")
            .withColumn("share", F.col("requests") / F.col("_total"))
            .where(F.col("share") > min_share)
            .select("route", "arg", "requests", "share"))


# ---------------------------------------------------------------------------------------
# Counts, sorting and pages
# ---------------------------------------------------------------------------------------

MAX_PAGE_SIZE = 1000
DEFAULT_PAGE_SIZE = 20


def page_parameters(listing: DataFrame) -> DataFrame:
    page = F.coalesce(F.col("page"), F.lit(0))
    size = F.coalesce(F.col("size"), F.lit(DEFAULT_PAGE_SIZE))
    valid = (size >= 1) & (size <= MAX_PAGE_SIZE) & (page >= 0)
    return listing.select("request_id", "sort", page.alias("page"), size.alias("size"), valid.alias("valid"))


def count_pages(listing: DataFrame, total: int) -> DataFrame:
    """Per listing request: its page and size, validity, the table total and total pages."""
    p = page_parameters(listing)
    pages = F.when(F.col("valid"), F.ceil(F.lit(total) / F.col("size")).cast("bigint"))
    return p.select("request_id", F.col("page").cast("int").alias("page"), F.col("size").cast("int").alias("size"),
                    "valid", F.lit(total).cast("bigint").alias("total"), pages.alias("total_pages"))


def sort_columns(terms: list[tuple[str, str]], spec: TableSpec = CUSTOMER) -> list[Column]:
    """Sort expressions for (column, direction) terms: nulls lowest, key breaking ties."""
    out, seen = [], set()
    for name, direction in terms:
        if name in seen:
            continue
        seen.add(name)
        c = F.col(name)
        out.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_first())
    if spec.key not in seen:
        out.append(F.col(spec.key).asc())
    return out


def _strip(s: Column) -> Column:
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def sort_order_key(sort: Column, spec: TableSpec = CUSTOMER) -> Column:
    """A listing request's normalised sort order as one string, computed in Spark.

    Terms are 'jsonKey' or 'jsonKey,asc|desc' (default asc); unknown keys are dropped and a
    column named twice keeps its first place. The key lists 'column direction' pairs joined
    by commas, e.g. ``customer_name desc,reg_status asc``; an empty key means table-key order.
    """
    by_json_key = F.create_map(*[F.lit(v) for c in spec.columns for v in (c.json_key, c.name)])

    def term(t: Column) -> Column:
        parts = F.split(t, ",")
        desc = F.lower(_strip(F.get(parts, 1))) == "desc"
        return F.struct(F.try_element_at(by_json_key, _strip(F.get(parts, 0))).alias("name"),
                        F.when(desc, "desc").otherwise("asc").alias("dir"))

    known = F.filter(F.transform(F.coalesce(sort, F.array().cast("array<string>")), term),
                     lambda x: x["name"].isNotNull())
    first = F.filter(known, lambda x, i: ~F.exists(F.slice(known, 1, i), lambda y: y["name"] == x["name"]))
    return F.array_join(F.transform(first, lambda x: F.concat_ws(" ", x["name"], x["dir"])), ",")


def parse_order_key(key: str) -> tuple[tuple[str, str], ...]:
    """The (column, direction) terms of a key made by ``sort_order_key``."""
    return tuple(tuple(t.split(" ")) for t in key.split(",") if t)


def sort_rows(table: DataFrame, terms: list[tuple[str, str]], work_path: str) -> DataFrame:
    """Every row with ``pos``, its 1-based place in the order of ``terms``."""
    rows = CUSTOMER.select_in_order(table)
    return global_positions(rows, sort_columns(terms), work_path)


# Slices that the orders of one run have together at most, and rows of a slice to aim at.
MAX_SLICES = 4_000_000
SLICE_ROWS = 1000


def _order_until_key(order_key: str, spec: TableSpec = CUSTOMER) -> Order:
    """The terms of a normalised order up to the table key, which decides every tie."""
    terms = []
    for term in [*parse_order_key(order_key), (spec.key, "asc")]:
        terms.append(term)
        if term[0] == spec.key:
            break
    return tuple(terms)


def _ranking_order(orders: list[Order], spec: TableSpec = CUSTOMER) -> list[Column]:
    """Sort expressions for rows of several orders, each row with its ``_order``."""
    out = []
    for place in range(max(map(len, orders))):
        for column in spec.columns:
            for direction in ("asc", "desc"):
                of = [n for n, o in enumerate(orders) if o[place:place + 1] == ((column.name, direction),)]
                if of:
                    value = F.when(F.element_at(F.lit([n in of for n in range(len(orders))]), F.col("_order") + 1),
                                   F.col(column.name))
                    out.append(value.desc_nulls_last() if direction == "desc" else value.asc_nulls_first())
    return out


def page_rows(listing: DataFrame, table: DataFrame, total: int, work: str) -> DataFrame:
    """Rows of every listing request's page, with ``pos`` the place within the page.

    Requests are grouped by their normalised sort order, computed in Spark. All orders are cut into
    slices together (see ``tidemark.operators.slices``): the table is read once to count the rows of
    each slice and once to rank those slices that a page touches. Requests meet slices and ranked
    rows through equi-joins on 1000-row blocks of positions.
    """
    spark = listing.sparkSession
    params = page_parameters(listing).where("valid").withColumn("_order_key", sort_order_key(F.col("sort")))
    params = (params.withColumn("_start", F.col("page").cast("bigint") * F.col("size"))
              .withColumn("_end", F.col("_start") + F.col("size")).where(F.col("_start") < F.lit(total)))
    # One row per distinct normalised order, whatever the number of requests: an order is a
    # sequence of distinct table columns with a direction each, so there are at most
    # sum over k of P(5, k) * 2^k = 6331 of them for the five columns.
    keys = {r["_order_key"]: _order_until_key(r["_order_key"]) for r in params.select("_order_key").distinct().collect()}
    if not keys:
        return spark.createDataFrame([], "request_id bigint, pos int, customer_id bigint, customer_name string, "
                                         "reg_email string, reg_mob string, reg_status int")
    orders = sorted(set(keys.values()))
    order_map = spark.createDataFrame([(orders.index(o), k) for k, o in keys.items()], "_order int, _order_key string")

    rows = CUSTOMER.select_in_order(table)
    cuts = min(4096, total // SLICE_ROWS, MAX_SLICES // len(orders))
    slices = Slices(orders, rows.sample(min(1.0, cuts / total), seed=1).toArrow())
    width = slices.width
    counts = rows.mapInArrow(slices.count, "_at bigint, _n bigint").groupBy("_at").agg(F.sum("_n").alias("_n"))
    counts = counts.withColumn("_order", F.floor(F.col("_at") / width).cast("int"))
    # At most 4097 slices per order.
    upto = F.sum("_n").over(Window.partitionBy("_order").orderBy("_at"))
    begun = materialize(counts.select("_at", "_order", (upto - F.col("_n")).alias("_first"), upto.alias("_next")),
                        f"{work}/slices")

    def blocks(start: str, end: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(start) / MAX_PAGE_SIZE), F.floor((F.col(end) - 1) / MAX_PAGE_SIZE)))

    req = params.join(F.broadcast(order_map), "_order_key").withColumn("_block", blocks("_start", "_end"))
    asked = req.select("_order", "_block", "_start", "_end").distinct()
    touched = (begun.withColumn("_block", blocks("_first", "_next")).join(asked, ["_order", "_block"])
               .where((F.col("_start") < F.col("_next")) & (F.col("_end") > F.col("_first"))))
    touched = materialize(touched.select("_at", "_order", "_first").distinct(), f"{work}/touched")
    # One number per slice, so at most MAX_SLICES of them.
    wanted = np.zeros(len(orders) * width, dtype=bool)
    wanted[touched.select("_at").toArrow()["_at"].to_numpy()] = True

    @F.arrow_udf("array<bigint>")
    def slices_of(a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array, e: pa.Array) -> pa.Array:
        return slices.wanted(dict(zip(CUSTOMER.names, (a, b, c, d, e), strict=True)), wanted)

    found = rows.withColumn("_at", F.explode(slices_of(*CUSTOMER.names))).join(touched, "_at")
    place = F.row_number().over(Window.partitionBy("_at").orderBy(*_ranking_order(orders)))
    ranked = found.withColumn("_pos", F.col("_first") + place - 1)
    ranked = ranked.withColumn("_block", F.floor(F.col("_pos") / MAX_PAGE_SIZE)).drop("_at", "_first")
    hit = req.join(ranked, ["_order", "_block"]).where((F.col("_pos") >= F.col("_start")) & (F.col("_pos") < F.col("_end")))
    return hit.select("request_id", (F.col("_pos") - F.col("_start")).cast("int").alias("pos"), *CUSTOMER.names)
