"""Named jobs over a folder of the service's tables.

Every function here takes a SparkSession and the folder holding the ``<table>.parquet``
tables, runs one job over the whole tables, and returns its result as a DataFrame. Jobs
that write (new table versions, quarantines, audits, checkpoints) do so under a fresh
folder inside the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.integers import is_strict_int32, strict_int32
from tidemark.functions.json_text import clean_line, is_one_object, json_values
from tidemark.operators import arrivals as AR
from tidemark.operators import as_of as AO
from tidemark.operators import change_log as C
from tidemark.operators import change_reports as CR
from tidemark.operators import erasure as ER
from tidemark.operators import export as X
from tidemark.operators import landed_reports as LR
from tidemark.operators import legacy as G
from tidemark.operators import lookups as L
from tidemark.operators import quality as Q
from tidemark.operators import sync_script as SY
from tidemark.operators import timeline as TL
from tidemark.operators import validation as V
from tidemark.operators.ranking import global_positions
from tidemark.plans import bulk_load as B
from tidemark.session import materialize, run_folder
from tidemark.sources import tables as T
from tidemark.sources.file_sets import without_records
from tidemark.sources.landed import LINE_KEY, current_lines, distinct_lines, is_skipped_name
from tidemark.sources.table_store import TableStore
from tidemark.spec import CUSTOMER

# ---------------------------------------------------------------------------------------
# Parsing and checking landed lines
# ---------------------------------------------------------------------------------------


def parse_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed line parsed as one JSON object into the five fields as text."""
    lines = distinct_lines(T.landed_lines(spark, tables_dir))
    return V.parse_lines(lines).select(*LINE_KEY, "is_object", *CUSTOMER.names)


def json_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and values (as text, ordered by key) of every distinct one-object landed line."""
    lines = distinct_lines(T.landed_lines(spark, tables_dir))
    keys, vals = json_values(F.col("value"))
    return (lines.where(is_one_object(clean_line(F.col("value"))))
            .select(*LINE_KEY, keys.alias("keys"), vals.alias("vals")))


def cast_ints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict 32-bit conversion of the id and status text of every one-object landed line."""
    parsed = V.parse_lines(distinct_lines(T.landed_lines(spark, tables_dir)))
    idt, st = F.col("customer_id"), F.col("reg_status")
    return parsed.where("is_object").select(
        *LINE_KEY,
        idt.alias("id_text"), strict_int32(idt).alias("customer_id"), is_strict_int32(idt).alias("id_ok"),
        st.alias("status_text"), strict_int32(st).alias("reg_status"), is_strict_int32(st).alias("status_ok"),
    )


def _checked_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with their reasons; the per-line checks are written once and reused."""
    work = run_folder(spark, "checked-lines")
    checked = materialize(V.check_lines(current_lines(T.landed_lines(spark, tables_dir))), f"{work}/parsed")
    return V.with_reasons(checked, T.customers(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first refusal reason of every current landed line, or null when it would load."""
    return _checked_current(spark, tables_dir).select(*LINE_KEY, "reason")


def bind_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current landed lines that pass the per-line checks, bound by key name to table columns."""
    lines = current_lines(T.landed_lines(spark, tables_dir))
    return V.bind_columns(V.check_lines(lines))


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused current lines counted per file and reason, with the first refused line number."""
    checked = _checked_current(spark, tables_dir)
    return (checked.where(F.col("reason").isNotNull())
            .groupBy("file_name", "generation", "reason")
            .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line")))


# ---------------------------------------------------------------------------------------
# Bulk loads
# ---------------------------------------------------------------------------------------


def _bulk(spark: SparkSession, tables_dir: str, label: str, on_error: str = "quarantine"):
    work = run_folder(spark, label)
    result = B.import_jsonl(spark, T.landed_lines(spark, tables_dir), T.customers(spark, tables_dir),
                            work, on_error=on_error)
    return work, result


def import_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load every current landed file; returns the new customer table."""
    _, result = _bulk(spark, tables_dir, "import-jsonl")
    return result.table()


def import_jsonl_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine written by a bulk load: refused lines with text and reason."""
    work, _ = _bulk(spark, tables_dir, "import-jsonl")
    return spark.read.parquet(f"{work}/quarantine")


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-file audit written by a bulk load."""
    work, _ = _bulk(spark, tables_dir, "import-jsonl")
    return spark.read.parquet(f"{work}/audit")


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after a bulk load and a second try of its refused lines, with the corrections people typed."""
    work, result = _bulk(spark, tables_dir, "quarantine-replay")
    return B.replay_quarantine(result.store, spark.read.parquet(f"{work}/quarantine"),
                               T.read_table(spark, tables_dir, "line_fixes"), f"{work}/replay")


def import_jsonl_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fail-mode bulk load: the verdict, with the first refused line when the load is refused."""
    work = run_folder(spark, "import-jsonl-strict")
    result = B.import_jsonl(spark, T.landed_lines(spark, tables_dir), T.customers(spark, tables_dir),
                            work, on_error="fail")
    return B.strict_verdict(result.checked)


# ---------------------------------------------------------------------------------------
# Scans, exports and lookups
# ---------------------------------------------------------------------------------------



def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the customer table, read back from a published table version."""
    store = TableStore(spark, run_folder(spark, "scan-table") + "/table")
    store.publish(CUSTOMER.select_in_order(T.customers(spark, tables_dir)), sort_within=["customer_id"])
    return store.read()


def export_table_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table written as camelCase JSON lines, read back as (customer_id, json)."""
    path = run_folder(spark, "export-table-json") + "/json"
    X.write_json_lines(T.customers(spark, tables_dir), path)
    return X.read_json_lines(spark, path)


def find_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id lookup answered in one join against the customer table."""
    out = L.find_by_id(T.lookup_requests(spark, tables_dir), T.customers(spark, tables_dir))
    return out.drop("requested_at")


def find_by_mobile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone lookup answered: found, not_found or ambiguous, with the row when found."""
    out = L.find_by_mobile(T.lookup_requests(spark, tables_dir), T.customers(spark, tables_dir))
    return out.drop("requested_at")


def phone_lookup_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone lookup answered however the number is typed: blanks, dashes and a leading plus don't count."""
    out = L.find_by_mobile(T.lookup_requests(spark, tables_dir), T.customers(spark, tables_dir), L.phone_key)
    return out.drop("requested_at")


def lookup_as_of_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id lookup answered against the table as it stood when the lookup arrived: the
    initial table with the change requests received by then applied in seq order."""
    work = run_folder(spark, "lookup-as-of")
    ops = C.request_ops(T.change_requests(spark, tables_dir), T.seed_rows(spark, tables_dir))
    return AO.lookup_as_of(T.lookup_requests(spark, tables_dir), ops, T.customers(spark, tables_dir), work)


def ambiguous_mobiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones held by more than one customer."""
    return L.ambiguous_mobiles(T.customers(spark, tables_dir))


def lookup_outcomes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup outcomes counted per UTC day and route kind."""
    return L.lookup_outcomes_by_day(T.lookup_requests(spark, tables_dir), T.customers(spark, tables_dir))


def top_requested_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested valid ids."""
    return L.top_requested_ids(T.lookup_requests(spark, tables_dir), 10)


def approx_hot_lookup_args(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup arguments asked for in more than 1% of their route's requests."""
    return L.hot_arguments(T.lookup_requests(spark, tables_dir), 0.01)


def _total_rows(spark: SparkSession, tables_dir: str) -> int:
    return T.customers(spark, tables_dir).count()


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table total and the page count each listing request would see."""
    return L.count_pages(T.listing_requests(spark, tables_dir), _total_rows(spark, tables_dir))


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table ordered by name descending, then status ascending, with 1-based positions."""
    work = run_folder(spark, "sort-rows")
    out = L.sort_rows(T.customers(spark, tables_dir), [("customer_name", "desc"), ("reg_status", "asc")],
                      f"{work}/ranked")
    return out.select("pos", *CUSTOMER.names)


def page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of every listing request's page under its sort terms."""
    work = run_folder(spark, "page-rows")
    return L.page_rows(T.listing_requests(spark, tables_dir), T.customers(spark, tables_dir),
                       _total_rows(spark, tables_dir), work)


# ---------------------------------------------------------------------------------------
# Audits and summaries of the stored table
# ---------------------------------------------------------------------------------------


def audit_stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that break a table rule, with every rule each breaks."""
    return Q.audit_rows(T.customers(spark, tables_dir))


def approx_distinct_mobiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: row count and estimated distinct phone numbers."""
    est = Q.distinct_estimate(T.customers(spark, tables_dir), ["reg_status"], F.col("reg_mob"))
    return est.select("reg_status", "rows", F.col("distinct").alias("mobiles"))


def approx_distinct_ids_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current landed file: exact line count and estimated distinct valid customer ids."""
    lines = current_lines(T.landed_lines(spark, tables_dir))
    parsed = V.parse_lines(lines)
    ids = F.when(F.col("is_object"), strict_int32(F.col("customer_id")))
    est = Q.distinct_estimate(parsed, ["file_name", "generation"], ids)
    return est.select("file_name", "generation", F.col("rows").alias("lines"), F.col("distinct").alias("ids"))


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped by shared phone digits or normalised e-mail, transitively."""
    return Q.identity_groups(T.customers(spark, tables_dir), run_folder(spark, "identity-groups"))


# ---------------------------------------------------------------------------------------
# The older customer copy
# ---------------------------------------------------------------------------------------


def evolve_legacy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older table kept as a Parquet table and evolved in place to the current schema."""
    from tidemark.spec import spec_from_frame
    spec = spec_from_frame(T.column_spec(spark, tables_dir))
    work = run_folder(spark, "evolve-legacy")
    name = "legacy_" + work.rsplit("-", 1)[-1]
    return G.evolve_table(spark, T.legacy_details(spark, tables_dir), spec, f"{work}/table", name)


def merge_legacy_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows plus the older copy's customers the current table lacks, written as a new table."""
    merged = G.merge_missing(T.customers(spark, tables_dir), T.legacy_details(spark, tables_dir))
    store = TableStore(spark, run_folder(spark, "merge-legacy") + "/table")
    store.publish(merged, sort_within=["customer_id"])
    return store.read()


def reconcile_legacy_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per older-copy id: whether it is current, and which text columns differ."""
    return G.reconcile(T.legacy_details(spark, tables_dir), T.customers(spark, tables_dir))


# ---------------------------------------------------------------------------------------
# Change requests: decoding, batch writes and the ordered replay
# ---------------------------------------------------------------------------------------



def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request body decoded leniently by key name, with the keys present."""
    return C.decode_records(T.change_requests(spark, tables_dir))


def dedupe_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log with requests captured twice reduced to one copy."""
    return C.distinct_requests(T.change_requests(spark, tables_dir))


def _publish(spark: SparkSession, df: DataFrame, work: str) -> DataFrame:
    store = TableStore(spark, f"{work}/table")
    store.publish(df, sort_within=["customer_id"])
    return store.read()


def _batch(spark: SparkSession, tables_dir: str, kind: str, label: str):
    work = run_folder(spark, label)
    ops = C.ops_of_kind(T.change_requests(spark, tables_dir), kind, refuse_bad_status=(kind == "patch"))
    table, resolved = C.apply_batch(ops, T.customers(spark, tables_dir), work)
    resolved.ops.where(F.col("reason").isNotNull()).select("seq", "reason").write.parquet(f"{work}/refused")
    return work, table, resolved


def save_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All save requests as one batch upsert; unknown or missing ids get generated ids."""
    work, table, _ = _batch(spark, tables_dir, "save", "save-rows")
    return _publish(spark, table, work)


def save_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted save request: the id it was saved under, whether it inserted, and its values."""
    _, _, resolved = _batch(spark, tables_dir, "save", "save-rows")
    return C.save_responses(resolved)


def export_saved_rows_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved rows as the save route returns them: camelCase JSON with nulls written."""
    _, _, resolved = _batch(spark, tables_dir, "save", "save-rows")
    return C.save_responses(resolved).select("seq", X.row_json().alias("json"))


def save_rows_keep_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch upsert that keeps a supplied unknown id instead of generating one."""
    work = run_folder(spark, "save-rows-keep-ids")
    ops = C.ops_of_kind(T.change_requests(spark, tables_dir), "save")
    return _publish(spark, C.keep_ids_upsert(ops, T.customers(spark, tables_dir), work), work)


def generate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive new ids for the save requests whose id is missing or not stored."""
    work = run_folder(spark, "generate-ids")
    table = T.customers(spark, tables_dir)
    dec = C.decode_records(T.change_requests(spark, tables_dir).where(
        (F.col("method") == "POST") & (F.col("route") == C.SAVE_ROUTE)))
    # Written once, as numbering reads its input twice.
    dec = materialize(dec.select("seq", "ok", "customer_id"), f"{work}/decoded").where("ok")
    keys = table.select(F.col("customer_id").cast("bigint").alias("_k"))
    new_rows = dec.join(keys, dec["customer_id"].cast("bigint") == keys["_k"], "left_anti")
    max_row = table.agg(F.max(F.col("customer_id").cast("bigint"))).first()
    return C.new_row_ids(new_rows, int(max_row[0] or 0), work)


def replace_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All replace requests as one batch: whole-row replacement, inserts for unknown path ids."""
    work, table, _ = _batch(spark, tables_dir, "put", "replace-rows")
    return _publish(spark, table, work)


def patch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All patch requests applied in seq order: only present fields change, null clears."""
    work, table, _ = _batch(spark, tables_dir, "patch", "patch-rows")
    return _publish(spark, table, work)


def delete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers removed by the delete requests; unknown or invalid ids change nothing."""
    work, table, _ = _batch(spark, tables_dir, "delete", "delete-rows")
    return _publish(spark, table, work)


def apply_change_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change request as one batch against the table as it was before the batch."""
    work = run_folder(spark, "apply-change-batch")
    ops = C.request_ops(T.change_requests(spark, tables_dir), T.seed_rows(spark, tables_dir))
    table, resolved = C.apply_batch(ops, T.customers(spark, tables_dir), work)
    return _publish(spark, table, work)


def seed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four seed rows saved into the table by the save rule, in ascending seed id order."""
    work = run_folder(spark, "seed-table")
    table, _ = C.replay(C.seed_ops(T.seed_rows(spark, tables_dir)), T.customers(spark, tables_dir), work)
    return _publish(spark, table, work)


def _replay(spark: SparkSession, tables_dir: str, label: str):
    work = run_folder(spark, label)
    ops = C.request_ops(T.change_requests(spark, tables_dir), T.seed_rows(spark, tables_dir))
    table, resolved = C.replay(ops, T.customers(spark, tables_dir), work)
    resolved.ops.where(F.col("reason").isNotNull()).select("seq", "method", "route", "reason").write.parquet(
        f"{work}/refused")
    return work, table, resolved


def replay_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table after every change request applied in seq order."""
    work, table, _ = _replay(spark, tables_dir, "replay-change-log")
    return _publish(spark, table, work)


def change_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ordered replay did with each request."""
    _, _, resolved = _replay(spark, tables_dir, "replay-change-log")
    return C.outcomes(resolved)


def customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every customer row under the change log, written as a history table."""
    work, _, resolved = _replay(spark, tables_dir, "customer-versions")
    hist = C.versions(resolved, T.customers(spark, tables_dir), f"{work}/scan")
    hist.write.parquet(f"{work}/history")
    return spark.read.parquet(f"{work}/history")


def table_change_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers added, removed or changed by the replay, with the changed columns."""
    _, after, _ = _replay(spark, tables_dir, "table-change-diff")
    before = CUSTOMER.select_in_order(T.customers(spark, tables_dir))
    return C.diff_tables(before, after)


def erase_deleted_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that other tables still hold on deleted customers; those tables are written without them.

    Only files that hold such a record are written anew."""
    work, _, resolved = _replay(spark, tables_dir, "erase-deleted")
    tables = {name: T.read_table(spark, tables_dir, name) for name in ER.RECORD_KEYS}
    found = materialize(ER.records_of_deleted(C.outcomes(resolved), *tables.values()), f"{work}/found")
    for name, keys in ER.RECORD_KEYS.items():
        listed = found.where(F.col("table_name") == name).select(*keys).distinct()
        without_records(tables[name], listed, keys, f"{work}/{name}")
    return found


# ---------------------------------------------------------------------------------------
# Arrival notices, landed-line reports, inserts and change-log reports
# ---------------------------------------------------------------------------------------



def dedupe_arrival_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per arrival notice with its first delivery and number of deliveries."""
    return AR.first_deliveries(T.file_arrivals(spark, tables_dir)).select(
        "event_id", "bucket", "name", "generation", "size_bytes", "content_type", "time_created",
        "first_delivered_at", "deliveries")


def unloadable_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced object versions with no landed line."""
    return AR.unloadable(T.file_arrivals(spark, tables_dir), T.landed_lines(spark, tables_dir))


def unannounced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed object versions no notice of the watched bucket names."""
    return AR.unannounced(T.file_arrivals(spark, tables_dir), T.landed_lines(spark, tables_dir))


def overwritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names with several versions and how many lines the latest kept."""
    return AR.overwritten(T.landed_lines(spark, tables_dir))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: approximate median and 95th percentile of creation-to-delivery delay."""
    return AR.delay_quantiles(T.file_arrivals(spark, tables_dir))


def repeated_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts that land on two or more current lines."""
    return LR.repeated_records(current_lines(T.landed_lines(spark, tables_dir)))


def _bound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.bind_columns(V.check_lines(current_lines(T.landed_lines(spark, tables_dir))))


def landed_id_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival month: bound records and how many collide with stored or repeated ids."""
    return LR.id_overlap(_bound(spark, tables_dir), T.customers(spark, tables_dir))


def insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed landed records inserted under their own ids, conflicting ids refused."""
    work = run_folder(spark, "insert-rows")
    table = LR.insert_rows(_bound(spark, tables_dir), T.customers(spark, tables_dir))
    return _publish(spark, table, work)


def insert_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming landed records an insert refuses for key conflicts."""
    return LR.insert_conflicts(_bound(spark, tables_dir), T.customers(spark, tables_dir))


def sample_refused_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of refused landed lines, with reasons and text."""
    return LR.sample_refused(_checked_current(spark, tables_dir), fraction, seed)


def change_activity_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per targeted customer id: change requests by method, first and last arrival."""
    return CR.activity_by_customer(T.change_requests(spark, tables_dir))


def late_change_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change requests received before an earlier-numbered one, and by how much."""
    return CR.late_requests(T.change_requests(spark, tables_dir), run_folder(spark, "late-requests") + "/ranged")


def reimport_is_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after running the same bulk load twice; the second run adds nothing."""
    work = run_folder(spark, "reimport")
    lines = T.landed_lines(spark, tables_dir)
    first = B.import_jsonl(spark, lines, T.customers(spark, tables_dir), f"{work}/first")
    second = B.import_jsonl(spark, lines, first.table(), f"{work}/second",
                            loaded_files=spark.read.parquet(f"{work}/first/loaded_files"))
    return second.table()


# ---------------------------------------------------------------------------------------
# File loads and service writes together, in time order
# ---------------------------------------------------------------------------------------

ORDER_COLUMNS = ["_t", "_type", "event_id", "seq", "_sub"]


def _loading_notices(arrivals: DataFrame, lines: DataFrame, bucket: str = "inbound-customers") -> DataFrame:
    """Notices that load a file: first delivery per notice, name not skipped, object with lines,
    and the earliest such notice of each object version."""
    notices = (arrivals.where(F.col("bucket") == bucket).groupBy("event_id")
               .agg(F.min("name").alias("file_name"), F.min("generation").alias("generation"),
                    F.min("delivered_at").alias("first_delivered_at")))
    notices = notices.where(~is_skipped_name(F.col("file_name")))
    objects = lines.select("file_name", "generation").distinct()
    with_lines = notices.join(objects, ["file_name", "generation"], "left_semi")
    first = with_lines.groupBy("file_name", "generation").agg(
        F.min(F.struct("first_delivered_at", "event_id")).alias("_f"))
    return first.select("file_name", "generation", F.col("_f.first_delivered_at").alias("first_delivered_at"),
                        F.col("_f.event_id").alias("event_id"))


def _load_ops(loading: DataFrame, lines: DataFrame, work: str) -> DataFrame:
    """One operation per line of a loaded file; lines failing the per-line checks or repeating
    an id within their file are refused whatever the table holds."""
    file_lines = distinct_lines(lines.join(loading.select("file_name", "generation"),
                                           ["file_name", "generation"], "left_semi")).join(
        loading, ["file_name", "generation"])
    checked = materialize(V.check_lines(file_lines).select(*loading.columns, "line_no", *CUSTOMER.names, "pre_reason"),
                          f"{work}/parsed")
    good = checked.where(F.col("pre_reason").isNull())
    per_file = good.groupBy("file_name", "generation", F.col("customer_id").cast("bigint").alias("_k")).agg(
        F.count("*").alias("_copies"))
    flagged = checked.join(per_file, (checked["file_name"] == per_file["file_name"])
                           & (checked["generation"] == per_file["generation"])
                           & (checked["customer_id"].cast("bigint") == per_file["_k"]), "left") \
        .drop(per_file["file_name"]).drop(per_file["generation"])
    reason = F.coalesce(F.col("pre_reason"), F.when(F.col("_copies") > 1, F.lit("duplicate_key")))
    return flagged.select(
        F.col("first_delivered_at").alias("_t"), F.lit(0).alias("_type"), F.col("line_no").cast("bigint").alias("_sub"),
        F.lit("load").alias("kind"), F.col("customer_id").cast("bigint").alias("x"), reason.alias("reason"),
        *[F.col(c) for c in C.VALUES], *[F.lit(True).alias(f"set_{c}") for c in C.VALUES],
        F.lit(None).cast("bigint").alias("seq"), "event_id", "file_name", "generation", "line_no")


def _in_time_order(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, TL.TimelineResult]:
    """Every loading notice and every change request, applied in time order; refused ones are written."""
    work = run_folder(spark, label)
    lines = T.landed_lines(spark, tables_dir)
    loads = _load_ops(_loading_notices(T.file_arrivals(spark, tables_dir), lines), lines, work)
    reqs = C.request_ops(T.change_requests(spark, tables_dir), T.seed_rows(spark, tables_dir)) \
        .where(F.col("kind") != "seed")
    # Ordering reads its input twice; written first, the bodies are decoded once.
    reqs = materialize(reqs, f"{work}/requests").select(
        F.col("received_at").alias("_t"), F.lit(1).alias("_type"), F.col("sub").cast("bigint").alias("_sub"), "kind", "x", "reason",
        *[F.col(c) for c in C.VALUES], *[F.col(f"set_{c}") for c in C.VALUES], "seq",
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("generation"), F.lit(None).cast("int").alias("line_no"))
    ops = loads.unionByName(reqs)
    ordered = global_positions(ops, [F.col(c) for c in ORDER_COLUMNS], f"{work}/order", name="_ord")
    result = TL.apply_in_time_order(ordered.drop("_t", "_type", "_sub"), T.customers(spark, tables_dir), work)
    refused = result.ops.where(F.col("outcome") == "refused")
    refused.where(F.col("kind") == "load").select("event_id", "file_name", "generation", "line_no", "reason") \
        .write.parquet(f"{work}/refused_lines")
    refused.where(F.col("kind") != "load").select("seq", "kind", "reason").write.parquet(f"{work}/refused_requests")
    return work, result


def loads_and_saves_in_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after every loading notice and every change request, applied in time order."""
    work, result = _in_time_order(spark, tables_dir, "loads-and-saves")
    return _publish(spark, result.table, work)


def mysql_sync_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The MySQL statements that bring a copy of the stored table up to date with all loads and writes.

    They are also written as script files."""
    work, result = _in_time_order(spark, tables_dir, "mysql-sync")
    statements = materialize(SY.sync_statements(T.customers(spark, tables_dir), result.table), f"{work}/statements")
    SY.write_script(statements, f"{work}/script")
    return statements


def trace_stored_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every value of the final table, the landed line or write request that last set it."""
    work, result = _in_time_order(spark, tables_dir, "trace-values")
    return materialize(TL.trace_values(result.ops, T.customers(spark, tables_dir)), f"{work}/trace")
