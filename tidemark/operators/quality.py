"""Checks and summaries of the stored table: rule audit, distinct estimates, identity groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.integers import INT32_MAX, INT32_MIN
from tidemark.operators.components import connected_components
from tidemark.session import materialize
from tidemark.spec import CUSTOMER, TableSpec


def audit_rows(table: DataFrame, spec: TableSpec = CUSTOMER) -> DataFrame:
    """Rows breaking a table rule, each with the list of every rule it breaks, in rule order.

    Rules: a null value column, a string over its limit (code points), a key outside 32 bits,
    and a phone shared with another row. Phone sharing is found with a per-phone count joined
    back, never with a window over a phone group.
    """
    shared = (table.where(F.col("reg_mob").isNotNull()).groupBy("reg_mob").agg(F.count("*").alias("_n"))
              .where(F.col("_n") > 1).select("reg_mob", F.lit(True).alias("_shared")))
    t = table.join(shared, "reg_mob", "left")
    short = {"customer_name": "name", "reg_email": "email", "reg_mob": "mobile", "reg_status": "status"}
    checks: list[Column] = []
    for c in spec.value_columns:
        checks.append(F.when(F.col(c.name).isNull(), F.lit(f"null_{short[c.name]}")))
    for c in spec.string_columns:
        checks.append(F.when(F.length(c.name) > c.max_length, F.lit(f"{short[c.name]}_too_long")))
    checks.append(F.when(~F.col(spec.key).between(INT32_MIN, INT32_MAX), F.lit("id_over_32_bits")))
    checks.append(F.when(F.col("_shared"), F.lit("shared_mobile")))
    problems = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (t.select(F.col(spec.key).cast("bigint").alias(spec.key), problems.alias("problems"))
            .where(F.size("problems") > 0))


def distinct_estimate(df: DataFrame, group_cols: list[str], value: Column, exact_below: int = 2000,
                      rsd: float = 0.01) -> DataFrame:
    """Per group: exact row count ``rows`` and an estimate ``distinct`` of distinct non-null values.

    A HyperLogLog++ sketch (one partial sketch per task, merged per group) sizes every group
    in one pass. Groups whose estimate is below ``exact_below`` are then counted exactly,
    reading only their rows, so small groups are exact while large ones cost no extra shuffle
    of their values.
    """
    base = df.select(*group_cols, value.alias("_v"))
    est = base.groupBy(*group_cols).agg(F.count("*").alias("rows"),
                                        F.approx_count_distinct("_v", rsd).alias("_approx"))
    est = materialize(est, _scratch(df, "distinct-estimate"))
    small = est.where(F.col("_approx") < exact_below).select(*group_cols)
    exact = (base.join(small, [base[c].eqNullSafe(small[c]) for c in group_cols], "left_semi")
             .groupBy(*group_cols).agg(F.count_distinct("_v").alias("_exact")))
    joined = est.join(exact, [est[c].eqNullSafe(exact[c]) for c in group_cols], "left")
    return joined.select(*[est[c] for c in group_cols], "rows",
                         F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias("distinct"))


def _scratch(df: DataFrame, label: str) -> str:
    from tidemark.session import run_folder
    return run_folder(df.sparkSession, label) + "/data"


def phone_key(mob: Column) -> Column:
    """Digits of a phone number only; empty means no key."""
    k = F.regexp_replace(mob, "[^0-9]", "")
    return F.when(F.length(k) > 0, k)


def email_key(email: Column) -> Column:
    """E-mail without surrounding white space, lower-cased; empty means no key."""
    k = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(F.length(k) > 0, k)


def identity_groups(table: DataFrame, work: str) -> DataFrame:
    """Connected groups of customers linked by a shared phone key or e-mail key.

    Every key links its customers to the least of them, one row per customer and key however
    many share it; the groups are the connected components of those links.
    """
    edges = (table.select(F.col(CUSTOMER.key).cast("bigint").alias("cid"),
                          F.array(F.concat(F.lit("p:"), phone_key(F.col("reg_mob"))),
                                  F.concat(F.lit("e:"), email_key(F.col("reg_email")))).alias("_k"))
             .select("cid", F.explode("_k").alias("k")).where(F.col("k").isNotNull()))
    edges = materialize(edges, f"{work}/edges")
    least = edges.groupBy("k").agg(F.min("cid").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(edges.join(least, "k").select("cid", "first"), f"{work}/groups")
    labels = (table.select(F.col(CUSTOMER.key).cast("bigint").alias("cid"))
              .join(groups.withColumnRenamed("node", "cid"), "cid", "left")
              .select("cid", F.coalesce("component", "cid").alias("label")))
    labels = materialize(labels, f"{work}/labels")
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("cid").alias("customer_id"), F.col("label").alias("group_id"), "group_size"))
