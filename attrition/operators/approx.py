"""Approximate distribution reports for very large inputs.

Quantiles use ``percentile_approx`` (a mergeable sketch, accuracy 1/10000)
and distinct counts use HyperLogLog sketches (``hll_sketch_agg``); both are
partial aggregates, so no group is ever collected whole.  Distinct counts of
small groups, where a sketch's relative error matters most, are recounted
exactly over just those groups' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.text import canonical_card_type, reason_code
from attrition.operators.analyses import distinct_tickets, lifetime_spend
from attrition.sources.activity import parse_month

ACCURACY = 10000
# log2 of the HLL sketch's register count: relative standard error about
# 1.04 / sqrt(2^16) = 0.4%, so a 2% bound is five standard errors.  Small
# sketches stay in an exact list mode and only grow for big groups.
LG_K = 16
# Groups estimated below this size are recounted exactly.
EXACT_BELOW = 1000


def _approx_distinct(df: DataFrame, keys: list[str], value: str, out: str,
                     extra_aggs: list | None = None) -> DataFrame:
    """Per group: sketch-based distinct count of ``value``, exact for small groups.

    The per-group estimates (one row per group) are checkpointed.  Groups
    estimated below ``EXACT_BELOW`` are then recounted exactly from just
    their rows; when there are none -- the usual case at scale -- the data is
    scanned only once.
    """
    est_col = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), LG_K))
    est = (df.groupBy(*keys).agg(est_col.alias("_est"), *(extra_aggs or []))
           .checkpoint(eager=True))
    small = est.filter(F.col("_est") < EXACT_BELOW).select(*keys)
    if small.isEmpty():
        return est.withColumnRenamed("_est", out).withColumn(out, F.col(out).cast("long"))
    exact = (df.join(small, keys, "left_semi")
             .groupBy(*keys).agg(F.countDistinct(value).alias("_exact")))
    merged = est.alias("e").join(
        exact.alias("x"),
        [F.col(f"e.{k}").eqNullSafe(F.col(f"x.{k}")) for k in keys], "left")
    return merged.select(*[F.col(f"e.{k}").alias(k) for k in keys],
                         F.coalesce(F.col("x._exact"), F.col("e._est")).cast("long").alias(out),
                         *[F.col(f"e.{c}") for c in est.columns if c not in keys and c != "_est"])


def approx_active_accounts_per_month(raw: DataFrame) -> DataFrame:
    """Estimated distinct accounts and exact valid rows per month, read
    straight from the raw feed (every stored row with a readable month)."""
    valid = raw.select("customer_id", parse_month("activity_month").alias("activity_month")).filter(
        F.col("activity_month").isNotNull())
    return _approx_distinct(valid, ["activity_month"], "customer_id", "accounts",
                            [F.count(F.lit(1)).alias("rows")]).select("activity_month", "accounts", "rows")


def approx_callers_by_reason(tickets: DataFrame) -> DataFrame:
    """Estimated distinct callers and exact distinct tickets per reason code."""
    t = distinct_tickets(tickets.filter(F.col("customer_id").isNotNull()), "customer_id", "reason").select(
        "customer_id", reason_code("reason").alias("reason_code"))
    return _approx_distinct(t, ["reason_code"], "customer_id", "callers",
                            [F.count(F.lit(1)).alias("tickets")]).select("reason_code", "callers", "tickets")


def approx_spend_quantiles_by_card_type(ca: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate quartiles and 95th percentile of lifetime spend per card type."""
    spend = lifetime_spend(ca).filter(F.col("lifetime_spend").isNotNull())
    joined = spend.join(customers.select("customer_id", canonical_card_type("card_type").alias("card_type")),
                        "customer_id", "inner")
    q = F.percentile_approx("lifetime_spend", [0.25, 0.5, 0.75, 0.95], ACCURACY)
    grouped = joined.groupBy("card_type").agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
    return grouped.select("card_type", "customers",
                          *[F.col("_q")[i].cast("decimal(28,2)").alias(n)
                            for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def approx_median_spend_by_month(ca: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of account spend per month."""
    rows = ca.filter(F.col("total_spend").isNotNull())
    q = F.percentile_approx("total_spend", [0.5, 0.9], ACCURACY)
    grouped = rows.groupBy("activity_month").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return grouped.select("activity_month", "rows",
                          F.col("_q")[0].cast("decimal(18,2)").alias("median_spend"),
                          F.col("_q")[1].cast("decimal(18,2)").alias("p90_spend"))


def heavy_activity_accounts(raw: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """Accounts holding an outsized share of stored activity rows.

    Rows are counted per account with a partial aggregate (the hot account
    collapses map-side), so shares are exact; the threshold sits between the
    0.05% an ordinary account never reaches and the 0.1% a heavy one always
    does.
    """
    total = raw.select("customer_id").count()
    per = raw.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    share = F.col("_rows") / F.lit(float(max(total, 1)))
    return (per.filter(share >= min_share)
            .select("customer_id", share.alias("share"), F.col("_rows").cast("long").alias("rows_estimate")))
