"""Data-quality reports on the raw feeds and the key relationships.

The activity feed is raw: resends, restatements, late loads, unreadable
months and a suspense account that books unattributed activity.  These
reports measure each of those so that the feed owner can act, and so that
analysts know what the current-activity view removed.  Every report reduces
rows with a partial (map-side) aggregate before anything is joined, so the
suspense account never travels as one hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition.functions.dates import month_end_micros, whole_days_between
from attrition.functions.exact import round_ratio
from attrition.functions.text import canonical_card_type, reason_code
from attrition.operators.analyses import distinct_tickets
from attrition.sources.activity import keyed_feed, load_order, parse_month

SUSPENSE_ACCOUNT = 7099999999999


def _count():
    return F.count(F.lit(1))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table, stored rows counted."""
    parts = [df.agg(_count().alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def activity_resend_count(raw: DataFrame) -> DataFrame:
    """Stored rows, distinct rows, resent copies and rows sent more than once."""
    groups = raw.groupBy(*raw.columns).agg(_count().alias("_n"))
    totals = groups.agg(
        F.sum("_n").alias("_total"),
        _count().alias("distinct_rows"),
        F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).alias("_keys"),
    )
    total = F.coalesce("_total", F.lit(0)).cast("long")
    return totals.select(
        total.alias("total_rows"),
        "distinct_rows",
        (total - F.col("distinct_rows")).cast("long").alias("resent_rows"),
        F.coalesce("_keys", F.lit(0)).cast("long").alias("keys_with_resends"),
    )


def activity_restatement_report(raw: DataFrame) -> DataFrame:
    """Per month: keys loaded, keys restated (two or more distinct rows) and
    the net spend change restatements made (current minus first load)."""
    keyed = keyed_feed(raw).distinct()
    # First load: earliest load time, then smallest text; current load: latest
    # load time, then smallest text.  Both are fixed-width max_by/min_by
    # aggregates, so this runs as a hash aggregate without sorting the feed.
    first = F.min_by("total_spend", load_order(prefer_short=False))
    current = F.max_by("total_spend", load_order(prefer_short=True))
    per_key = keyed.groupBy("customer_id", "month").agg(
        _count().alias("_rows"), first.alias("_first"), current.alias("_current"))
    restated = F.col("_rows") >= 2
    delta = F.when(restated, F.col("_current") - F.col("_first"))
    return per_key.groupBy(F.col("month").alias("activity_month")).agg(
        _count().alias("valid_keys"),
        F.sum(F.when(restated, 1).otherwise(0)).cast("long").alias("restated_keys"),
        F.coalesce(F.sum(delta), F.lit(0)).cast("decimal(28,2)").alias("spend_delta"),
    )


def late_load_report(raw: DataFrame) -> DataFrame:
    """Rows per month by load delay after the month ends (UTC)."""
    keyed = keyed_feed(raw).distinct()
    delay = whole_days_between(month_end_micros("month"), "loaded_at")
    bucket = (F.when(F.col("delay_days") < 7, F.lit("on_time"))
              .when(F.col("delay_days") < 30, F.lit("late"))
              .otherwise(F.lit("very_late")))
    return (keyed.select(F.col("month").alias("activity_month"), delay.alias("delay_days"))
            .groupBy("activity_month", bucket.alias("bucket"))
            .agg(_count().alias("rows"), F.max("delay_days").cast("int").alias("max_delay_days")))


def activity_month_quarantine_summary(raw: DataFrame) -> DataFrame:
    """Unreadable months by raw text, with the rows and customers carrying them."""
    bad = raw.filter(parse_month("activity_month").isNull())
    return bad.groupBy(F.col("activity_month").alias("activity_month_text")).agg(
        _count().alias("bad_rows"), F.countDistinct("customer_id").alias("customers"))


def suspense_account_monthly(raw: DataFrame, account: int = SUSPENSE_ACCOUNT) -> DataFrame:
    """Monthly rows, spend and transactions of the suspense account and its
    share of the month's valid stored rows."""
    valid = raw.withColumn("_m", parse_month("activity_month")).filter(F.col("_m").isNotNull())
    is_suspense = F.col("customer_id") == F.lit(account)
    grouped = valid.groupBy(F.col("_m").alias("activity_month")).agg(
        F.sum(F.when(is_suspense, 1).otherwise(0)).cast("long").alias("rows"),
        F.sum(F.when(is_suspense, F.col("total_spend"))).cast("decimal(28,2)").alias("net_spend"),
        F.sum(F.when(is_suspense, F.col("transaction_count"))).cast("long").alias("transactions"),
        _count().alias("_all"),
    )
    return (grouped.filter(F.col("rows") > 0)
            .withColumn("share_of_month", round_ratio("rows", "_all", 4))
            .drop("_all"))


def orphan_key_report(customers: DataFrame, labels: DataFrame, raw: DataFrame,
                      tickets: DataFrame) -> DataFrame:
    """Ids in one table with no match in the customer master or label table.

    Each table is first reduced to one row per id with its stored row count
    (the hot suspense account collapses map-side), then left-joined to the id
    sets it is checked against; a missing match marks an orphan.  Left joins
    keep the reduction ahead of the join, where an anti join would be pushed
    below the aggregate and shuffle raw rows.
    """
    def per_id(df):
        return df.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(_count().alias("_rows"))

    def present(df, flag):
        return df.select("customer_id").distinct().withColumn(flag, F.lit(True))

    in_customers, in_labels = present(customers, "_in_c"), present(labels, "_in_l")

    def orphans(ids, checks):
        joined = ids
        for _, ref, _flag in checks:
            joined = joined.join(ref, "customer_id", "left")
        aggs = []
        for name, _ref, flag in checks:
            missing = F.col(flag).isNull()
            aggs += [F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(f"{name}__ids"),
                     F.sum(F.when(missing, F.col("_rows")).otherwise(0)).cast("long").alias(f"{name}__rows")]
        wide = joined.agg(*aggs)
        # One row per check from the single aggregate row (stack unpivots it),
        # so each table is reduced once however many checks read it.
        pairs = ", ".join(f"'{name}', {name}__ids, {name}__rows" for name, _ref, _flag in checks)
        stacked = wide.select(F.expr(f"stack({len(checks)}, {pairs}) as (check_name, _ids, _rows)"))
        return [stacked.select("check_name",
                               F.coalesce(F.col("_ids"), F.lit(0)).cast("long").alias("id_count"),
                               F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("row_count"))]

    parts = (orphans(per_id(labels), [("labels_without_customer", in_customers, "_in_c")])
             + orphans(per_id(customers), [("customers_without_label", in_labels, "_in_l")])
             + orphans(per_id(raw), [("activity_without_customer", in_customers, "_in_c"),
                                     ("activity_without_label", in_labels, "_in_l")])
             + orphans(per_id(tickets), [("tickets_without_customer", in_customers, "_in_c")]))
    anonymous = (tickets.filter(F.col("customer_id").isNull())
                 .agg(F.countDistinct("ticket_id").alias("id_count"), _count().alias("row_count"))
                 .select(F.lit("tickets_without_caller").alias("check_name"), "id_count", "row_count"))
    out = anonymous
    for p in parts:
        out = out.unionByName(p)
    return out


def label_disagreement(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers whose master churn flag differs from the label table (NULL differs)."""
    joined = customers.select("customer_id", F.col("is_churned").alias("master_flag")).join(
        labels.select("customer_id", F.col("is_churned").alias("label_flag"), "churn_month"),
        "customer_id", "inner")
    return joined.filter(~F.col("master_flag").eqNullSafe(F.col("label_flag")))


def customers_without_activity(customers: DataFrame, ca: DataFrame, labels: DataFrame) -> DataFrame:
    """Card members with no current activity (only unreadable rows count as none)."""
    active = ca.select("customer_id")
    return (customers.select("customer_id", "card_type", "signup_date")
            .join(active, "customer_id", "left_anti")
            .join(labels.select("customer_id", "is_churned"), "customer_id", "left"))


def card_type_cleanup(customers: DataFrame) -> DataFrame:
    """Raw card type spellings, their canonical name and customers per spelling."""
    return customers.groupBy(F.col("card_type").alias("raw_card_type")).agg(
        _count().alias("customer_count")
    ).withColumn("canonical", canonical_card_type("raw_card_type")).select(
        "raw_card_type", "canonical", "customer_count")


def ticket_reason_cleanup(tickets: DataFrame) -> DataFrame:
    """Tickets per normalised reason code; free-text notes and missing reasons
    get their own codes."""
    t = distinct_tickets(tickets, "reason", "resolved")
    return t.groupBy(reason_code("reason").alias("reason_code")).agg(
        _count().alias("tickets"),
        F.sum(F.when(F.col("resolved") == 1, 1).otherwise(0)).cast("long").alias("resolved_tickets"),
        F.sum(F.when(F.col("resolved").isNull(), 1).otherwise(0)).cast("long").alias("unknown_resolution"),
    )


def activity_preview(raw: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """A handful of stored rows, as stored; the first ``n`` in ``order_by``
    when given (a top-n sort), else whichever rows are read first."""
    return (raw.orderBy(*order_by) if order_by else raw).limit(n)


def describe_columns(df: DataFrame) -> DataFrame:
    """(col_name, data_type, comment) per column, in table order."""
    rows = [(f.name, f.dataType.simpleString(), None) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "col_name string, data_type string, comment string")

