"""How long members stay, and what the retention desk's contacts are followed by."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.dates import utc_month_start, whole_months_between
from attrition.functions.exact import pct, round_mean
from attrition.functions.text import canonical_card_type, strip_lower
from attrition.operators.analyses import LOW_RISK, segment_rule
from attrition.operators.windows import by_month

# Departures are recorded from the first date on; members still with the company are known up to the last.
OBSERVED_FROM, OBSERVED_TO = dt.date(2025, 1, 1), dt.date(2026, 1, 1)


def survival_curve(customers: DataFrame, labels: DataFrame, start: dt.date = OBSERVED_FROM, end: dt.date = OBSERVED_TO) -> DataFrame:
    """Share of members still there after each month of tenure, per card type.

    Members enter the risk set at the tenure they had when observation began
    (late entry).  Entries, exits and departures are counted per tenure; the
    numbers at risk are running sums of these counts, so members are never
    repeated per month.  The running sums see one row per card type and tenure.
    """
    left = F.col("is_churned") == 1
    members = (customers.where(F.col("signup_date").isNotNull())
               .select("customer_id", canonical_card_type("card_type").alias("card_type"), "signup_date")
               .join(labels.select("customer_id", "is_churned", "churn_month"), "customer_id")
               .withColumn("_from", F.greatest("signup_date", F.lit(start)))
               .withColumn("_to", F.when(left, F.col("churn_month")).otherwise(F.lit(end)))
               .where(F.col("_to") >= F.col("_from")))
    entry, exit_ = whole_months_between("signup_date", "_from"), whole_months_between("signup_date", "_to")
    # Those who exit at a tenure are at risk there, and no longer at the next.
    steps = F.array(F.struct(entry.alias("tenure"), F.lit(1).alias("change"), F.lit(0).alias("churned")),
                    F.struct(exit_.alias("tenure"), F.lit(0).alias("change"), left.cast("int").alias("churned")),
                    F.struct((exit_ + 1).alias("tenure"), F.lit(-1).alias("change"), F.lit(0).alias("churned")))
    counts = (members.select("card_type", F.inline(steps)).groupBy("card_type", "tenure")
              .agg(F.sum("change").alias("change"), F.sum("churned").alias("churned")))
    order = Window.partitionBy("card_type").orderBy("tenure")
    # Between two counted tenures nothing changes; fill in the months there.
    runs = (counts.withColumn("at_risk", F.sum("change").over(order))
            .withColumn("_next", F.lead("tenure").over(order)).where("at_risk > 0"))
    rows = (runs.withColumn("tenure_months", F.explode(F.sequence("tenure", F.col("_next") - 1)))
            .withColumn("churned", F.when(F.col("tenure_months") == F.col("tenure"), F.col("churned")).otherwise(F.lit(0))))
    stay = 1 - F.col("churned") / F.col("at_risk")
    survival = F.product(stay).over(Window.partitionBy("card_type").orderBy("tenure_months"))
    return rows.select("card_type", "tenure_months", F.col("at_risk").cast("long"), F.col("churned").cast("long"), survival.alias("survival"))


def segments_by_month(ca: DataFrame, months: int = 3) -> DataFrame:
    """(customer_id, month, risk_segment): the rule-based segment at the end of
    every calendar month with activity, from the rows up to then; customers
    with fewer than ``months`` rows by then have none."""
    recent = by_month().rowsBetween(-(months - 1), 0)
    seen = F.row_number().over(by_month())
    # As in the current segments, unknown spend counts as 0 once there are older rows.
    spend = F.coalesce(F.sum("total_spend").over(recent), F.when(seen > months, F.lit(0).cast("decimal(28,2)")))
    month = F.trunc("activity_month", "month")
    rows = ca.select("customer_id", month.alias("month"), seen.alias("_seen"), spend.alias("spend"),
                     F.sum("rewards_redeemed_flag").over(recent).alias("rewards"),
                     F.sum("customer_support_calls").over(recent).alias("calls"),
                     F.trunc(F.lead("activity_month").over(by_month()), "month").alias("_next"))
    last_of_month = F.col("_next").isNull() | (F.col("_next") > F.col("month"))
    return (rows.where(last_of_month & (F.col("_seen") >= months))
            .select("customer_id", "month", segment_rule("spend", "rewards", "calls").alias("risk_segment")))


def last_churn_month(labels: DataFrame):
    """The latest recorded departure; outcomes are known up to it."""
    return labels.agg(F.max("churn_month")).first()[0]


def offer_uplift(contacts: DataFrame, ca: DataFrame, labels: DataFrame) -> DataFrame:
    """Churn of at-risk members whom the desk contacted in the month after
    their segment was known, against those it did not, per month and segment."""
    outcome = labels.select("customer_id", "is_churned", "churn_month")
    at_risk = (segments_by_month(ca.join(labels.select("customer_id"), "customer_id", "left_semi"))
               .where(F.col("risk_segment") != LOW_RISK)
               .select("customer_id", "risk_segment", F.add_months("month", 1).alias("contact_month"))
               .where(F.col("contact_month") < F.lit(last_churn_month(labels)))
               .join(outcome, "customer_id")
               .where((F.col("is_churned") == 0) | (F.col("churn_month") > F.col("contact_month"))))
    contacted = contacts.select("customer_id", utc_month_start("contacted_at").alias("contact_month")).distinct().withColumn("_contacted", F.lit(True))
    rows = at_risk.join(contacted, ["customer_id", "contact_month"], "left")

    def count(targeted: bool, churned: bool = False):
        chosen = F.col("_contacted").isNotNull() if targeted else F.col("_contacted").isNull()
        return F.sum((chosen & (F.col("is_churned") == 1) if churned else chosen).cast("int")).cast("long")

    groups = rows.groupBy("contact_month", "risk_segment").agg(
        count(True).alias("targeted"), count(True, True).alias("targeted_churned"),
        count(False).alias("untargeted"), count(False, True).alias("untargeted_churned"))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("targeted", "targeted_churned", "untargeted", "untargeted_churned")}
    difference = exact["untargeted_churned"] * exact["targeted"] - exact["targeted_churned"] * exact["untargeted"]
    return groups.select(
        "contact_month", "risk_segment", "targeted", "targeted_churned", pct("targeted_churned", "targeted").alias("targeted_churn_pct"),
        "untargeted", "untargeted_churned", pct("untargeted_churned", "untargeted").alias("untargeted_churn_pct"),
        pct(difference, exact["targeted"] * exact["untargeted"]).alias("uplift_points"))


def offer_outcomes(contacts: DataFrame, ca: DataFrame, labels: DataFrame, months: int = 3) -> DataFrame:
    """Per offer: reach, acceptance, departures in the ``months`` after the
    contact's month, and spend in the month after it less that in the month before."""
    made = contacts.select("contact_id", "customer_id", strip_lower("offer").alias("offer"), "accepted",
                           utc_month_start("contacted_at").alias("month"))
    # Spend around a contact: each contact looks up two months, and both come back in one group.
    around = made.select("contact_id", "customer_id", F.explode(F.array(
        F.struct(F.add_months("month", -1).alias("activity_month"), F.lit(-1).alias("side")),
        F.struct(F.add_months("month", 1).alias("activity_month"), F.lit(1).alias("side")))).alias("_at")).select("contact_id", "customer_id", "_at.*")
    spend = ca.select("customer_id", "activity_month", "total_spend").where(F.col("total_spend").isNotNull())
    change = (around.join(spend, ["customer_id", "activity_month"]).groupBy("contact_id")
              .agg(F.sum(F.col("total_spend") * F.col("side")).alias("change"), F.count(F.lit(1)).alias("_sides")).where("_sides = 2"))
    left = F.col("is_churned") == 1
    followed = ((F.add_months("month", months) <= F.lit(last_churn_month(labels)))
                & ((F.col("is_churned") == 0) | (F.col("churn_month") > F.col("month"))))
    rows = (made.join(labels.select("customer_id", "is_churned", "churn_month"), "customer_id", "left")
            .join(change.select("contact_id", "change"), "contact_id", "left")
            .withColumn("_followed", F.coalesce(followed, F.lit(False)))
            .withColumn("_left", F.col("_followed") & left & (F.col("churn_month") <= F.add_months("month", months))))
    # Counted per customer first, so that distinct customers need no second pass.
    per_customer = rows.groupBy("offer", "customer_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.sum((F.col("accepted") == 1).cast("int")).alias("accepted"), F.count("accepted").alias("answered"),
        F.sum(F.col("_left").cast("int")).alias("left"), F.sum(F.col("_followed").cast("int")).alias("followed"),
        F.sum("change").alias("change"), F.count("change").alias("changes"))
    total = per_customer.groupBy("offer").agg(F.count(F.lit(1)).alias("customers"), *[
        F.sum(c).alias(c) for c in ("contacts", "accepted", "answered", "left", "followed", "change", "changes")])
    return total.select("offer", "contacts", "customers", pct("accepted", "answered").alias("accepted_pct"),
                        pct("left", "followed").alias("churned_3m_pct"), round_mean("change", "changes").alias("spend_change"))


def with_latest_contact(scores: DataFrame, contacts: DataFrame) -> DataFrame:
    """``scores`` with the time and offer of each member's latest contact."""
    latest = contacts.groupBy("customer_id").agg(
        F.max(F.struct("contacted_at", "contact_id", strip_lower("offer").alias("offer"))).alias("_latest"))
    return scores.join(latest, "customer_id", "left").select(
        *scores.columns, F.col("_latest.contacted_at").alias("last_contacted_at"), F.col("_latest.offer").alias("last_offer"))
