"""Declared schemas of the four input tables.

Reading with a declared schema keeps a malformed or drifting file from silently
changing column types; Spark fails fast instead of inferring.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("age", T.IntegerType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("home_state", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("is_churned", T.IntegerType()),
])

CHURN_LABELS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("is_churned", T.IntegerType(), False),
    T.StructField("churn_month", T.DateType()),
])

MONTHLY_ACTIVITY = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("activity_month", T.StringType()),
    T.StructField("total_spend", T.DecimalType(18, 2)),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("rewards_redeemed_flag", T.IntegerType(), False),
    T.StructField("customer_support_calls", T.LongType(), False),
    T.StructField("late_payment_flag", T.IntegerType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

SUPPORT_TICKETS = T.StructType([
    T.StructField("ticket_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("opened_at", T.TimestampType(), False),
    T.StructField("reason", T.StringType()),
    T.StructField("resolved", T.IntegerType()),
])

RETENTION_CONTACTS = T.StructType([
    T.StructField("contact_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("contacted_at", T.TimestampType(), False),
    T.StructField("offer", T.StringType()),
    T.StructField("accepted", T.IntegerType()),
])

BY_NAME = {
    "customers": CUSTOMERS,
    "churn_labels": CHURN_LABELS,
    "monthly_activity": MONTHLY_ACTIVITY,
    "support_tickets": SUPPORT_TICKETS,
    "retention_contacts": RETENTION_CONTACTS,
}

# The parsed, validated activity row: activity_month is a date.
CURRENT_ACTIVITY = T.StructType(
    [f if f.name != "activity_month" else T.StructField("activity_month", T.DateType(), False)
     for f in MONTHLY_ACTIVITY.fields]
)
