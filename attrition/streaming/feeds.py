"""Structured Streaming jobs that keep maintained tables current.

Each job reads a feed directory as a stream with its declared schema and
hands every micro-batch to an idempotent merge (``foreachBatch``).  Progress
lives in a streaming checkpoint and the merged state in partitioned tables, both
under the cluster's shared checkpoint folder, so a job stopped at any point
resumes where it left off; a batch replayed after a crash merges to the same
result.  Rows may arrive in any order and months late: every merge keeps the
latest load per key, so arrival order never changes the final table.

``run_*`` functions take the feed path and a state folder and return the
final maintained table after consuming everything available
(``trigger(availableNow=True)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.functions.dates import month_end_micros, utc_date
from attrition.operators import analyses as A
from attrition.operators import features as FE
from attrition.operators import tickets as TK
from attrition.operators.partitions import in_small_parts
from attrition.sources import schemas
from attrition.sources.activity import VALUE_COLUMNS, keyed_feed, merge_keyed
from attrition.sources.current_table import KEYED_COLUMNS, CurrentActivityTable
from attrition.sources.partitioned import PartitionedTable, by_hash, by_month

ON_TIME_DAYS = 30


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """Stream a feed: a folder of files, or one table stored as
    ``<name>.parquet``, itself a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.rstrip("/").endswith(".parquet"):
        # Streams take folders or patterns; this pattern matches the table's path only.
        return reader.parquet(path.rstrip("/")[:-1] + "[t]")
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name)
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# Activity ------------------------------------------------------------------------

def run_current_activity(spark: SparkSession, feed: str, state: str, max_files: int | None = None,
                         on_merge=None) -> DataFrame:
    """Maintain current activity from the feed; ``on_merge(table, batch_keyed)``
    runs after each batch is merged (for tables derived from it)."""
    table = CurrentActivityTable(spark, f"{state}/current_activity")

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = keyed_feed(batch).persist()
        table.merge_keyed(keyed)
        if on_merge is not None:
            on_merge(table, keyed)
        keyed.unpersist()

    _run(_stream(spark, feed, schemas.MONTHLY_ACTIVITY, max_files), handle, f"{state}/_progress", "activity")
    return table.read()


def run_monthly_kpis(spark: SparkSession, feed: str, state: str, max_files: int | None = None) -> DataFrame:
    """Monthly portfolio totals, recomputed for the months each batch touches."""
    kpis = PartitionedTable(spark, f"{state}/monthly_kpis", by_month("activity_month"))

    def derive(table: CurrentActivityTable, keyed: DataFrame) -> None:
        months = keyed.select(F.col("month").alias("activity_month")).distinct()
        ca = table.read().join(months, "activity_month", "left_semi")
        kpis.upsert(A.monthly_portfolio_kpis(ca), ["activity_month"], months)

    run_current_activity(spark, feed, state, max_files, derive)
    return kpis.read()


def run_risk_segments(spark: SparkSession, feed: str, state: str, max_files: int | None = None) -> DataFrame:
    """Rule segments, recomputed for the customers each batch touches."""
    segments = PartitionedTable(spark, f"{state}/risk_segments", by_hash("customer_id"))

    def derive(table: CurrentActivityTable, keyed: DataFrame) -> None:
        who = keyed.select("customer_id").distinct()
        ca = table.read().join(who, "customer_id", "left_semi")
        segments.upsert(A.risk_segments(ca), ["customer_id"], who)

    run_current_activity(spark, feed, state, max_files, derive)
    return segments.read()


def run_churn_features(spark: SparkSession, feed: str, state: str, customers: DataFrame, labels: DataFrame,
                       max_files: int | None = None, on_update=None) -> DataFrame:
    """The churn feature table, recomputed for the customers each batch touches.

    ``on_update(features_of_touched_customers)`` runs after each merge.
    """
    features = PartitionedTable(spark, f"{state}/churn_features", by_hash("customer_id"))

    def derive(table: CurrentActivityTable, keyed: DataFrame) -> None:
        who = keyed.select("customer_id").distinct()
        ca = table.read().join(who, "customer_id", "left_semi")
        fresh = FE.customer_features(ca, customers, labels)
        features.upsert(fresh, ["customer_id"], who)
        if on_update is not None:
            on_update(features.read(features.labels_of(who)).join(who, "customer_id", "left_semi"), who)

    run_current_activity(spark, feed, state, max_files, derive)
    return features.read().select(*FE.FEATURE_COLUMNS)


def run_monthly_spend_cutoff(spark: SparkSession, feed: str, state: str, max_files: int | None = None,
                             days: int = ON_TIME_DAYS) -> DataFrame:
    """Monthly spend closed ``days`` after month end; later rows counted apart.

    Whether a row is on time depends only on its own month and load time, so
    the result does not depend on arrival order.
    """
    closed = CurrentActivityTable(spark, f"{state}/closed_activity")
    late = PartitionedTable(spark, f"{state}/late_rows", by_month("month"))
    deadline = month_end_micros("month") + F.lit(days) * F.lit(86_400_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = keyed_feed(batch).withColumn("_on_time", F.unix_micros("loaded_at") <= deadline).persist()
        closed.merge_keyed(keyed.filter("_on_time").drop("_on_time"))
        too_late = keyed.filter(~F.col("_on_time")).select(*KEYED_COLUMNS)
        months = late.labels_of(too_late)
        earlier = late.read(months)
        late.replace((too_late if earlier is None else earlier.unionByName(too_late)).distinct(), months)
        keyed.unpersist()

    _run(_stream(spark, feed, schemas.MONTHLY_ACTIVITY, max_files), handle, f"{state}/_progress", "cutoff")
    keyed_schema = "customer_id bigint, month date, month_text string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.MONTHLY_ACTIVITY.fields if f.name in VALUE_COLUMNS)
    on_time_rows = closed.keyed() or spark.createDataFrame([], keyed_schema)
    late_rows = late.read() or spark.createDataFrame([], keyed_schema)
    return TK.monthly_spend_cutoff(on_time_rows, late_rows)


# Tickets --------------------------------------------------------------------------

def _ticket_stream(spark: SparkSession, feed: str, state: str, max_files: int | None, derive) -> None:
    """Keep each ticket once (by id) across batches, then derive from the touched rows."""
    seen = PartitionedTable(spark, f"{state}/tickets", by_month(utc_date("opened_at")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.distinct().persist()
        months = seen.labels_of(fresh)
        earlier = seen.read(months)
        seen.replace((fresh if earlier is None else earlier.unionByName(fresh)).distinct(), months)
        derive(seen, fresh)
        fresh.unpersist()

    _run(_stream(spark, feed, schemas.SUPPORT_TICKETS, max_files), handle, f"{state}/_progress", "tickets")


def run_ticket_reason_counts(spark: SparkSession, feed: str, state: str, max_files: int | None = None) -> DataFrame:
    """Daily distinct tickets per reason code; a re-logged ticket counts once."""
    counts = PartitionedTable(spark, f"{state}/reason_counts", by_month("ticket_day"))

    def derive(tickets: PartitionedTable, fresh: DataFrame) -> None:
        touched = fresh.select(utc_date("opened_at").alias("ticket_day")).distinct()
        rows = tickets.read(tickets.labels_of(fresh)).withColumn("ticket_day", utc_date("opened_at")).join(touched, "ticket_day", "left_semi")
        counts.upsert(TK.daily_reason_counts(rows.drop("ticket_day")), ["ticket_day"], touched)

    _ticket_stream(spark, feed, state, max_files, derive)
    return counts.read()


def tickets_of(tickets: DataFrame, callers: DataFrame) -> DataFrame:
    """All tickets of ``callers``, in parts small enough to be sorted several times over."""
    return in_small_parts(tickets.join(callers, "customer_id", "left_semi"), tickets.count(), "customer_id")


def run_ticket_surge_alerts(spark: SparkSession, feed: str, state: str, max_files: int | None = None) -> DataFrame:
    """One alert per caller at their earliest third ticket within 30 days.

    A late ticket can create an alert or move it earlier, so the callers a
    batch touches are re-evaluated from all their tickets.
    """
    alerts = PartitionedTable(spark, f"{state}/surge_alerts", by_hash("customer_id"))

    def derive(tickets: PartitionedTable, fresh: DataFrame) -> None:
        who = fresh.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
        alerts.upsert(TK.surge_alerts(tickets_of(tickets.read(), who)), ["customer_id"], who)

    _ticket_stream(spark, feed, state, max_files, derive)
    out = alerts.read()
    return out if out is not None else spark.createDataFrame([], "customer_id bigint, alert_at timestamp, tickets_in_window bigint")
