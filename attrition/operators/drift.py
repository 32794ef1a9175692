"""How far the distribution of each behaviour moved from one month to the next.

Cut points are exact tenths of the base month's values.  No task sees all
values of a month: values are counted first, and the value at a given rank is
then found digit by digit (``values_at``), each step looking at 65,536 counts
at most per cut point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ("total_spend", "transaction_count", "customer_support_calls")
BITS, LEVELS = 16, 4
LEAST_SHARE = 0.0001


def values_at(counts: DataFrame, ranks: DataFrame, by: list[str]) -> DataFrame:
    """``ranks`` (by..., rank from 1) with ``value``: the value at that place when
    the values of ``counts`` (by..., value as long, n) are sorted.  Ranks beyond
    the number of values give no row.  ``ranks`` is small: it goes to every task.
    """
    # Shifted so that the digits of negative values sort before those of positive ones.
    sign = F.lit(-(1 << 63))
    found = ranks.select(*by, "rank", F.lit(0).cast("long").alias("_prefix"), F.col("rank").alias("_left")).checkpoint(eager=True)
    for level in range(LEVELS - 1, -1, -1):
        digits = F.shiftrightunsigned(F.col("value").bitwiseXOR(sign), BITS * level)
        prefix = F.shiftrightunsigned(digits, BITS) if level < LEVELS - 1 else F.lit(0).cast("long")
        wanted = found.select(*by, "_prefix").distinct()
        sizes = (counts.select(*by, prefix.alias("_prefix"), digits.alias("_digits"), "n").join(F.broadcast(wanted), [*by, "_prefix"], "left_semi")
                 .groupBy(*by, "_prefix", "_digits").agg(F.sum("n").alias("_n")))
        order = Window.partitionBy(*by, "_prefix").orderBy(F.col("_digits").bitwiseAND(F.lit((1 << BITS) - 1)))
        placed = sizes.withColumn("_upto", F.sum("_n").over(order))
        here = (F.col("_left") <= F.col("_upto")) & (F.col("_left") > F.col("_upto") - F.col("_n"))
        found = (placed.join(F.broadcast(found), [*by, "_prefix"]).where(here)
                 .select(*by, "rank", F.col("_digits").alias("_prefix"), (F.col("_left") - F.col("_upto") + F.col("_n")).alias("_left"))
                 .checkpoint(eager=True))
    return found.select(*by, "rank", F.col("_prefix").bitwiseXOR(sign).alias("value"))


def _as_long(measure: str) -> Column:
    """Money in cents, counts as they are: exact, and in the order of the values."""
    return (F.col(measure) * 100).cast("long") if measure == "total_spend" else F.col(measure).cast("long")


def monthly_drift(ca: DataFrame, parts: int = 10) -> DataFrame:
    """Population stability index of every month against the month before it,
    per measure; nulls are a bin of their own."""
    stacked = ca.select("activity_month", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), _as_long(m).alias("value")) for m in MEASURES])).alias("_m")).select("activity_month", "_m.*")
    counts = stacked.groupBy("activity_month", "measure", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    # One row per month and measure from here on, but for the counts themselves.
    totals = counts.groupBy("activity_month", "measure").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    months = totals.withColumn("following", F.lead("activity_month").over(Window.partitionBy("measure").orderBy("activity_month"))).checkpoint(eager=True)
    by = ["activity_month", "measure"]
    known = F.col("rows") - F.col("nulls")
    ranks = (months.where(F.col("following").isNotNull() & (known > 0))
             .select(*by, F.explode(F.sequence(F.lit(1), F.lit(parts - 1))).alias("k"), known.alias("known"))
             .select(*by, F.floor((F.col("k") * F.col("known") + parts - 1) / parts).cast("long").alias("rank")).distinct())
    cuts = values_at(counts.where("value is not null"), ranks, by).groupBy(*by).agg(F.array_sort(F.collect_set("value")).alias("cuts"))
    bases = months.where("following is not null").join(cuts, by, "left").select("measure", F.col("activity_month").alias("base"), "following", F.coalesce("cuts", F.array().cast("array<bigint>")).alias("cuts"))

    def binned(month: str, name: str) -> DataFrame:
        """Rows per bin of the base's cut points; bin -1 holds the nulls."""
        place = F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter("cuts", lambda c: c < F.col("value"))))
        rows = counts.withColumnRenamed("activity_month", month).join(bases, [month, "measure"])
        return rows.groupBy("measure", "following", place.alias("bin")).agg(F.sum("n").alias(name))

    both = binned("following", "now").join(binned("base", "before"), ["measure", "following", "bin"], "full")
    grid = bases.select("measure", "following", "base", F.explode(F.sequence(F.lit(-1), F.size("cuts"))).alias("bin"))
    size = months.select("activity_month", "measure", "rows", "nulls")
    rows = (grid.join(both, ["measure", "following", "bin"], "left")
            .join(size.select(F.col("activity_month").alias("following"), "measure", "rows", "nulls"), ["following", "measure"])
            .join(size.select(F.col("activity_month").alias("base"), "measure", F.col("rows").alias("base_rows")), ["base", "measure"]))
    share = lambda n, of: F.greatest(F.coalesce(F.col(n), F.lit(0)) / F.col(of), F.lit(LEAST_SHARE))
    p, q = share("now", "rows"), share("before", "base_rows")
    return (rows.groupBy(F.col("following").alias("activity_month"), "measure", "rows", "nulls").agg(F.sum((p - q) * F.log(p / q)).alias("psi"))
            .select("activity_month", "measure", "rows", (F.col("nulls") / F.col("rows")).alias("null_share"), "psi"))
