"""Column helpers: exact rounding, text cleanup, month parsing, split hash."""

import hashlib
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attrition.functions.exact import round_ratio
from attrition.functions.split import split_draw
from attrition.functions.text import reason_code, strip_lower
from attrition.sources.activity import parse_month


def half_away(num: Decimal, den: Decimal, places: int, scale: int) -> float:
    q = (Decimal(scale) * num / den)
    return float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                min_size=1, max_size=40))
def test_round_ratio_matches_decimal(spark, pairs):
    rows = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2, scale=100)).collect()]
    assert got == [half_away(n, d, 2, 100) for n, d in rows]


def test_round_ratio_halves_and_nulls(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 0), (None, 3), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    # 0.125 -> 0.13 and -0.125 -> -0.13 (half away from zero); a zero divisor gives NULL
    assert got == [0.13, -0.13, None, None, 0.33]


def test_month_parsing(spark):
    vals = ["2025-01-01", "2025-02", "2025-02-30", "2025-13-01", " 2025-01-01", "03/01/2025", "N/A", "", None,
            "2024-02-29", "2025-1-01", "2025-01-15"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_month("s").cast("string")).collect()]
    assert got == ["2025-01-01", "2025-02-01", None, None, None, None, None, None, None,
                   "2024-02-29", None, "2025-01-15"]


def test_text_cleanup(spark):
    # Reasons made up for the test, including a free-text note.
    vals = [" Billing ", "FRAUD", "credit_limit", "card was declined twice", "app login", None, "Ünicode"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [tuple(r) for r in df.select(strip_lower("s"), reason_code("s")).collect()]
    assert got == [("billing", "billing"), ("fraud", "fraud"), ("credit_limit", "credit_limit"),
                   ("card was declined twice", "free_text"), ("app login", "free_text"), (None, "missing"),
                   ("ünicode", "free_text")]


def test_split_draw_is_md5_of_key(spark):
    ids = [1, 42, 7100000280467, 7099999999999]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id long")
    got = [r[0] for r in df.select(split_draw("customer_id")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) / 2**32 for i in ids]
    assert got == want


def test_split_is_stable_across_partitioning(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "customer_id")
    a = {r[0]: r[1] for r in df.select("customer_id", split_draw("customer_id")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("customer_id", split_draw("customer_id")).collect()}
    assert a == b
