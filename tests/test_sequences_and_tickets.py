"""Runs, streaks, coverage and surge alerts against brute-force Python."""

import datetime as dt
import random
from decimal import Decimal

from attrition.operators import sequences as S
from attrition.operators import tickets as TK
from attrition.sources import schemas


def ca_rows(spark, rows):
    """rows: (customer_id, month_date, spend or None, late_flag)."""
    full = [(c, m, None if s is None else Decimal(s), 1, 0, 0, late, dt.datetime(2026, 1, 1)) for c, m, s, late in rows]
    return spark.createDataFrame(full, schemas.CURRENT_ACTIVITY)


def random_history(seed, customers=60):
    rnd = random.Random(seed)
    rows = []
    for c in range(1, customers + 1):
        months = sorted(rnd.sample(range(1, 13), rnd.randint(1, 12)))
        for m in months:
            spend = None if rnd.random() < 0.15 else rnd.choice([100, 200, 300, 400, 500])
            rows.append((c, dt.date(2025, m, 1), spend, 1 if rnd.random() < 0.4 else 0))
    return rows


def brute_decline(rows):
    out = {}
    for c in {r[0] for r in rows}:
        hist = sorted((m, s) for cc, m, s, _ in rows if cc == c)
        best, end, run = 0, None, 0
        prev = None
        for m, s in hist:
            if s is None:
                run = 0
            elif prev is not None and s < prev:
                run += 1
            else:
                run = 1
            prev = s
            if s is not None and run >= best:
                best, end = run, m
        out[c] = (best, end if best else None)
    return out


def brute_streaks(rows):
    out = {}
    for c in {r[0] for r in rows}:
        hist = sorted((m, late) for cc, m, _, late in rows if cc == c)
        best, start, end, run, run_start, total = 0, None, None, 0, None, 0
        for m, late in hist:
            if late == 1:
                total += 1
                run_start = m if run == 0 else run_start
                run += 1
                if run >= best:
                    best, start, end = run, run_start, m
            else:
                run = 0
        if total:
            out[c] = (best, start, end, total)
    return out


def test_longest_decline_run(spark):
    rows = random_history(11)
    got = {r["customer_id"]: (r["longest_run"], r["run_end_month"])
           for r in S.longest_decline_run(ca_rows(spark, rows)).collect()}
    assert got == brute_decline(rows)


def test_late_payment_streaks(spark):
    rows = random_history(12)
    got = {r["customer_id"]: (r["longest_streak"], r["streak_start"], r["streak_end"], r["late_rows"])
           for r in S.late_payment_streaks(ca_rows(spark, rows)).collect()}
    assert got == brute_streaks(rows)


def test_activity_month_coverage(spark):
    rows = [(1, dt.date(2025, 1, 1), 1, 0), (1, dt.date(2025, 4, 1), 1, 0), (1, dt.date(2025, 6, 1), 1, 0),
            (2, dt.date(2025, 3, 1), 1, 0),
            (3, dt.date(2025, 1, 15), 1, 0), (3, dt.date(2025, 4, 1), 1, 0)]
    got = {r["customer_id"]: (r["months_present"], r["missing_months"])
           for r in S.activity_month_coverage(ca_rows(spark, rows)).collect()}
    # 1: Feb, Mar, May missing; 2: single month; 3: Feb 1 and Mar 1 lie strictly between
    assert got == {1: (3, 3), 2: (1, 0), 3: (2, 2)}


def brute_alerts(tickets, days=30):
    out = {}
    by_cust = {}
    for tid, cid, ts in {(t[0], t[1], t[2]) for t in tickets if t[1] is not None}:
        by_cust.setdefault(cid, []).append(ts)
    for cid, times in by_cust.items():
        for t in sorted(times):
            n = sum(1 for u in times if t - dt.timedelta(days=days) < u <= t)
            if n >= 3:
                out[cid] = (t, n)
                break
    return out


def test_surge_alerts(spark):
    rnd = random.Random(5)
    base = dt.datetime(2025, 1, 1)
    tickets = []
    tid = 0
    for cid in list(range(1, 40)) + [None]:
        for _ in range(rnd.randint(0, 9)):
            tid += 1
            ts = base + dt.timedelta(days=rnd.randint(0, 200), seconds=rnd.choice([0, 0, 3600]))
            tickets.append((tid, cid, ts, "billing", 1))
    # exact 30-day boundary: the first ticket drops out of the third one's window
    tickets += [(9001, 500, base, "fees", 1), (9002, 500, base + dt.timedelta(days=10), "fees", 1),
                (9003, 500, base + dt.timedelta(days=30), "fees", 1),
                (9004, 500, base + dt.timedelta(days=31), "fees", 1)]
    tickets += [tickets[0], tickets[1]]  # a ticket logged twice
    df = spark.createDataFrame(tickets, schemas.SUPPORT_TICKETS)
    got = {r["customer_id"]: (r["alert_at"], r["tickets_in_window"]) for r in TK.surge_alerts(df).collect()}
    assert got == brute_alerts(tickets)
    assert got[500] == (base + dt.timedelta(days=31), 3)


def test_surge_alerts_with_a_hot_caller(spark):
    # made-up tickets: caller 1 opens most tickets, with bursts, same-instant ties and bucket edges
    rnd = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    tickets, tid = [], 0
    for _ in range(600):
        tid += 1
        tickets.append((tid, 1, base + dt.timedelta(days=rnd.randint(0, 400), hours=rnd.choice([0, 0, 5])),
                        "billing", 0))
    for cid in range(2, 30):
        for _ in range(rnd.randint(1, 4)):
            tid += 1
            tickets.append((tid, cid, base + dt.timedelta(days=rnd.randint(0, 120)), "fees", 1))
    # two tickets at one instant late in a bucket, then one early in the next bucket
    edge = dt.datetime(1970, 1, 1) + dt.timedelta(days=30 * 675 + 29)
    tickets += [(9101, 40, edge, "fees", 1), (9102, 40, edge, "fees", 1),
                (9103, 40, edge + dt.timedelta(days=2), "fees", 1)]
    df = spark.createDataFrame(tickets, schemas.SUPPORT_TICKETS)
    got = {r["customer_id"]: (r["alert_at"], r["tickets_in_window"]) for r in TK.surge_alerts(df).collect()}
    assert got == brute_alerts(tickets)
    assert got[40] == (edge + dt.timedelta(days=2), 3)


def test_surge_alerts_random_histories(spark):
    for seed in range(4):
        rnd = random.Random(100 + seed)
        base = dt.datetime(2025, 3, 1)
        tickets, tid = [], 0
        for cid in range(1, 25):
            for _ in range(rnd.randint(0, 12)):
                tid += 1
                tickets.append((tid, cid, base + dt.timedelta(days=rnd.randint(0, 150),
                                                              seconds=rnd.choice([0, 0, 1, 86399])), "fees", 1))
        df = spark.createDataFrame(tickets, schemas.SUPPORT_TICKETS)
        got = {r["customer_id"]: (r["alert_at"], r["tickets_in_window"]) for r in TK.surge_alerts(df).collect()}
        assert got == brute_alerts(tickets), seed


def test_month_coverage_with_days_other_than_the_first(spark):
    d = dt.date
    rows = [(1, d(2025, 1, 15), "10", 0), (1, d(2025, 3, 1), "10", 0), (1, d(2025, 5, 20), "10", 0),
            (2, d(2025, 2, 1), "10", 0),
            (3, d(2025, 1, 1), "10", 0), (3, d(2025, 2, 1), "10", 0), (3, d(2025, 4, 1), "10", 0),
            (4, d(2025, 6, 30), None, 1), (4, d(2025, 7, 1), None, 1)]
    got = {r["customer_id"]: (r["first_month"], r["last_month"], r["months_present"], r["missing_months"])
           for r in S.activity_month_coverage(ca_rows(spark, rows)).collect()}
    expected = {}
    for cid in {r[0] for r in rows}:
        months = sorted(r[1] for r in rows if r[0] == cid)
        lo, hi = months[0], months[-1]
        firsts, y, m = [], lo.year, lo.month
        while True:
            m += 1
            if m == 13:
                y, m = y + 1, 1
            day1 = d(y, m, 1)
            if day1 >= hi:
                break
            firsts.append(day1)
        missing = sum(1 for f in firsts if lo < f < hi and f not in months)
        expected[cid] = (lo, hi, len(months), missing)
    assert got == expected
    assert got[1][3] == 3 and got[4][3] == 0
