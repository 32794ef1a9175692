"""Small input tables built by the tests.

The rows are made up for the tests: six customers whose histories cover
gaps, zero divisors, ties, short histories and threshold values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from attrition.sources import schemas

# id: (card, churned, months, spend, transactions, rewards, calls, late)
EDGE = {
    1: ("Gold", 1, [1, 2, 3, 4, 5, 6, 7], [900, 800, 700, 600, 300, 100, 50], [9, 8, 7, 6, 3, 1, 1],
        [1, 1, 0, 0, 0, 0, 0], [0, 0, 0, 0, 1, 0, 1], [0, 0, 0, 0, 0, 1, 1]),
    2: ("Gold", 0, [1, 2, 11, 12], [0, 100, 200, 200], [0, 1, 2, 2], [0, 0, 0, 0], [0, 0, 0, 1], [0, 0, 0, 0]),
    3: ("Gold", 0, [12], [500], [5], [1], [0], [0]),
    4: ("Gold", 0, [9, 10, 11, 12], [10, 100, 100, 100], [1, 6, 6, 6], [0, 0, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0]),
    5: ("Green", 1, [3, 4], [600, 400], [6, 4], [0, 0], [0, 0], [0, 0]),
    6: ("Platinum", 0, [], [], [], [], [], []),
}
LOADED = dt.datetime(2026, 1, 5, 12, 0, 0)


def edge_tables(spark):
    customers = [(cid, 20 + 5 * cid, card, "NY", dt.date(2020, 1, 1), churned)
                 for cid, (card, churned, *_rest) in EDGE.items()]
    labels = [(cid, churned, dt.date(2025, 8, 1) if churned else None)
              for cid, (card, churned, *_rest) in EDGE.items()]
    activity = []
    for cid, (_card, _ch, months, spend, txn, rew, calls, late) in EDGE.items():
        for i, m in enumerate(months):
            activity.append((cid, f"2025-{m:02d}-01", Decimal(spend[i]).quantize(Decimal("0.01")), txn[i],
                             rew[i], calls[i], late[i], LOADED))
    tickets = [(1, 1, LOADED, "billing", 1), (2, 1, LOADED, "fraud", 0), (3, 5, LOADED, "billing", 1),
               (4, 2, LOADED, "rewards", 1), (5, 99, LOADED, "billing", 0)]
    return {
        "customers": spark.createDataFrame(customers, schemas.CUSTOMERS),
        "churn_labels": spark.createDataFrame(labels, schemas.CHURN_LABELS),
        "monthly_activity": spark.createDataFrame(activity, schemas.MONTHLY_ACTIVITY),
        "support_tickets": spark.createDataFrame(tickets, schemas.SUPPORT_TICKETS),
    }
