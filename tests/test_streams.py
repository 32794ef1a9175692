"""Stream jobs end equal to their batch counterparts, across restarts and
out-of-order arrival."""

import os
import shutil

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from attrition.operators import analyses as A
from attrition.operators import features as FE
from attrition.operators import tickets as TK
from attrition.sources import tables as T
from attrition.sources.activity import current_activity
from attrition.streaming import feeds
from helpers import spark_rows


def split_into_files(src: str, folder: str, sort_col: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in reverse order of ``sort_col``, so
    later loads arrive first.  Files are written to a staging folder and
    copied into the feed folder by the caller."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, [(sort_col, "descending")]))
    staging = os.path.join(folder, "_staging")
    os.makedirs(staging)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def deliver(paths, feed_dir):
    for p in paths:
        shutil.copy(p, os.path.join(feed_dir, os.path.basename(p)))


@pytest.fixture
def activity_feed(sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("activity_feed")
    feed_dir = root / "feed"
    feed_dir.mkdir()
    files = split_into_files(os.path.join(sf001, "monthly_activity.parquet"), str(root), "loaded_at", 4)
    return str(feed_dir), files


def run_twice(run, feed_dir, files, state, **kw):
    """Consume the first half of the files, stop, deliver the rest, resume."""
    deliver(files[:2], feed_dir)
    run(feed_dir, state, **kw)
    deliver(files[2:], feed_dir)
    return run(feed_dir, state, **kw)


def test_activity_stream_kpis_segments_and_features(spark, sf001, activity_feed, tmp_path):
    feed_dir, files = activity_feed
    state = str(tmp_path / "state")
    customers, labels = T.customers(spark, sf001), T.churn_labels(spark, sf001)
    kpis, segments = {}, {}

    def run(feed, st, **kw):
        out = feeds.run_churn_features(spark, feed, st, customers, labels, max_files=1)
        kpis["v"] = feeds.run_monthly_kpis(spark, feed, st + "-kpi", max_files=1)
        segments["v"] = feeds.run_risk_segments(spark, feed, st + "-seg", max_files=2)
        return out

    final = run_twice(run, feed_dir, files, state)
    ca = current_activity(T.monthly_activity(spark, sf001))
    assert spark_rows(final) == spark_rows(FE.customer_features(ca, customers, labels))
    assert spark_rows(kpis["v"]) == spark_rows(A.monthly_portfolio_kpis(ca))
    assert spark_rows(segments["v"]) == spark_rows(A.risk_segments(ca))
    # a rerun with nothing new changes nothing
    again = feeds.run_churn_features(spark, feed_dir, state, customers, labels, max_files=1)
    assert spark_rows(again) == spark_rows(final)


CUTOFF_SQL = """
WITH p AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(activity_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(activity_month, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(activity_month, '[0-9]{4}-[0-9]{2}') THEN CAST(try_strptime(activity_month || '-01', '%Y-%m-%d') AS DATE) END AS m
    FROM read_parquet('{src}')
),
v AS (SELECT *, epoch_us(loaded_at) <= epoch_us(CAST(m + INTERVAL 1 MONTH AS TIMESTAMP)) + 30 * 86400000000 AS on_time FROM p WHERE m IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, m ORDER BY loaded_at DESC, activity_month) AS r
                       FROM v WHERE on_time) WHERE r = 1),
months AS (SELECT DISTINCT m FROM v)
SELECT months.m, coalesce((SELECT count(*) FROM cur WHERE cur.m = months.m), 0),
       coalesce((SELECT sum(total_spend) FROM cur WHERE cur.m = months.m), 0),
       (SELECT count(*) FROM v WHERE v.m = months.m AND NOT on_time)
FROM months
"""


def test_monthly_spend_cutoff(spark, sf001, activity_feed, tmp_path):
    feed_dir, files = activity_feed
    final = run_twice(lambda f, s: feeds.run_monthly_spend_cutoff(spark, f, s, max_files=1),
                      feed_dir, files, str(tmp_path / "state"))
    src = os.path.join(sf001, "monthly_activity.parquet")
    expected = {r[0]: (r[1], float(r[2]), r[3]) for r in duckdb.sql(CUTOFF_SQL.replace("{src}", src)).fetchall()}
    got = {r[0]: (r[1], float(r[2]), r[3]) for r in final.collect()}
    assert got == expected


@pytest.fixture
def ticket_feed(sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("ticket_feed")
    feed_dir = root / "feed"
    feed_dir.mkdir()
    files = split_into_files(os.path.join(sf001, "support_tickets.parquet"), str(root), "opened_at", 4)
    return str(feed_dir), files


def test_ticket_streams(spark, sf001, ticket_feed, tmp_path):
    feed_dir, files = ticket_feed
    alerts = {}

    def run(feed, st):
        alerts["v"] = feeds.run_ticket_surge_alerts(spark, feed, st + "-alerts", max_files=1)
        return feeds.run_ticket_reason_counts(spark, feed, st, max_files=1)

    counts = run_twice(run, feed_dir, files, str(tmp_path / "state"))
    tickets = T.support_tickets(spark, sf001)
    assert spark_rows(counts) == spark_rows(TK.daily_reason_counts(tickets))
    assert spark_rows(alerts["v"]) == spark_rows(TK.surge_alerts(tickets))
