WITH loads AS (
    SELECT *, CASE length(activity_month) WHEN 7 THEN activity_month || '-01' ELSE activity_month END AS day_text
    FROM monthly_activity
    WHERE regexp_full_match(activity_month, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
),
ca AS (
    SELECT customer_id, CAST(day_text AS DATE) AS month, total_spend, transaction_count, rewards_redeemed_flag, customer_support_calls
    FROM loads WHERE try_cast(day_text AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, day_text ORDER BY loaded_at DESC, activity_month) = 1
),
measures AS (
    SELECT month, 'total_spend' AS measure, CAST(total_spend AS DOUBLE) AS v FROM ca
    UNION ALL SELECT month, 'transaction_count', transaction_count FROM ca
    UNION ALL SELECT month, 'customer_support_calls', customer_support_calls FROM ca
),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS base FROM (SELECT DISTINCT month FROM ca)),
cuts AS (
    SELECT month, measure, list_distinct(quantile_disc(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS cuts
    FROM measures GROUP BY month, measure
),
binned AS (
    SELECT m.month AS now, x.measure, x.month = m.month AS is_now,
           CASE WHEN v IS NULL THEN -1 ELSE len(list_filter(cuts, lambda c: c < v)) END AS bin
    FROM months m JOIN cuts k ON k.month = m.base JOIN measures x ON x.measure = k.measure AND x.month IN (m.month, m.base)
),
counts AS (
    SELECT now, measure, bin, count(*) FILTER (is_now) AS a, count(*) FILTER (NOT is_now) AS b FROM binned GROUP BY ALL
),
shares AS (
    SELECT *, greatest(a / sum(a) OVER w, 0.0001) AS p, greatest(b / sum(b) OVER w, 0.0001) AS q, sum(a) OVER w AS rows
    FROM counts WINDOW w AS (PARTITION BY now, measure)
)
SELECT now AS activity_month, measure, CAST(any_value(rows) AS BIGINT) AS rows,
       coalesce(sum(a) FILTER (bin = -1), 0) / any_value(rows) AS null_share, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY now, measure
