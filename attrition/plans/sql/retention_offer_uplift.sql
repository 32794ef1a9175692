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
-- The newest three rows up to every month's end, looked up anew for each month.
month_ends AS (
    SELECT DISTINCT customer_id, date_trunc('month', month) AS past FROM ca JOIN churn_labels USING (customer_id)
),
newest AS (
    SELECT m.customer_id, past, ca.*, row_number() OVER (PARTITION BY m.customer_id, past ORDER BY ca.month DESC) AS place,
           count(*) OVER (PARTITION BY m.customer_id, past) AS n_rows
    FROM month_ends m JOIN ca ON ca.customer_id = m.customer_id AND ca.month < past + INTERVAL 1 MONTH
),
sums AS (
    SELECT customer_id, past, coalesce(sum(total_spend), if(any_value(n_rows) > 3, 0, NULL)) AS spend,
           sum(rewards_redeemed_flag) AS rewards, sum(customer_support_calls) AS calls
    FROM newest WHERE place <= 3 AND n_rows >= 3 GROUP BY customer_id, past
),
at_risk AS (
    SELECT customer_id, CAST(past + INTERVAL 1 MONTH AS DATE) AS contact_month, is_churned,
           CASE WHEN spend < 500 AND calls >= 1 THEN 'HIGH_RISK' ELSE 'MEDIUM_RISK' END AS risk_segment
    FROM sums JOIN churn_labels USING (customer_id)
    WHERE rewards = 0 AND spend < 1000 AND contact_month < (SELECT max(churn_month) FROM churn_labels)
      AND (is_churned = 0 OR churn_month > contact_month)
),
judged AS (
    SELECT a.*, EXISTS (FROM retention_contacts r WHERE r.customer_id = a.customer_id
                        AND date_trunc('month', r.contacted_at AT TIME ZONE 'UTC') = a.contact_month) AS targeted
    FROM at_risk a
),
counts AS (
    SELECT contact_month, risk_segment, count(*) FILTER (targeted) AS t, count(*) FILTER (targeted AND is_churned = 1) AS tc,
           count(*) FILTER (NOT targeted) AS u, count(*) FILTER (NOT targeted AND is_churned = 1) AS uc
    FROM judged GROUP BY contact_month, risk_segment
)
SELECT contact_month, risk_segment, t AS targeted, tc AS targeted_churned,
       CASE WHEN t > 0 THEN ((20000 * tc + t) // (2 * t)) / 100.0 END AS targeted_churn_pct,
       u AS untargeted, uc AS untargeted_churned,
       CASE WHEN u > 0 THEN ((20000 * uc + u) // (2 * u)) / 100.0 END AS untargeted_churn_pct,
       CASE WHEN t > 0 AND u > 0 THEN sign(uc * t - tc * u) * ((20000 * abs(uc * t - tc * u) + t * u) // (2 * t * u)) / 100.0 END AS uplift_points
FROM counts
