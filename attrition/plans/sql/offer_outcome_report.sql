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
contacts AS (
    SELECT DISTINCT contact_id, customer_id, lower(trim(offer)) AS offer, accepted,
           CAST(date_trunc('month', contacted_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM retention_contacts
),
outcomes AS (
    SELECT c.*, l.is_churned = 1 AND l.churn_month <= c.month + INTERVAL 3 MONTH AS gone,
           coalesce(c.month + INTERVAL 3 MONTH <= (SELECT max(churn_month) FROM churn_labels) AND (l.is_churned = 0 OR l.churn_month > c.month), false) AS followed,
           (SELECT total_spend FROM ca WHERE ca.customer_id = c.customer_id AND ca.month = c.month + INTERVAL 1 MONTH)
           - (SELECT total_spend FROM ca WHERE ca.customer_id = c.customer_id AND ca.month = c.month - INTERVAL 1 MONTH) AS change
    FROM contacts c LEFT JOIN churn_labels l USING (customer_id)
),
counts AS (
    SELECT offer, count(*) AS contacts, count(DISTINCT customer_id) AS customers, count(*) FILTER (accepted = 1) AS a, count(accepted) AS b,
           count(*) FILTER (followed AND gone) AS g, count(*) FILTER (followed) AS f,
           CAST(sum(change) * 100 AS HUGEINT) AS cents, count(change) AS n
    FROM outcomes GROUP BY offer
)
SELECT offer, contacts, customers,
       CASE WHEN b > 0 THEN ((20000 * a + b) // (2 * b)) / 100.0 END AS accepted_pct,
       CASE WHEN f > 0 THEN ((20000 * g + f) // (2 * f)) / 100.0 END AS churned_3m_pct,
       CASE WHEN n > 0 THEN sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 END AS spend_change
FROM counts
