-- Observed churn per RFM score combination (scores over all customers).
WITH scores AS (
WITH parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(activity_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(activity_month, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(activity_month, '[0-9]{4}-[0-9]{2}')
                THEN CAST(try_strptime(activity_month || '-01', '%Y-%m-%d') AS DATE)
        END AS m
    FROM monthly_activity
),
ca AS (
    SELECT customer_id, m AS activity_month, total_spend, transaction_count, rewards_redeemed_flag,
           customer_support_calls, late_payment_flag, loaded_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, m ORDER BY loaded_at DESC, activity_month ASC) AS rn
        FROM parsed WHERE m IS NOT NULL
    ) WHERE rn = 1
),
summary AS (
    SELECT customer_id, max(activity_month) AS last_month,
           CAST(sum(transaction_count) AS BIGINT) AS frequency,
           CAST(sum(total_spend) AS DECIMAL(28,2)) AS monetary
    FROM ca GROUP BY customer_id
),
base AS (
    SELECT customer_id,
           CAST((year(DATE '2025-12-01') - year(last_month)) * 12 + (month(DATE '2025-12-01') - month(last_month))
                - CASE WHEN day(DATE '2025-12-01') < day(last_month) AND last_month < DATE '2025-12-01' THEN 1
                       WHEN day(DATE '2025-12-01') > day(last_month) AND last_month > DATE '2025-12-01' THEN -1
                       ELSE 0 END AS INTEGER) AS recency_months,
           frequency, monetary
    FROM summary
)
SELECT customer_id, recency_months, frequency, monetary,
       CAST(ntile(4) OVER (ORDER BY recency_months DESC NULLS LAST, customer_id) AS INTEGER) AS recency_score,
       CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS FIRST, customer_id) AS INTEGER) AS frequency_score,
       CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS FIRST, customer_id) AS INTEGER) AS monetary_score
FROM base

),
g AS (
    SELECT recency_score, frequency_score, monetary_score, count(*) AS customers,
           CAST(sum(l.is_churned) AS BIGINT) AS churned
    FROM scores JOIN churn_labels l USING (customer_id) GROUP BY ALL
)
SELECT *, CAST((20000 * (churned) + (customers)) // (2 * (customers)) AS DOUBLE) / 100 AS churn_rate_pct FROM g
