-- Mean spend by class at each of the last six rows per customer.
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
ranked AS (
    SELECT ca.customer_id, l.is_churned, ca.total_spend,
           row_number() OVER (PARTITION BY ca.customer_id ORDER BY ca.activity_month DESC) AS months_before_end
    FROM ca JOIN churn_labels l USING (customer_id)
),
g AS (
    SELECT is_churned, CAST(months_before_end AS INTEGER) AS months_before_end,
           CAST(sum(total_spend) * 100 AS HUGEINT) AS cents, count(total_spend) AS n
    FROM ranked WHERE months_before_end <= 6 GROUP BY ALL
)
SELECT is_churned, months_before_end,
       CASE WHEN n > 0 THEN sign(cents) * CAST((2 * abs(cents) + n) // (2 * n) AS DOUBLE) / 100 END AS avg_spend
FROM g
