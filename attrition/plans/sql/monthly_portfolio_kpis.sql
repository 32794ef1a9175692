-- Portfolio totals per activity month over current activity.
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
g AS (
    SELECT activity_month, count(*) AS accounts, CAST(sum(total_spend) AS DECIMAL(28,2)) AS total_spend,
           CAST(sum(transaction_count) AS BIGINT) AS total_transactions,
           CAST(sum(total_spend) * 100 AS HUGEINT) AS cents, count(total_spend) AS n
    FROM ca GROUP BY activity_month
)
SELECT activity_month, accounts, total_spend, total_transactions,
       CASE WHEN n > 0 THEN sign(cents) * CAST((2 * abs(cents) + n) // (2 * n) AS DOUBLE) / 100 END AS avg_spend
FROM g
