-- Current activity: the latest load of each valid (customer, month).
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
)
SELECT * FROM ca
