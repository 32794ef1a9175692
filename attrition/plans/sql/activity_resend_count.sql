-- Stored, distinct and resent rows of the raw feed.
WITH g AS (
    SELECT count(*) AS n FROM monthly_activity
    GROUP BY customer_id, activity_month, total_spend, transaction_count, rewards_redeemed_flag,
             customer_support_calls, late_payment_flag, loaded_at
)
SELECT CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS resent_rows,
       CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS keys_with_resends
FROM g
