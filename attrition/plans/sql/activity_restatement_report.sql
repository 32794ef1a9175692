-- Restated keys and their net spend change per month.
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
d AS (
    SELECT DISTINCT customer_id, activity_month, m, total_spend, transaction_count, rewards_redeemed_flag,
           customer_support_calls, late_payment_flag, loaded_at
    FROM parsed WHERE m IS NOT NULL
),
k AS (
    SELECT customer_id, m, count(*) AS n,
           arg_min_null(total_spend, (epoch_us(loaded_at), activity_month)) AS first_spend,
           arg_min_null(total_spend, (-epoch_us(loaded_at), activity_month)) AS current_spend
    FROM d GROUP BY customer_id, m
)
SELECT m AS activity_month, count(*) AS valid_keys,
       CAST(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS restated_keys,
       CAST(coalesce(sum(CASE WHEN n >= 2 THEN current_spend - first_spend END), 0) AS DECIMAL(28,2)) AS spend_delta
FROM k GROUP BY m
