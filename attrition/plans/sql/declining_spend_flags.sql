-- Rows ending two strict spend drops in a row.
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
lagged AS (
    SELECT customer_id, activity_month, total_spend,
           lag(total_spend, 1) OVER (PARTITION BY customer_id ORDER BY activity_month) AS s1,
           lag(total_spend, 2) OVER (PARTITION BY customer_id ORDER BY activity_month) AS s2
    FROM ca
)
SELECT customer_id, activity_month, s2 AS spend_2_months_ago, s1 AS spend_1_month_ago,
       total_spend AS spend_this_month,
       CASE WHEN s2 > s1 AND s1 > total_spend THEN 1 ELSE 0 END AS declining_3_months_flag
FROM lagged WHERE s2 IS NOT NULL
