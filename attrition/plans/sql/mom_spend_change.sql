-- Month-over-month spend change; percent rounded half away from zero in integers.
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
           lag(total_spend) OVER (PARTITION BY customer_id ORDER BY activity_month) AS prev_month_spend
    FROM ca
)
SELECT customer_id, activity_month, total_spend, prev_month_spend,
       total_spend - prev_month_spend AS mom_change,
       CASE WHEN prev_month_spend <> 0 AND total_spend IS NOT NULL THEN
           sign(CAST((total_spend - prev_month_spend) * 100 AS HUGEINT)) * sign(CAST(prev_month_spend * 100 AS HUGEINT))
           * CAST((2 * 10000 * abs(CAST((total_spend - prev_month_spend) * 100 AS HUGEINT)) + abs(CAST(prev_month_spend * 100 AS HUGEINT)))
                  // (2 * abs(CAST(prev_month_spend * 100 AS HUGEINT))) AS DOUBLE) / 100
       END AS mom_pct_change
FROM lagged
