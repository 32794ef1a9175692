-- Rows per month by load delay after month end (resends once).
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
x AS (
    SELECT m AS activity_month,
           CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(m + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS delay_days
    FROM d
)
SELECT activity_month,
       CASE WHEN delay_days < 7 THEN 'on_time' WHEN delay_days < 30 THEN 'late' ELSE 'very_late' END AS bucket,
       count(*) AS rows, max(delay_days) AS max_delay_days
FROM x GROUP BY ALL
