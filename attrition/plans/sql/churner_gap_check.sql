-- Months between a churner's last current activity and the churn month.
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
last AS (SELECT customer_id, max(activity_month) AS last_month FROM ca GROUP BY customer_id),
j AS (
    SELECT l.churn_month, last.last_month FROM churn_labels l LEFT JOIN last USING (customer_id) WHERE l.is_churned = 1
)
SELECT CAST((year(churn_month) - year(last_month)) * 12 + (month(churn_month) - month(last_month))
            - CASE WHEN last_month < churn_month AND day(churn_month) < day(last_month) THEN 1
                   WHEN last_month > churn_month AND day(churn_month) > day(last_month) THEN -1 ELSE 0 END AS INTEGER)
           AS gap_months,
       count(*) AS churners
FROM j GROUP BY 1
