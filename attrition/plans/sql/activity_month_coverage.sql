-- First and last month, rows present and missing calendar months between.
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
b AS (SELECT customer_id, min(activity_month) AS first_month, max(activity_month) AS last_month, count(*) AS months_present
      FROM ca GROUP BY customer_id),
firsts AS (
    SELECT b.customer_id, CAST(d AS DATE) AS d
    FROM b, LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', b.first_month) AS DATE), b.last_month, INTERVAL 1 MONTH)) AS d)
),
missing AS (
    SELECT f.customer_id, count(*) AS missing_months
    FROM firsts f JOIN b USING (customer_id)
    WHERE f.d > b.first_month AND f.d < b.last_month
      AND NOT EXISTS (SELECT 1 FROM ca WHERE ca.customer_id = f.customer_id AND ca.activity_month = f.d)
    GROUP BY f.customer_id
)
SELECT b.customer_id, b.first_month, b.last_month, b.months_present, CAST(coalesce(m.missing_months, 0) AS BIGINT) AS missing_months
FROM b LEFT JOIN missing m USING (customer_id)
