-- Suspense-account volume per month and its share of valid stored rows.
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
g AS (
    SELECT m AS activity_month,
           CAST(sum(CASE WHEN customer_id = 7099999999999 THEN 1 ELSE 0 END) AS BIGINT) AS rows,
           CAST(sum(CASE WHEN customer_id = 7099999999999 THEN total_spend END) AS DECIMAL(28,2)) AS net_spend,
           CAST(sum(CASE WHEN customer_id = 7099999999999 THEN transaction_count END) AS BIGINT) AS transactions,
           count(*) AS total
    FROM parsed WHERE m IS NOT NULL GROUP BY m
)
SELECT activity_month, rows, net_spend, transactions,
       CAST((2 * 10000 * rows + total) // (2 * total) AS DOUBLE) / 10000 AS share_of_month
FROM g WHERE rows > 0
