-- Unreadable months by raw text.
WITH parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(activity_month, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(activity_month, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(activity_month, '[0-9]{4}-[0-9]{2}')
                THEN CAST(try_strptime(activity_month || '-01', '%Y-%m-%d') AS DATE)
        END AS m
    FROM monthly_activity
)
SELECT activity_month AS activity_month_text, count(*) AS bad_rows, count(DISTINCT customer_id) AS customers
FROM parsed WHERE m IS NULL GROUP BY activity_month
