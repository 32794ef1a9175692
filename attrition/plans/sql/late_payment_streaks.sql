-- Longest run of consecutive late-payment rows per customer.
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
marked AS (
    SELECT customer_id, activity_month, late_payment_flag,
           CASE WHEN late_payment_flag = 1 AND coalesce(lag(late_payment_flag) OVER w, 0) <> 1 THEN 1 ELSE 0 END AS st
    FROM ca WINDOW w AS (PARTITION BY customer_id ORDER BY activity_month)
),
ids AS (
    SELECT *, sum(st) OVER (PARTITION BY customer_id ORDER BY activity_month ROWS UNBOUNDED PRECEDING) AS sid FROM marked
),
streaks AS (
    SELECT customer_id, sid, count(*) AS len, min(activity_month) AS s, max(activity_month) AS e
    FROM ids WHERE late_payment_flag = 1 GROUP BY customer_id, sid
)
SELECT customer_id, CAST(arg_max(len, len * 100000 + (e - DATE '1970-01-01')) AS INTEGER) AS longest_streak,
       arg_max(s, len * 100000 + (e - DATE '1970-01-01')) AS streak_start,
       arg_max(e, len * 100000 + (e - DATE '1970-01-01')) AS streak_end,
       CAST(sum(len) AS BIGINT) AS late_rows
FROM streaks GROUP BY customer_id
