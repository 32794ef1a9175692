WITH dates AS (
    SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-11-01', INTERVAL 1 MONTH)) AS DATE) AS as_of
),
loads AS (
    SELECT *, CASE length(activity_month) WHEN 7 THEN activity_month || '-01' ELSE activity_month END AS day_text
    FROM monthly_activity
    WHERE regexp_full_match(activity_month, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
),
-- What was current at each date, worked out for every date on its own.
known AS (
    SELECT as_of, loads.*
    FROM dates JOIN loads ON loaded_at < CAST(as_of AS TIMESTAMP) AT TIME ZONE 'UTC'
    WHERE try_cast(day_text AS DATE) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, customer_id, day_text ORDER BY loaded_at DESC, activity_month) = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY as_of, customer_id ORDER BY day_text DESC) AS place FROM known QUALIFY place <= 6
),
features AS (
    SELECT as_of, customer_id,
           CAST(sum(total_spend) AS DOUBLE) / count(total_spend) AS avg_spend_last_6m,
           CAST(sum(total_spend) AS DOUBLE) AS total_spend_last_6m,
           avg(transaction_count) AS avg_txn_count_last_6m,
           CAST(sum(customer_support_calls) AS BIGINT) AS total_support_calls_last_6m,
           CAST(sum(rewards_redeemed_flag) AS BIGINT) AS rewards_redemptions_last_6m,
           CAST(sum(late_payment_flag) AS BIGINT) AS late_payments_last_6m,
           count(*) AS months_of_data_available,
           avg(total_spend) FILTER (place <= 3) AS recent_spend, avg(total_spend) FILTER (place > 3) AS prior_spend,
           avg(transaction_count) FILTER (place <= 3) AS recent_txn, avg(transaction_count) FILTER (place > 3) AS prior_txn
    FROM ranked GROUP BY as_of, customer_id
)
SELECT as_of, customer_id, avg_spend_last_6m, total_spend_last_6m, avg_txn_count_last_6m, total_support_calls_last_6m,
       rewards_redemptions_last_6m, late_payments_last_6m, months_of_data_available,
       CASE WHEN prior_spend > 0 AND recent_spend IS NOT NULL THEN recent_spend / prior_spend ELSE 1.0 END AS spend_trend_ratio,
       CASE WHEN prior_txn > 0 AND recent_txn IS NOT NULL THEN recent_txn / prior_txn ELSE 1.0 END AS txn_trend_ratio,
       coalesce(recent_spend, 0.0) AS avg_spend_recent_3m, age, card_type, home_state,
       CAST(l.is_churned = 1 AND churn_month < as_of + INTERVAL 2 MONTH AS INT) AS churned_next_2m
FROM features JOIN churn_labels l USING (customer_id) LEFT JOIN customers USING (customer_id)
WHERE l.is_churned = 0 OR churn_month >= as_of
