-- The one-row-per-customer churn feature table.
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
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY activity_month DESC) AS k FROM ca),
a AS (
    SELECT customer_id,
           CAST(sum(total_spend) AS DOUBLE) / count(total_spend) AS avg_spend_last_6m,
           CAST(sum(total_spend) AS DOUBLE) AS total_spend_last_6m,
           CAST(sum(transaction_count) AS DOUBLE) / count(transaction_count) AS avg_txn_count_last_6m,
           CAST(sum(customer_support_calls) AS BIGINT) AS total_support_calls_last_6m,
           CAST(sum(rewards_redeemed_flag) AS BIGINT) AS rewards_redemptions_last_6m,
           CAST(sum(late_payment_flag) AS BIGINT) AS late_payments_last_6m,
           count(*) AS months_of_data_available,
           CAST(sum(CASE WHEN k <= 3 THEN total_spend END) AS DOUBLE) / count(CASE WHEN k <= 3 THEN total_spend END) AS sr,
           CAST(sum(CASE WHEN k > 3 THEN total_spend END) AS DOUBLE) / count(CASE WHEN k > 3 THEN total_spend END) AS sp,
           CAST(sum(CASE WHEN k <= 3 THEN transaction_count END) AS DOUBLE) / count(CASE WHEN k <= 3 THEN transaction_count END) AS tr,
           CAST(sum(CASE WHEN k > 3 THEN transaction_count END) AS DOUBLE) / count(CASE WHEN k > 3 THEN transaction_count END) AS tp
    FROM r WHERE k <= 6 GROUP BY customer_id
),
features AS (
    SELECT a.customer_id, avg_spend_last_6m, total_spend_last_6m, avg_txn_count_last_6m, total_support_calls_last_6m,
           rewards_redemptions_last_6m, late_payments_last_6m, months_of_data_available,
           CASE WHEN sp > 0 AND sr IS NOT NULL THEN sr / sp ELSE 1.0 END AS spend_trend_ratio,
           CASE WHEN tp > 0 AND tr IS NOT NULL THEN tr / tp ELSE 1.0 END AS txn_trend_ratio,
           coalesce(sr, 0.0) AS avg_spend_recent_3m,
           c.age, c.card_type, c.home_state, l.is_churned,
           CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(a.customer_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 <= 0.8
                THEN 'train' ELSE 'test' END AS dataset_split
    FROM a LEFT JOIN customers c USING (customer_id) LEFT JOIN churn_labels l USING (customer_id)
)
SELECT * FROM features
