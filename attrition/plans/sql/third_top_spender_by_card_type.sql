-- Customers at the third-highest distinct lifetime spend per card type.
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
spend AS (
    SELECT customer_id, CAST(sum(total_spend) AS DECIMAL(28,2)) AS lifetime_spend FROM ca GROUP BY customer_id
),
j AS (
    SELECT s.customer_id, lower(regexp_replace(c.card_type, '^\s+|\s+$', '', 'g')) AS card_type, s.lifetime_spend
    FROM spend s JOIN customers c USING (customer_id)
)
SELECT customer_id, card_type, lifetime_spend FROM (
    SELECT *, dense_rank() OVER (PARTITION BY card_type ORDER BY lifetime_spend DESC NULLS LAST) AS r FROM j
) WHERE r = 3
