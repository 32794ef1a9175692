-- One summary row per card member.
-- include segments
, history AS (
    SELECT customer_id, count(*) AS active_months, CAST(sum(total_spend) AS DECIMAL(28,2)) AS lifetime_spend,
           max(activity_month) AS last_active_month
    FROM ca GROUP BY customer_id
),
calls AS (
    SELECT customer_id, count(DISTINCT ticket_id) AS tickets, count(DISTINCT ticket_id) FILTER (resolved = 0) AS open_tickets
    FROM support_tickets GROUP BY customer_id
)
SELECT customer_id, card_type, home_state, l.is_churned, coalesce(active_months, 0) AS active_months, lifetime_spend,
       last_active_month, coalesce(tickets, 0) AS tickets, coalesce(open_tickets, 0) AS open_tickets, risk_segment
FROM customers LEFT JOIN churn_labels l USING (customer_id) LEFT JOIN history USING (customer_id)
LEFT JOIN calls USING (customer_id) LEFT JOIN segments USING (customer_id)
