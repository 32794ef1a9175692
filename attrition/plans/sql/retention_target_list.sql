-- Active customers in a high or medium segment whose newest row ends a decline.
-- include segments
, decline AS (
    SELECT customer_id, max(activity_month) AS latest_month, arg_max({s: total_spend}, activity_month, 3) AS last
    FROM ca GROUP BY customer_id
)
SELECT customer_id, risk_segment, spend_last_3_months, latest_month
FROM segments JOIN decline USING (customer_id) JOIN churn_labels USING (customer_id)
WHERE is_churned = 0 AND risk_segment <> 'LOW_RISK' AND last[3].s > last[2].s AND last[2].s > last[1].s
