-- Observed churn per rule segment.
-- include segments
SELECT risk_segment, count(*) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned,
       CAST((20000 * sum(is_churned) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS churn_rate_pct
FROM segments JOIN churn_labels USING (customer_id) GROUP BY risk_segment
