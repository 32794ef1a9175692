-- Churn rate per home state using the label table.
WITH g AS (
    SELECT upper(regexp_replace(c.home_state, '^\s+|\s+$', '', 'g')) AS home_state, count(*) AS customers,
           CAST(sum(l.is_churned) AS BIGINT) AS churned
    FROM customers c JOIN churn_labels l USING (customer_id) GROUP BY 1
)
SELECT home_state, customers, churned, CAST((20000 * (churned) + (customers)) // (2 * (customers)) AS DOUBLE) / 100 AS churn_rate_pct FROM g
