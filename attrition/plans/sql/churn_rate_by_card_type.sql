-- Churn rate per canonical card type from the customer master.
WITH g AS (
    SELECT lower(regexp_replace(card_type, '^\s+|\s+$', '', 'g')) AS card_type,
           count(*) AS total_customers, CAST(sum(is_churned) AS BIGINT) AS churned_customers
    FROM customers GROUP BY 1
)
SELECT card_type, total_customers, churned_customers,
       CAST((20000 * churned_customers + total_customers) // (2 * total_customers) AS DOUBLE) / 100 AS churn_rate_pct
FROM g
