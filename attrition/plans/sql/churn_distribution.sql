-- Customers per master churn flag with percent of all customers.
WITH g AS (SELECT is_churned, count(*) AS cnt FROM customers GROUP BY is_churned)
SELECT is_churned, cnt,
       CAST((20000 * cnt + sum(cnt) OVER ()) // (2 * sum(cnt) OVER ()) AS DOUBLE) / 100 AS pct
FROM g
