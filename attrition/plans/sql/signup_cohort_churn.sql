-- Churn rate per signup year.
WITH g AS (
    SELECT CAST(year(c.signup_date) AS INTEGER) AS signup_year, count(*) AS customers,
           CAST(sum(l.is_churned) AS BIGINT) AS churned
    FROM customers c JOIN churn_labels l USING (customer_id) GROUP BY 1
)
SELECT signup_year, customers, churned, CAST((20000 * (churned) + (customers)) // (2 * (customers)) AS DOUBLE) / 100 AS churn_rate_pct FROM g
