-- Churn rate per age band using the label table.
WITH j AS (
    SELECT CASE WHEN c.age IS NULL OR c.age < 18 THEN 'unknown'
                WHEN c.age <= 24 THEN '18-24' WHEN c.age <= 34 THEN '25-34' WHEN c.age <= 44 THEN '35-44'
                WHEN c.age <= 54 THEN '45-54' WHEN c.age <= 64 THEN '55-64' ELSE '65+' END AS age_band,
           l.is_churned
    FROM customers c JOIN churn_labels l USING (customer_id)
),
g AS (SELECT age_band, count(*) AS customers, CAST(sum(is_churned) AS BIGINT) AS churned FROM j GROUP BY age_band)
SELECT age_band, customers, churned,
       CAST((20000 * churned + customers) // (2 * customers) AS DOUBLE) / 100 AS churn_rate_pct
FROM g
