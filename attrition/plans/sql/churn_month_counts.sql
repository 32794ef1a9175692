-- Churners per churn month with the running total and share.
WITH g AS (SELECT churn_month, count(*) AS churners FROM churn_labels WHERE is_churned = 1 GROUP BY churn_month)
SELECT churn_month, churners,
       CAST(CASE WHEN churn_month IS NULL THEN churners
            ELSE sum(churners) OVER (ORDER BY churn_month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS BIGINT)
           AS cumulative_churners,
       CAST((20000 * churners + sum(churners) OVER ()) // (2 * sum(churners) OVER ()) AS DOUBLE) / 100 AS share_pct
FROM g
