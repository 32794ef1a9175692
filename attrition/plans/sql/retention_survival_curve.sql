WITH members AS (
    SELECT lower(trim(card_type)) AS card_type, signup_date, l.is_churned,
           greatest(signup_date, DATE '2025-01-01') AS start,
           CASE l.is_churned WHEN 1 THEN churn_month ELSE DATE '2026-01-01' END AS stop
    FROM customers c JOIN churn_labels l USING (customer_id)
    WHERE signup_date IS NOT NULL
),
tenures AS (
    SELECT card_type, CASE WHEN is_churned = 1 THEN 1 ELSE 0 END AS churned,
           (year(start) - year(signup_date)) * 12 + month(start) - month(signup_date) - CAST(day(start) < day(signup_date) AS INT) AS entry,
           (year(stop) - year(signup_date)) * 12 + month(stop) - month(signup_date) - CAST(day(stop) < day(signup_date) AS INT) AS leaving
    FROM members WHERE stop >= start
),
-- Every member once for every month at risk.
months AS (
    SELECT card_type, unnest(generate_series(entry, leaving)) AS tenure_months, leaving, churned FROM tenures
),
counts AS (
    SELECT card_type, tenure_months, count(*) AS at_risk, sum(CASE WHEN churned = 1 AND leaving = tenure_months THEN 1 ELSE 0 END) AS churned
    FROM months GROUP BY card_type, tenure_months
)
SELECT card_type, CAST(tenure_months AS INT) AS tenure_months, at_risk, CAST(churned AS BIGINT) AS churned,
       product(1 - churned / at_risk) OVER (PARTITION BY card_type ORDER BY tenure_months) AS survival
FROM counts
