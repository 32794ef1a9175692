-- Monthly tickets, callers and resolution by class.
WITH t AS (SELECT DISTINCT ON (ticket_id) * FROM support_tickets WHERE customer_id IS NOT NULL),
g AS (
    SELECT l.is_churned, CAST(date_trunc('month', t.opened_at AT TIME ZONE 'UTC') AS DATE) AS ticket_month,
           count(*) AS tickets, count(DISTINCT t.customer_id) AS callers,
           sum(CASE WHEN t.resolved = 1 THEN 1 ELSE 0 END) AS ok, count(t.resolved) AS known
    FROM t JOIN churn_labels l USING (customer_id) GROUP BY ALL
)
SELECT is_churned, ticket_month, tickets, callers,
       CASE WHEN known > 0 THEN CAST((20000 * (ok) + (known)) // (2 * (known)) AS DOUBLE) / 100 END AS resolved_pct FROM g
