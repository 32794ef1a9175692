-- Ticket reasons by class with the share of the class's tickets.
WITH t AS (
    SELECT DISTINCT ON (ticket_id) ticket_id, customer_id,
           lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) AS reason
    FROM support_tickets WHERE customer_id IS NOT NULL
),
counts AS (
    SELECT l.is_churned, t.reason, count(*) AS ticket_count
    FROM t JOIN churn_labels l USING (customer_id)
    GROUP BY l.is_churned, t.reason
)
SELECT is_churned, reason, ticket_count,
       CAST((20000 * ticket_count + sum(ticket_count) OVER (PARTITION BY is_churned))
            // (2 * sum(ticket_count) OVER (PARTITION BY is_churned)) AS DOUBLE) / 100 AS pct_of_tickets
FROM counts
