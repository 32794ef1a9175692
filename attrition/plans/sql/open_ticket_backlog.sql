-- Open and unknown-status tickets per identified caller.
WITH t AS (SELECT DISTINCT ON (ticket_id) * FROM support_tickets WHERE customer_id IS NOT NULL),
g AS (
    SELECT customer_id,
           CAST(sum(CASE WHEN resolved = 0 THEN 1 ELSE 0 END) AS BIGINT) AS open_tickets,
           CAST(sum(CASE WHEN resolved IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_tickets,
           min(CASE WHEN resolved = 0 OR resolved IS NULL THEN opened_at END) AS oldest_open_at,
           count(*) AS total_tickets
    FROM t GROUP BY customer_id
)
SELECT * FROM g WHERE open_tickets + unknown_tickets > 0
