-- Tickets per normalised reason code.
WITH t AS (
    SELECT DISTINCT ON (ticket_id) ticket_id, reason, resolved FROM support_tickets
),
c AS (
    SELECT *, lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) AS s FROM t
)
SELECT CASE WHEN reason IS NULL THEN 'missing' WHEN regexp_full_match(s, '[a-z_]{1,40}') THEN s ELSE 'free_text' END AS reason_code,
       count(*) AS tickets,
       CAST(sum(CASE WHEN resolved = 1 THEN 1 ELSE 0 END) AS BIGINT) AS resolved_tickets,
       CAST(sum(CASE WHEN resolved IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_resolution
FROM c GROUP BY 1
