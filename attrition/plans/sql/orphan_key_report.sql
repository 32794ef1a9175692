-- Ids without a match in the customer master or the label table.
WITH act AS (SELECT customer_id, count(*) AS r FROM monthly_activity GROUP BY customer_id),
tix AS (SELECT customer_id, count(*) AS r FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id),
lab AS (SELECT customer_id, count(*) AS r FROM churn_labels GROUP BY customer_id),
cus AS (SELECT customer_id, count(*) AS r FROM customers GROUP BY customer_id)
SELECT 'labels_without_customer' AS check_name, count(*) AS id_count, CAST(coalesce(sum(r), 0) AS BIGINT) AS row_count
FROM lab WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'customers_without_label', count(*), CAST(coalesce(sum(r), 0) AS BIGINT) FROM cus WHERE customer_id NOT IN (SELECT customer_id FROM churn_labels)
UNION ALL
SELECT 'activity_without_customer', count(*), CAST(coalesce(sum(r), 0) AS BIGINT) FROM act WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'activity_without_label', count(*), CAST(coalesce(sum(r), 0) AS BIGINT) FROM act WHERE customer_id NOT IN (SELECT customer_id FROM churn_labels)
UNION ALL
SELECT 'tickets_without_customer', count(*), CAST(coalesce(sum(r), 0) AS BIGINT) FROM tix WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'tickets_without_caller', count(DISTINCT ticket_id), count(*) FROM support_tickets WHERE customer_id IS NULL
