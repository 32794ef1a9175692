-- Stored rows of each input table.
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'monthly_activity', count(*) FROM monthly_activity
UNION ALL SELECT 'churn_labels', count(*) FROM churn_labels
UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets
