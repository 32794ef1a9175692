-- Customers whose master churn flag differs from the label table.
SELECT c.customer_id, c.is_churned AS master_flag, l.is_churned AS label_flag, l.churn_month
FROM customers c JOIN churn_labels l USING (customer_id)
WHERE c.is_churned IS DISTINCT FROM l.is_churned
