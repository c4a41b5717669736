-- Ledger fact with signed amount, month and category attributes.
SELECT l.id, l.user_id, l.created_at, CAST(date_trunc('month', l.created_at) AS DATE) AS month_start,
       l.transaction_date, l.type, l.amount,
       CAST(CASE WHEN l.type = 'income' THEN l.amount WHEN l.type = 'expense' THEN -l.amount END AS DECIMAL(13,2)) AS signed_amount,
       c.id AS category_id, c.name AS category_name, c.type AS category_type,
       CASE WHEN c.id IS NOT NULL THEN c.user_id = l.user_id END AS category_owner_matches
FROM ledger_entries l LEFT JOIN categories c ON c.id = l.category_id
WHERE l.created_at IS NOT NULL
