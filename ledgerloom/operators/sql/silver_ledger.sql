-- Ledger rows with a creation time: known category ids, trimmed descriptions, derived dates.
SELECT l.id, l.user_id, CASE WHEN c.id IS NOT NULL THEN l.category_id END AS category_id, l.amount,
       CAST(CASE WHEN l.type = 'income' THEN l.amount WHEN l.type = 'expense' THEN -l.amount END AS DECIMAL(13,2)) AS signed_amount,
       l.type,
       nullif(regexp_replace(l.description, '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$$', '', 'g'), '') AS description,
       l.transaction_date, l.created_at, CAST(l.created_at AS DATE) AS created_date,
       CAST(date_trunc('month', l.created_at) AS DATE) AS month_start,
       CAST(CAST(l.created_at AS DATE) - l.transaction_date AS INTEGER) AS backdated_days
FROM ledger_entries l LEFT JOIN categories c ON c.id = l.category_id
WHERE l.created_at IS NOT NULL
