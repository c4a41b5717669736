-- Each user's n newest entries with category name and colour.
SELECT l.user_id, l.id, l.amount, l.description, l.type, l.transaction_date, l.created_at,
       c.name AS category_name, c.color AS category_color,
       CAST(row_number() OVER (PARTITION BY l.user_id
                               ORDER BY l.created_at DESC NULLS FIRST, l.id DESC) AS INTEGER) AS position
FROM ledger_entries l LEFT JOIN categories c ON c.id = l.category_id
QUALIFY position <= ${n}
