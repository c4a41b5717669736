-- Each budget with a known category and the expenses of its month, matched as text.
WITH spent AS (
  SELECT user_id, category_id, strftime(created_at, '%Y-%m') AS month, sum(amount) AS spent
  FROM ledger_entries
  WHERE type = 'expense' AND created_at IS NOT NULL AND category_id IS NOT NULL
  GROUP BY ALL)
SELECT b.user_id, b.id, b.amount AS target, b.month, c.name AS category_name, c.color,
       CAST(coalesce(s.spent, 0) AS DECIMAL(22,2)) AS current,
       CAST(row_number() OVER (PARTITION BY b.user_id ORDER BY b.month DESC, c.name, b.id) AS INTEGER) AS position
FROM budgets b
JOIN categories c ON c.id = b.category_id
LEFT JOIN spent s ON s.user_id = b.user_id AND s.category_id = b.category_id AND s.month = b.month
