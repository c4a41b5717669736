-- Current-month expense totals per user and category id, largest first.
WITH t AS (
  SELECT l.user_id, l.category_id, sum(l.amount) AS amount
  FROM ledger_entries l
  WHERE l.type = 'expense' AND l.category_id IS NOT NULL
    AND l.created_at >= date_trunc('month', DATE '${as_of}')
    AND l.created_at < DATE '${as_of}' + INTERVAL 1 DAY
  GROUP BY ALL)
SELECT t.user_id, t.category_id, c.name AS category, c.color,
       CAST(t.amount AS DECIMAL(22,2)) AS amount,
       CAST(row_number() OVER (PARTITION BY t.user_id ORDER BY t.amount DESC, t.category_id) AS INTEGER) AS position
FROM t JOIN categories c ON c.id = t.category_id
