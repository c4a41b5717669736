-- Expense totals per user, month and known category, with each row's share of the month.
WITH e AS (
  SELECT l.user_id, CAST(date_trunc('month', l.created_at) AS DATE) AS month_start, c.id AS category_id,
         c.name AS category_name, l.amount
  FROM ledger_entries l LEFT JOIN categories c ON c.id = l.category_id
  WHERE l.type = 'expense' AND l.created_at IS NOT NULL),
g AS (SELECT user_id, month_start, category_id, any_value(category_name) AS category_name,
             sum(amount) AS amount, count(*) AS entries FROM e GROUP BY user_id, month_start, category_id)
SELECT user_id, month_start, category_id, category_name, CAST(amount AS DECIMAL(22,2)) AS amount, entries,
       CASE WHEN sum(amount) OVER (PARTITION BY user_id, month_start) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY user_id, month_start) AS DOUBLE) END AS share
FROM g
