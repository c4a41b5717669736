-- Income, expenses and net of the month holding as_of, per registered user.
WITH counted AS (
  SELECT user_id,
         sum(CASE WHEN type = 'income' THEN amount ELSE 0 END) AS ti,
         sum(CASE WHEN type = 'expense' THEN amount ELSE 0 END) AS te
  FROM ledger_entries
  WHERE created_at >= date_trunc('month', DATE '${as_of}')
    AND created_at < DATE '${as_of}' + INTERVAL 1 DAY
  GROUP BY user_id)
SELECT u.uid AS user_id,
       CAST(c.ti AS DECIMAL(22,2)) AS total_income,
       CAST(c.te AS DECIMAL(22,2)) AS total_expenses,
       CAST(c.ti - c.te AS DECIMAL(23,2)) AS balance
FROM users u LEFT JOIN counted c ON c.user_id = u.uid
