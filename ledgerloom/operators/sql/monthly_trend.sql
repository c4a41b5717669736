-- Income and expenses per calendar month since midnight six months before as_of.
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
         sum(CASE WHEN type = 'income' THEN amount ELSE 0 END) AS income,
         sum(CASE WHEN type = 'expense' THEN amount ELSE 0 END) AS expenses
  FROM ledger_entries
  WHERE created_at >= DATE '${as_of}' - INTERVAL 6 MONTH
    AND created_at < DATE '${as_of}' + INTERVAL 1 DAY
  GROUP BY ALL)
SELECT user_id, month_start, strftime(month_start, '%b') AS month,
       CAST(income AS DECIMAL(22,2)) AS income, CAST(expenses AS DECIMAL(22,2)) AS expenses,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY month_start) AS INTEGER) AS position
FROM m
