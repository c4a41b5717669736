-- One statement per user for the month.
WITH e AS (
  SELECT * FROM ledger_entries
  WHERE created_at >= CAST('${month}-01' AS DATE) AND created_at < last_day(CAST('${month}-01' AS DATE)) + INTERVAL 1 DAY),
f AS (SELECT user_id, sum(CASE WHEN type = 'income' THEN amount ELSE 0 END) AS income,
             sum(CASE WHEN type = 'expense' THEN amount ELSE 0 END) AS expenses FROM e GROUP BY user_id),
pc AS (SELECT user_id, category_id, sum(amount) AS spent FROM e
       WHERE type = 'expense' AND category_id IS NOT NULL GROUP BY ALL),
t AS (SELECT pc.user_id, c.name AS top_category FROM pc JOIN categories c ON c.id = pc.category_id
      QUALIFY row_number() OVER (PARTITION BY pc.user_id ORDER BY pc.spent DESC, pc.category_id) = 1),
o AS (SELECT b.user_id, count(*) AS budgets_over FROM budgets b
      LEFT JOIN pc ON pc.user_id = b.user_id AND pc.category_id = b.category_id
      WHERE b.month = '${month}' AND coalesce(pc.spent, 0) > b.amount GROUP BY b.user_id),
w AS (SELECT user_id, sum(hours_worked) AS shift_hours, sum(expected_earnings) AS shift_earnings
      FROM (${month_shift_pay}) GROUP BY user_id)
SELECT u.uid AS user_id, CAST(coalesce(f.income, 0) AS DECIMAL(22,2)) AS income,
       CAST(coalesce(f.expenses, 0) AS DECIMAL(22,2)) AS expenses, t.top_category,
       CAST(coalesce(o.budgets_over, 0) AS BIGINT) AS budgets_over,
       CAST(coalesce(w.shift_hours, 0) AS DECIMAL(14,2)) AS shift_hours,
       CAST(coalesce(w.shift_earnings, 0) AS DECIMAL(25,2)) AS shift_earnings
FROM users u LEFT JOIN f ON f.user_id = u.uid LEFT JOIN t ON t.user_id = u.uid
LEFT JOIN o ON o.user_id = u.uid LEFT JOIN w ON w.user_id = u.uid
