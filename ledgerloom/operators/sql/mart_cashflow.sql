-- Monthly flows per user, zero-filled between the first and last month, with running net.
WITH f AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
         sum(CASE WHEN type = 'income' THEN amount ELSE 0 END) AS income,
         sum(CASE WHEN type = 'expense' THEN amount ELSE 0 END) AS expenses, count(*) AS entries
  FROM ledger_entries WHERE created_at IS NOT NULL GROUP BY ALL),
r AS (SELECT user_id, min(month_start) AS lo, max(month_start) AS hi FROM f GROUP BY user_id),
m AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM r)
SELECT m.user_id, m.month_start,
       CAST(coalesce(f.income, 0) AS DECIMAL(22,2)) AS income,
       CAST(coalesce(f.expenses, 0) AS DECIMAL(22,2)) AS expenses,
       CAST(coalesce(f.income, 0) - coalesce(f.expenses, 0) AS DECIMAL(23,2)) AS net,
       CAST(sum(coalesce(f.income, 0) - coalesce(f.expenses, 0)) OVER (PARTITION BY m.user_id ORDER BY m.month_start) AS DECIMAL(33,2)) AS cumulative_net,
       coalesce(f.entries, 0) AS entries
FROM m LEFT JOIN f ON f.user_id = m.user_id AND f.month_start = m.month_start
