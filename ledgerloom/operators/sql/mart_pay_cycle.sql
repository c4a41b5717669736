-- Every plain half-month cycle of each user's history up to as_of, with cumulative savings.
WITH e AS (SELECT * FROM ledger_entries WHERE created_at < DATE '${as_of}' + INTERVAL 1 DAY),
r AS (SELECT user_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS lo FROM e GROUP BY user_id),
m AS (SELECT user_id, CAST(unnest(generate_series(lo, date_trunc('month', DATE '${as_of}'), INTERVAL 1 MONTH)) AS DATE) AS m FROM r),
c AS (
  SELECT user_id, m AS start_date, CAST(m + INTERVAL 14 DAY AS DATE) AS end_date FROM m
  UNION ALL
  SELECT user_id, CAST(m + INTERVAL 15 DAY AS DATE), CAST(last_day(m) AS DATE) FROM m),
k AS (SELECT * FROM c WHERE end_date <= DATE '${as_of}'),
s AS (
  SELECT k.user_id, k.start_date, k.end_date,
         coalesce(sum(CASE WHEN e.type = 'income' THEN e.amount END), 0) AS inc,
         coalesce(sum(CASE WHEN e.type = 'expense' THEN e.amount END), 0) AS exp
  FROM k LEFT JOIN e ON e.user_id = k.user_id AND CAST(e.created_at AS DATE) BETWEEN k.start_date AND k.end_date
  GROUP BY ALL)
SELECT user_id, start_date, end_date,
       strftime(start_date, '%b %d') || ' - ' || strftime(end_date, '%b %d') AS cycle_label,
       CAST(inc AS DECIMAL(22,2)) AS income_amount, CAST(exp AS DECIMAL(22,2)) AS expenses,
       CAST(inc - exp AS DECIMAL(23,2)) AS savings,
       CAST(sum(inc - exp) OVER (PARTITION BY user_id ORDER BY start_date) AS DECIMAL(33,2)) AS cumulative_savings
FROM s
