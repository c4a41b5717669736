-- Active users per month of joining and calendar month, counted pair by pair.
WITH u AS (SELECT uid, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM users WHERE created_at IS NOT NULL),
a AS (
  SELECT DISTINCT u.uid, u.cohort_month, CAST(date_trunc('month', x.created_at) AS DATE) AS month
  FROM (SELECT user_id, created_at FROM ledger_entries UNION ALL SELECT user_id, created_at FROM shifts) x
  JOIN u ON u.uid = x.user_id WHERE date_trunc('month', x.created_at) >= u.cohort_month),
c AS (SELECT cohort_month, count(*) AS users FROM u GROUP BY cohort_month),
g AS (
  SELECT c.*, CAST(unnest(generate_series(cohort_month, last, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM c, (SELECT max(month) AS last FROM a))
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_later, g.users,
       count(a.uid) AS active, count(a.uid) / g.users AS retained
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.month = g.month GROUP BY g.cohort_month, g.month, g.users
