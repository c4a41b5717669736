-- Months whose spend exceeds mean + 2 population std of the previous three (zero-filled) months.
WITH mo AS (
  SELECT user_id, category_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start, sum(amount) AS amount
  FROM ledger_entries WHERE type = 'expense' AND created_at IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL),
r AS (SELECT user_id, category_id, min(month_start) AS lo, max(month_start) AS hi FROM mo GROUP BY ALL),
g AS (SELECT user_id, category_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM r),
f AS (SELECT g.*, CAST(coalesce(mo.amount, 0) AS DECIMAL(22,2)) AS amount
      FROM g LEFT JOIN mo USING (user_id, category_id, month_start)),
w AS (SELECT *, count(*) OVER p AS k, avg(CAST(amount AS DOUBLE)) OVER p AS trailing_mean,
             stddev_pop(CAST(amount AS DOUBLE)) OVER p AS trailing_std
      FROM f WINDOW p AS (PARTITION BY user_id, category_id ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
SELECT user_id, category_id, month_start, amount, trailing_mean, trailing_std
FROM w WHERE k = 3 AND amount > 0 AND CAST(amount AS DOUBLE) > trailing_mean + 2 * trailing_std
