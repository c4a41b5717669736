-- Expected and received pay per user and half-month, each half looked up by its own dates.
WITH e AS (
  SELECT user_id, CAST(date_trunc('month', shift_date) AS DATE) + CASE WHEN day(shift_date) <= 15 THEN 0 ELSE 15 END AS half_start,
         CAST(round(sum(pay), 2) AS DECIMAL(25,2)) AS expected
  FROM (${shift_pay}) GROUP BY ALL),
r AS (
  SELECT user_id, min(half_start) AS lo, max(half_start) AS hi FROM e
  WHERE expected > 0 AND user_id IN (SELECT uid FROM users) GROUP BY user_id),
h AS (
  SELECT user_id, CAST(a_day AS DATE) AS half_start,
         CASE WHEN day(a_day) = 1 THEN CAST(a_day AS DATE) + 15 ELSE last_day(a_day) + 1 END AS payday
  FROM (SELECT *, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS a_day FROM r) WHERE day(a_day) IN (1, 16)),
pay AS (
  SELECT user_id, transaction_date, amount FROM ledger_entries
  WHERE type = 'income' AND (category_id IS NULL OR category_id IN (
    SELECT id FROM categories WHERE regexp_matches(lower(name), '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*wages[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$$')))),
j AS (
  SELECT h.user_id, h.half_start, h.payday, CAST(coalesce(any_value(e.expected), 0) AS DECIMAL(25,2)) AS expected,
         CAST(coalesce(sum(pay.amount), 0) AS DECIMAL(22,2)) AS received
  FROM h LEFT JOIN e ON e.user_id = h.user_id AND e.half_start = h.half_start
  LEFT JOIN pay ON pay.user_id = h.user_id AND pay.transaction_date >= h.payday
       AND pay.transaction_date < CASE WHEN day(h.payday) = 16 THEN last_day(h.payday) + 1 ELSE h.payday + 15 END
  GROUP BY ALL)
SELECT *, CAST(sum(expected - received) OVER (PARTITION BY user_id ORDER BY half_start) AS DECIMAL(36,2)) AS behind FROM j
