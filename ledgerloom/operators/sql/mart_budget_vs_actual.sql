-- Every budget against its calendar month's expenses, month text normalised.
WITH b AS (
  SELECT *, CASE WHEN regexp_matches(month, '^[0-9]{4}-(0?[1-9]|1[0-2])$$')
                 THEN make_date(CAST(split_part(month, '-', 1) AS INTEGER), CAST(split_part(month, '-', 2) AS INTEGER), 1) END AS month_start
  FROM budgets),
s AS (
  SELECT user_id, category_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start, sum(amount) AS spent
  FROM ledger_entries WHERE type = 'expense' AND created_at IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL),
j AS (
  SELECT b.*, CAST(coalesce(s.spent, 0) AS DECIMAL(22,2)) AS actual,
         CAST(coalesce(s.spent, 0) * 100 AS HUGEINT) * 10000 AS num, CAST(b.amount * 100 AS HUGEINT) AS den
  FROM b LEFT JOIN s ON s.user_id = b.user_id AND s.category_id = b.category_id AND s.month_start = b.month_start)
SELECT id, user_id, category_id, month, month_start, month_start IS NOT NULL AS valid_month, amount AS target,
       actual, CAST(amount - actual AS DECIMAL(23,2)) AS variance,
       CASE WHEN den <> 0 THEN
         CAST(CAST(sign(num) * sign(den) * (abs(num) // abs(den)
              + CASE WHEN 2 * (abs(num) % abs(den)) >= abs(den) THEN 1 ELSE 0 END) AS DECIMAL(38,0))
              * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS used_pct
FROM j
