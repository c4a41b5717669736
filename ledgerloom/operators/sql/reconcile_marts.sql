-- Cash-flow mart against sums taken straight from the ledger.
WITH mart AS (SELECT * FROM (${mart_cashflow}) WHERE entries > 0),
src AS (
  SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
         CAST(sum(CASE WHEN type = 'income' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS income,
         CAST(sum(CASE WHEN type = 'expense' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS expenses, count(*) AS entries
  FROM ledger_entries WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.user_id, m.user_id) AS user_id, coalesce(s.month_start, m.month_start) AS month_start,
       s.income AS source_income, s.expenses AS source_expenses, s.entries AS source_entries,
       m.income AS mart_income, m.expenses AS mart_expenses, m.entries AS mart_entries,
       coalesce(s.entries IS NOT NULL AND m.entries IS NOT NULL AND s.income = m.income
                AND s.expenses = m.expenses AND s.entries = m.entries, false) AS matched
FROM src s FULL OUTER JOIN mart m ON m.user_id = s.user_id AND m.month_start = s.month_start
