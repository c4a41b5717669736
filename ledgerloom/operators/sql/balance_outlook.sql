-- Brute force: the balance of every user on every day from as_of through the 31 days after it.
WITH r AS (
  SELECT *, lower(regexp_replace(cadence, '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$$', '', 'g')) AS c
  FROM recurring_txns WHERE active),
s AS (
  SELECT *, CASE c WHEN 'weekly' THEN 7 WHEN 'biweekly' THEN 14 WHEN 'fortnightly' THEN 14 ELSE 0 END AS sd,
            CASE c WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'yearly' THEN 12 ELSE 0 END AS sm
  FROM r WHERE c IN ('weekly', 'biweekly', 'fortnightly', 'monthly', 'quarterly', 'yearly')),
o AS (
  SELECT s.*, k FROM s, LATERAL (SELECT unnest(range(0, greatest(DATE '${as_of}' + 31 - next_due_date, -1) + 1)) AS k) t),
d AS (
  SELECT *, CASE WHEN sd > 0 THEN next_due_date + CAST(k * sd AS INTEGER)
                 ELSE CAST(next_due_date + to_months(CAST(k * sm AS INTEGER)) AS DATE) END AS due_date
  FROM o),
p AS (
  SELECT user_id, CASE WHEN day(shift_date) <= 15 THEN CAST(date_trunc('month', shift_date) AS DATE) + 15
                       ELSE last_day(shift_date) + 1 END AS payday, CAST(round(sum(pay), 2) AS DECIMAL(25,2)) AS pay
  FROM (${shift_pay}) WHERE shift_date <= DATE '${as_of}' GROUP BY ALL),
e AS (
  SELECT user_id, due_date AS a_day, CASE WHEN type = 'income' THEN amount ELSE 0 END AS inc,
         CASE WHEN type = 'expense' THEN amount ELSE 0 END AS exp, 0 AS pay FROM d
  UNION ALL SELECT user_id, payday, 0, 0, pay FROM p),
days AS (
  SELECT uid AS user_id, DATE '${as_of}' + CAST(n AS INTEGER) AS a_day FROM users, range(0, 32) t(n)),
moves AS (
  SELECT days.user_id, days.a_day, coalesce(sum(inc), 0) AS inc, coalesce(sum(exp), 0) AS exp, coalesce(sum(pay), 0) AS pay
  FROM days LEFT JOIN e ON e.user_id = days.user_id AND e.a_day = days.a_day AND e.a_day > DATE '${as_of}' GROUP BY ALL),
opened AS (
  SELECT user_id, sum(CASE type WHEN 'income' THEN amount WHEN 'expense' THEN -amount ELSE 0 END) AS opening
  FROM ledger_entries WHERE CAST(created_at AS DATE) <= DATE '${as_of}' GROUP BY user_id),
b AS (
  SELECT moves.*, coalesce(opening, 0) AS opening,
         coalesce(opening, 0) + sum(inc - exp + pay) OVER (PARTITION BY moves.user_id ORDER BY a_day) AS balance
  FROM moves LEFT JOIN opened ON opened.user_id = moves.user_id)
SELECT user_id, CAST(any_value(opening) AS DECIMAL(23,2)) AS opening, CAST(sum(inc) AS DECIMAL(22,2)) AS recurring_income,
       CAST(sum(exp) AS DECIMAL(22,2)) AS recurring_expenses, CAST(sum(pay) AS DECIMAL(25,2)) AS expected_pay,
       CAST(max_by(balance, a_day) AS DECIMAL(28,2)) AS closing, CAST(min(balance) AS DECIMAL(28,2)) AS lowest,
       arg_min(a_day, {'balance': balance, 'a_day': a_day}) AS lowest_on,
       min(a_day) FILTER (WHERE balance < 0) AS short_on
FROM b GROUP BY user_id
