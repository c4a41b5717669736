-- Brute force: try every step count up to the day span, keep occurrences on or before as_of.
WITH r AS (
  SELECT *, lower(regexp_replace(cadence, '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$$', '', 'g')) AS c
  FROM recurring_txns WHERE active),
s AS (
  SELECT *, CASE c WHEN 'weekly' THEN 7 WHEN 'biweekly' THEN 14 WHEN 'fortnightly' THEN 14 ELSE 0 END AS sd,
            CASE c WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'yearly' THEN 12 ELSE 0 END AS sm
  FROM r WHERE c IN ('weekly', 'biweekly', 'fortnightly', 'monthly', 'quarterly', 'yearly')),
o AS (
  SELECT s.*, k FROM s, LATERAL (SELECT unnest(range(0, greatest(DATE '${as_of}' - next_due_date, -1) + 1)) AS k) t),
d AS (
  SELECT *, CASE WHEN sd > 0 THEN next_due_date + CAST(k * sd AS INTEGER)
                 ELSE CAST(next_due_date + to_months(CAST(k * sm AS INTEGER)) AS DATE) END AS due_date
  FROM o)
SELECT id, due_date, CAST(k AS INTEGER) AS k, user_id, category_id, amount, type, description
FROM d WHERE due_date <= DATE '${as_of}'
