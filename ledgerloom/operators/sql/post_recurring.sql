-- Per active recurring row with a readable cadence: occurrences due, posted now, skipped, next due date.
WITH occ AS (${expand_recurring}),
st AS (
  SELECT id, next_due_date,
         CASE lower(regexp_replace(cadence, '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$$', '', 'g'))
           WHEN 'weekly' THEN 7 WHEN 'biweekly' THEN 14 WHEN 'fortnightly' THEN 14 ELSE 0 END AS sd,
         CASE lower(regexp_replace(cadence, '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$$', '', 'g'))
           WHEN 'monthly' THEN 1 WHEN 'quarterly' THEN 3 WHEN 'yearly' THEN 12 ELSE 0 END AS sm
  FROM recurring_txns WHERE active),
flag AS (
  SELECT o.id, EXISTS (SELECT 1 FROM ledger_entries l
                       WHERE l.user_id = o.user_id AND l.type = o.type AND l.amount = o.amount
                         AND l.transaction_date = o.due_date AND l.description IS NOT DISTINCT FROM o.description) AS done
  FROM occ o),
c AS (SELECT id, count(*) AS due, count(*) FILTER (WHERE NOT done) AS posted FROM flag GROUP BY id)
SELECT st.id, CAST(coalesce(c.due, 0) AS INTEGER) AS due, CAST(coalesce(c.posted, 0) AS INTEGER) AS posted,
       CAST(coalesce(c.due, 0) - coalesce(c.posted, 0) AS INTEGER) AS skipped,
       CASE WHEN coalesce(c.due, 0) = 0 THEN st.next_due_date
            WHEN st.sd > 0 THEN st.next_due_date + CAST(c.due * st.sd AS INTEGER)
            ELSE CAST(st.next_due_date + to_months(CAST(c.due * st.sm AS INTEGER)) AS DATE) END AS next_due_date
FROM st LEFT JOIN c ON c.id = st.id
WHERE st.sd > 0 OR st.sm > 0
