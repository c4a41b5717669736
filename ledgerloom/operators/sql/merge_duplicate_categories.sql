-- Categories left after merging duplicates, with what points to each of them.
WITH n AS (SELECT *, lower(regexp_replace(name, '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$$', '', 'g')) AS normalized_name FROM categories),
m AS (SELECT id, user_id, name, type, min(id) OVER g AS canonical_id, count(*) OVER g AS size
      FROM n WINDOW g AS (PARTITION BY user_id, type, normalized_name)),
moved AS (SELECT DISTINCT id, canonical_id FROM m),
e AS (SELECT canonical_id, count(*) AS entries FROM ledger_entries l JOIN moved ON l.category_id = moved.id GROUP BY ALL),
r AS (SELECT canonical_id, count(*) AS recurring FROM recurring_txns t JOIN moved ON t.category_id = moved.id GROUP BY ALL),
one AS (SELECT canonical_id, b.user_id, month, arg_max(amount, b.id) AS amount
        FROM budgets b JOIN moved ON b.category_id = moved.id GROUP BY ALL),
b AS (SELECT canonical_id, count(*) AS budgets, sum(amount) AS total FROM one GROUP BY ALL)
SELECT m.id, m.user_id, m.name, m.type, size - 1 AS absorbed, coalesce(entries, 0) AS entries, coalesce(recurring, 0) AS recurring,
       coalesce(budgets, 0) AS budgets, CAST(coalesce(total, 0) AS DECIMAL(22, 2)) AS budget_total
FROM m LEFT JOIN e ON e.canonical_id = m.id LEFT JOIN r ON r.canonical_id = m.id LEFT JOIN b ON b.canonical_id = m.id
WHERE m.id = m.canonical_id
