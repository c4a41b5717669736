-- Own expense category names, then the presets, per registered user.
WITH own AS (
  SELECT c.user_id, c.name, row_number() OVER (PARTITION BY c.user_id ORDER BY c.name, c.id) AS pos
  FROM categories c JOIN users u ON u.uid = c.user_id
  WHERE lower(c.type) = 'expense'),
cnt AS (SELECT u.uid AS user_id, count(o.name) AS n FROM users u LEFT JOIN own o ON o.user_id = u.uid GROUP BY u.uid),
p AS (SELECT name, row_number() OVER (ORDER BY ordinal) AS r FROM category_templates WHERE kind = 'preset')
SELECT user_id, CAST(pos AS INTEGER) AS position, name, 'own' AS source FROM own
UNION ALL
SELECT cnt.user_id, CAST(cnt.n + p.r AS INTEGER), p.name, 'preset' FROM cnt CROSS JOIN p
