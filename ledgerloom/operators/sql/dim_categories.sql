-- Category dimension: normalised name, canonical id, default flag and usage.
WITH m AS (${category_merge_map}),
d AS (SELECT DISTINCT name, type FROM category_templates WHERE kind = 'default'),
u AS (SELECT category_id, count(*) AS entries, min(created_at) AS first_used, max(created_at) AS last_used
      FROM ledger_entries WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT c.id, c.user_id, c.name, c.type, c.color, m.normalized_name, m.canonical_id,
       d.name IS NOT NULL AS is_default, coalesce(u.entries, 0) AS entries, u.first_used, u.last_used
FROM categories c
JOIN m ON m.id = c.id
LEFT JOIN d ON d.name = c.name AND d.type = c.type
LEFT JOIN u ON u.category_id = c.id
