-- Each user's categories by name in code-point order, ties by id; optional type filter.
SELECT user_id, id, name, type, color, created_at,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY name, id) AS INTEGER) AS position
FROM categories
WHERE '${type_filter}' = 'None' OR lower(type) = lower('${type_filter}')
