-- Each category mapped to the smallest id of its user, type and normalised name.
WITH n AS (SELECT *, lower(regexp_replace(name, '^[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\x{0C}\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$$', '', 'g')) AS normalized_name FROM categories)
SELECT id, user_id, normalized_name,
       min(id) OVER (PARTITION BY user_id, type, normalized_name) AS canonical_id,
       count(*) OVER (PARTITION BY user_id, type, normalized_name) AS group_size
FROM n
