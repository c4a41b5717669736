-- Row counts of each table before and after deleting users without a creation time,
-- non-canonical duplicate categories and inactive jobs, with the schema's cascades.
WITH gu AS (SELECT uid FROM users WHERE created_at IS NULL),
mm AS (${category_merge_map}),
gc AS (SELECT id FROM mm WHERE id <> canonical_id
       UNION SELECT id FROM categories WHERE user_id IN (SELECT uid FROM gu)),
gj AS (SELECT id FROM jobs WHERE NOT is_active
       UNION SELECT id FROM jobs WHERE user_id IN (SELECT uid FROM gu)),
t AS (
  SELECT 'users' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE uid IN (SELECT uid FROM gu)) AS rows_deleted, 0 AS rows_nulled FROM users
  UNION ALL
  SELECT 'categories', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM gc)), 0 FROM categories
  UNION ALL
  SELECT 'ledger_entries', count(*), count(*) FILTER (WHERE user_id IN (SELECT uid FROM gu)),
         count(*) FILTER (WHERE user_id NOT IN (SELECT uid FROM gu) AND category_id IN (SELECT id FROM gc))
  FROM ledger_entries
  UNION ALL
  SELECT 'budgets', count(*), count(*) FILTER (WHERE user_id IN (SELECT uid FROM gu) OR category_id IN (SELECT id FROM gc)), 0
  FROM budgets
  UNION ALL
  SELECT 'jobs', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM gj)), 0 FROM jobs
  UNION ALL
  SELECT 'shifts', count(*), count(*) FILTER (WHERE user_id IN (SELECT uid FROM gu) OR job_id IN (SELECT id FROM gj)), 0
  FROM shifts)
SELECT table_name, rows_before, rows_deleted, CAST(rows_nulled AS BIGINT) AS rows_nulled,
       rows_before - rows_deleted AS rows_after
FROM t
