-- Budgets whose month text reads as yyyy-M or yyyy-MM, with duplicate keys flagged.
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(month, '^[0-9]{4}-(0?[1-9]|1[0-2])$$')
                 THEN make_date(CAST(split_part(month, '-', 1) AS INTEGER), CAST(split_part(month, '-', 2) AS INTEGER), 1) END AS month_start
  FROM budgets)
SELECT id, user_id, category_id, amount, month_start, month AS month_text,
       count(*) OVER (PARTITION BY user_id, category_id, month_start) > 1 AS duplicate_key
FROM p WHERE month_start IS NOT NULL
