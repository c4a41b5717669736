-- Runs of months over budget: a run starts where the month before it isn't over.
WITH m AS (
  SELECT user_id, category_id, month_start, max_by(actual - target, id) AS over
  FROM (${mart_budget_vs_actual}) WHERE valid_month GROUP BY ALL),
o AS (SELECT * FROM m WHERE over > 0),
s AS (
  SELECT o.*, (SELECT max(a.month_start) FROM o a
               WHERE a.user_id = o.user_id AND a.category_id = o.category_id AND a.month_start <= o.month_start
                 AND NOT EXISTS (FROM o b WHERE b.user_id = a.user_id AND b.category_id = a.category_id
                                 AND b.month_start = a.month_start - INTERVAL 1 MONTH)) AS first_month
  FROM o)
SELECT user_id, category_id, first_month, max(month_start) AS last_month, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(over) AS DECIMAL(33,2)) AS overspent, arg_min(month_start, {'a': -over, 'b': month_start}) AS worst_month,
       NOT EXISTS (FROM m WHERE m.user_id = s.user_id AND m.category_id = s.category_id AND m.month_start > max(s.month_start)) AS ongoing
FROM s GROUP BY user_id, category_id, first_month
