-- Per user and readable budget month: budgets met and exceeded, unspent and overspent totals.
WITH m AS (SELECT * FROM (${mart_budget_vs_actual}) WHERE valid_month)
SELECT user_id, month_start, count(*) AS budgets,
       CAST(count(*) FILTER (WHERE actual <= target) AS BIGINT) AS met,
       CAST(count(*) FILTER (WHERE actual > target) AS BIGINT) AS exceeded,
       CAST(sum(greatest(target - actual, 0)) AS DECIMAL(23,2)) AS unspent,
       CAST(sum(greatest(actual - target, 0)) AS DECIMAL(23,2)) AS overspent
FROM m GROUP BY user_id, month_start
