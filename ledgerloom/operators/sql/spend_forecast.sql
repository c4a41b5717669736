-- Straight-line fit over the six monthly expense totals before the target month.
WITH m AS (
  SELECT user_id, category_id,
         CAST(datediff('month', CAST('${target_month}-01' AS DATE) - INTERVAL 6 MONTH, date_trunc('month', created_at)) AS INTEGER) AS x,
         sum(amount) AS y
  FROM ledger_entries
  WHERE type = 'expense' AND category_id IS NOT NULL
    AND created_at >= CAST('${target_month}-01' AS DATE) - INTERVAL 6 MONTH
    AND created_at < CAST('${target_month}-01' AS DATE)
  GROUP BY ALL),
f AS (
  SELECT user_id, category_id, CAST(sum((x - 2.5) * y) AS DOUBLE) / 17.5 AS slope,
         CAST(sum(y) AS DOUBLE) AS sy, CAST(count(*) AS INTEGER) AS months_with_spend
  FROM m GROUP BY ALL)
SELECT user_id, category_id, slope, sy / 6.0 - slope * 2.5 AS intercept,
       greatest(0.0, (sy / 6.0 - slope * 2.5) + slope * 6.0) AS forecast, months_with_spend
FROM f
