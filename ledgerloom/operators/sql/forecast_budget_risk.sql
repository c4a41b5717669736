-- Budgets of the target month against the spending forecast.
WITH f AS (${spend_forecast})
SELECT b.id, b.user_id, b.category_id, CAST(b.amount AS DOUBLE) AS target, coalesce(f.forecast, 0.0) AS forecast,
       CAST(b.amount AS DOUBLE) - coalesce(f.forecast, 0.0) AS headroom,
       coalesce(f.forecast, 0.0) > CAST(b.amount AS DOUBLE) AS at_risk
FROM budgets b LEFT JOIN f ON f.user_id = b.user_id AND f.category_id = b.category_id
WHERE b.month = '${target_month}'
