-- Budgets over their limit or at near_ratio of it; used_pct rounded half away from zero exactly.
WITH b AS (${budget_vs_actual}),
s AS (
  SELECT *, CASE WHEN current > target THEN 'over'
                 WHEN target > 0 AND current >= CAST('${near_ratio}' AS DECIMAL(10,4)) * target THEN 'near' END AS status,
         CAST(current * 100 AS HUGEINT) * 10000 AS num, CAST(target * 100 AS HUGEINT) AS den
  FROM b)
SELECT id, user_id, month, category_name, target, current,
       CASE WHEN den <> 0 THEN
         CAST(CAST(sign(num) * sign(den) * (abs(num) // abs(den)
              + CASE WHEN 2 * (abs(num) % abs(den)) >= abs(den) THEN 1 ELSE 0 END) AS DECIMAL(38,0))
              * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,2)) END AS used_pct,
       status
FROM s WHERE status IS NOT NULL
