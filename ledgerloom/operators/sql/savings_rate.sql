-- Savings rate per pay cycle, rounded half away from zero in exact integer arithmetic.
WITH s AS (${pay_cycle_savings}),
q AS (
  SELECT user_id, start_date, savings, income_amount,
         CAST(savings * 100 AS HUGEINT) * 1000000 AS num,
         CAST(income_amount * 100 AS HUGEINT) AS den
  FROM s),
r AS (
  SELECT user_id, start_date, savings,
         CASE WHEN income_amount > 0 THEN
           sign(num) * (abs(num) // den + CASE WHEN 2 * (abs(num) % den) >= den THEN 1 ELSE 0 END)
         ELSE 0 END AS rate_e4
  FROM q)
SELECT user_id, start_date,
       CAST(CAST(rate_e4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(38,4)) AS savings_rate,
       CASE WHEN savings >= 0 THEN 'saved' ELSE 'deficit' END AS status,
       CAST(least(abs(CAST(rate_e4 AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4))), 100) AS DECIMAL(38,4)) AS progress
FROM r
