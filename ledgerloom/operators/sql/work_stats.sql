-- Hours and days over the current half-month (or the whole past month) and the month's shift count.
WITH p AS (${month_shift_pay}),
bounds AS (
  SELECT CASE WHEN date_trunc('month', DATE '${as_of}') = CAST('${month}-01' AS DATE)
              THEN CASE WHEN day(DATE '${as_of}') <= 15 THEN CAST('${month}-01' AS DATE)
                        ELSE CAST('${month}-01' AS DATE) + INTERVAL 15 DAY END
              ELSE CAST('${month}-01' AS DATE) END AS lo,
         CASE WHEN date_trunc('month', DATE '${as_of}') = CAST('${month}-01' AS DATE)
                   AND day(DATE '${as_of}') <= 15
              THEN CAST('${month}-01' AS DATE) + INTERVAL 14 DAY
              ELSE last_day(CAST('${month}-01' AS DATE)) END AS hi),
s AS (
  SELECT p.user_id,
         sum(hours_worked) FILTER (WHERE shift_date BETWEEN lo AND hi) AS total_hours,
         count(DISTINCT shift_date) FILTER (WHERE shift_date BETWEEN lo AND hi) AS days_worked,
         count(*) AS shift_count
  FROM p, bounds GROUP BY p.user_id)
SELECT u.uid AS user_id,
       CAST(coalesce(total_hours, 0) AS DECIMAL(14,2)) AS total_hours,
       coalesce(days_worked, 0) AS days_worked,
       CASE WHEN coalesce(days_worked, 0) > 0 THEN CAST(total_hours AS DOUBLE) / days_worked ELSE 0.0 END AS hours_per_day,
       coalesce(shift_count, 0) AS shift_count
FROM users u LEFT JOIN s ON s.user_id = u.uid
