-- Three day buckets of unrounded pay and the two payouts, rounded once each.
WITH p AS (${month_shift_pay}),
b AS (
  SELECT user_id,
         sum(CASE WHEN day(shift_date) <= 7 THEN pay ELSE 0 END) AS b1,
         sum(CASE WHEN day(shift_date) BETWEEN 8 AND 15 THEN pay ELSE 0 END) AS b2,
         sum(CASE WHEN day(shift_date) >= 16 THEN pay ELSE 0 END) AS b3
  FROM p GROUP BY user_id)
SELECT u.uid AS user_id,
       CAST(year(CAST('${month}-01' AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST('${month}-01' AS DATE)) AS INTEGER) AS month,
       CAST(day(last_day(CAST('${month}-01' AS DATE))) AS INTEGER) AS days_in_month,
       CAST(round(coalesce(b1, 0), 2) AS DECIMAL(25,2)) AS days_1_to_7,
       CAST(round(coalesce(b2, 0), 2) AS DECIMAL(25,2)) AS days_8_to_15,
       CAST(round(coalesce(b3, 0), 2) AS DECIMAL(25,2)) AS days_16_to_end,
       CAST(round(coalesce(b1, 0) + coalesce(b2, 0), 2) AS DECIMAL(25,2)) AS payout_on_16th,
       CAST(round(coalesce(b3, 0), 2) AS DECIMAL(25,2)) AS payout_on_1st_next_month
FROM users u LEFT JOIN b ON b.user_id = u.uid
