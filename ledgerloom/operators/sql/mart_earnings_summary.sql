-- Hours and earnings per user, job and month over the whole shift history.
WITH s AS (
  SELECT s.*, j.name AS job_name, j.hourly_rate,
         CASE WHEN regexp_matches(s.clock_in, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')
              THEN CAST(substr(s.clock_in, 1, 2) AS INTEGER) * 60 + CAST(substr(s.clock_in, 4, 2) AS INTEGER) END AS im,
         CASE WHEN regexp_matches(s.clock_out, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')
              THEN CAST(substr(s.clock_out, 1, 2) AS INTEGER) * 60 + CAST(substr(s.clock_out, 4, 2) AS INTEGER) END AS om
  FROM shifts s JOIN jobs j ON j.id = s.job_id),
m AS (SELECT *, coalesce(CASE WHEN om - im < 0 THEN om - im + 1440 ELSE om - im END, 0) AS mins FROM s),
h AS (SELECT *, CAST(CAST((mins * 10 + 3) // 6 AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(4,2)) AS hours_worked FROM m)
SELECT user_id, job_id, CAST(date_trunc('month', shift_date) AS DATE) AS month_start, any_value(job_name) AS job_name,
       count(*) AS shifts, count(*) FILTER (WHERE clock_out IS NULL) AS open_shifts,
       count(DISTINCT shift_date) AS days_worked, CAST(sum(hours_worked) AS DECIMAL(14,2)) AS hours,
       CAST(sum(round(hours_worked * hourly_rate, 2)) AS DECIMAL(25,2)) AS earnings
FROM h GROUP BY user_id, job_id, month_start
