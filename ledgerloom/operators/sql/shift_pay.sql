-- Shifts with a known job: hours from whole minutes (past midnight adds a day,
-- open or unreadable gives 0) rounded to hundredths, then pay.
SELECT id, user_id, job_id, job_name, hourly_rate, shift_date, clock_in, clock_out, created_at, updated_at,
       hours_worked,
       hours_worked * hourly_rate AS pay,
       CAST(round(hours_worked * hourly_rate, 2) AS DECIMAL(15,2)) AS expected_earnings
FROM (
  SELECT *, CAST(CAST((mins * 10 + 3) // 6 AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(4,2)) AS hours_worked
  FROM (
    SELECT *, coalesce(CASE WHEN om - im < 0 THEN om - im + 1440 ELSE om - im END, 0) AS mins
    FROM (
      SELECT s.*, j.name AS job_name, j.hourly_rate,
             CASE WHEN regexp_matches(s.clock_in, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')
                  THEN CAST(substr(s.clock_in, 1, 2) AS INTEGER) * 60 + CAST(substr(s.clock_in, 4, 2) AS INTEGER) END AS im,
             CASE WHEN regexp_matches(s.clock_out, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')
                  THEN CAST(substr(s.clock_out, 1, 2) AS INTEGER) * 60 + CAST(substr(s.clock_out, 4, 2) AS INTEGER) END AS om
      FROM shifts s JOIN jobs j ON j.id = s.job_id)))
