-- Shifts with readable clock times: minutes, overnight flag, priced hours.
WITH s AS (
  SELECT s.*, j.hourly_rate, j.id IS NOT NULL AS job_found,
         CASE WHEN regexp_matches(clock_in, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')
              THEN CAST(substr(clock_in, 1, 2) AS INTEGER) * 60 + CAST(substr(clock_in, 4, 2) AS INTEGER) END AS im,
         CASE WHEN regexp_matches(clock_out, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')
              THEN CAST(substr(clock_out, 1, 2) AS INTEGER) * 60 + CAST(substr(clock_out, 4, 2) AS INTEGER) END AS om
  FROM shifts s LEFT JOIN jobs j ON j.id = s.job_id),
m AS (
  SELECT *, coalesce(CASE WHEN om - im < 0 THEN om - im + 1440 ELSE om - im END, 0) AS mins
  FROM s WHERE im IS NOT NULL AND (clock_out IS NULL OR om IS NOT NULL)),
h AS (SELECT *, CAST(CAST((mins * 10 + 3) // 6 AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(4,2)) AS hours_worked FROM m)
SELECT id, user_id, job_id, shift_date, im AS in_minute, om AS out_minute, clock_out IS NULL AS is_open,
       om < im AS overnight, CAST(mins AS INTEGER) AS minutes, hours_worked, job_found, hourly_rate,
       CAST(round(hours_worked * hourly_rate, 2) AS DECIMAL(15,2)) AS earnings
FROM h
