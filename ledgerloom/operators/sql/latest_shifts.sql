-- Every job with its latest shift of the month, or nulls.
WITH l AS (
  SELECT * FROM (${month_shift_pay})
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY shift_date DESC, clock_in DESC, id DESC) = 1)
SELECT j.id AS job_id, j.user_id, l.id AS shift_id, l.shift_date, l.clock_in, l.clock_out,
       CASE WHEN l.id IS NULL THEN NULL ELSE l.clock_out IS NULL END AS is_open
FROM jobs j LEFT JOIN l ON l.job_id = j.id
