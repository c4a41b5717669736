-- Per job, its latest shift of the month that is still open.
SELECT job_id, user_id, id AS shift_id, shift_date, clock_in
FROM (${month_shift_pay})
WHERE clock_out IS NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY shift_date DESC, clock_in DESC, id DESC) = 1
