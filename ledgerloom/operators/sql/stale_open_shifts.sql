-- Open shifts dated by as_of, their age and the open count of their job.
WITH o AS (SELECT * FROM shifts WHERE clock_out IS NULL),
c AS (SELECT job_id, count(*) AS n FROM o GROUP BY job_id)
SELECT o.id, o.user_id, o.job_id, o.shift_date, CAST(DATE '${as_of}' - o.shift_date AS INTEGER) AS open_days,
       c.n AS open_on_job, (DATE '${as_of}' - o.shift_date) >= ${stale_days} AS stale
FROM o JOIN c ON c.job_id = o.job_id
WHERE o.shift_date <= DATE '${as_of}'
