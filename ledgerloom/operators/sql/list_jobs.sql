-- Each user's jobs, newest first.
SELECT user_id, id, name, hourly_rate, is_active, created_at,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position
FROM jobs
