-- The month's priced shifts, latest first per user.
SELECT id, user_id, job_id, job_name, hourly_rate, shift_date, clock_in, clock_out, created_at, updated_at,
       hours_worked, expected_earnings,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY shift_date DESC, clock_in DESC, id DESC) AS INTEGER) AS position
FROM (${month_shift_pay})
