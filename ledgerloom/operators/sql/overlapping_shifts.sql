-- Brute-force pairs of one user's closed shifts whose worked intervals overlap.
WITH m AS (
  SELECT id, user_id, job_id, shift_date,
         CASE WHEN regexp_matches(clock_in, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')
              THEN CAST(substr(clock_in, 1, 2) AS INTEGER) * 60 + CAST(substr(clock_in, 4, 2) AS INTEGER) END AS im,
         CASE WHEN regexp_matches(clock_out, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')
              THEN CAST(substr(clock_out, 1, 2) AS INTEGER) * 60 + CAST(substr(clock_out, 4, 2) AS INTEGER) END AS om
  FROM shifts),
b AS (
  SELECT id, user_id, job_id, (shift_date - DATE '1970-01-01') * 1440 + im AS st,
         CASE WHEN om - im < 0 THEN om - im + 1440 ELSE om - im END AS len
  FROM m)
SELECT a.id AS shift_id, c.id AS other_shift_id, a.user_id, a.job_id = c.job_id AS same_job,
       CAST(least(a.st + a.len, c.st + c.len) - greatest(a.st, c.st) AS INTEGER) AS overlap_minutes
FROM b a JOIN b c ON a.user_id = c.user_id AND a.id < c.id
 AND a.st < c.st + c.len AND c.st < a.st + a.len
WHERE a.len > 0 AND c.len > 0
