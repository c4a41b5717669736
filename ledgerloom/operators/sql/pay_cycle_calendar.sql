-- Latest four completed half-month cycles per user, months stepped from the
-- first entry by repeated one-month additions up to midnight of as_of.
WITH anchors AS (
  SELECT u.uid AS user_id,
         coalesce(min(l.created_at), CAST(DATE '${as_of}' AS TIMESTAMP)) AS anchor
  FROM users u LEFT JOIN ledger_entries l
    ON l.user_id = u.uid AND l.created_at < DATE '${as_of}' + INTERVAL 1 DAY
  GROUP BY u.uid),
steps AS (
  SELECT user_id, CAST(date_trunc('month', s.step) AS DATE) AS m
  FROM anchors,
       LATERAL (SELECT unnest(generate_series(anchor, CAST(DATE '${as_of}' AS TIMESTAMP),
                                              INTERVAL 1 MONTH)) AS step) s),
cycles AS (
  SELECT user_id, m AS start_date, CAST(m + INTERVAL 14 DAY AS DATE) AS end_date, 1 AS cycle_num FROM steps
  UNION ALL
  SELECT user_id, CAST(m + INTERVAL 15 DAY AS DATE), CAST(last_day(m) AS DATE), 2 FROM steps),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date DESC) AS back
  FROM cycles WHERE end_date <= DATE '${as_of}')
SELECT user_id, start_date, end_date, strftime(start_date, '%Y-%m') AS year_month,
       CAST(cycle_num AS INTEGER) AS cycle_num,
       strftime(start_date, '%b %d') || ' - ' || strftime(end_date, '%b %d') AS cycle_label,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY start_date) AS INTEGER) AS position
FROM kept WHERE back <= 4
