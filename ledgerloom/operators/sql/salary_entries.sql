-- Positive payouts as uncategorised income entries labelled with the payout's month.
WITH p AS (${payout_estimate}),
h AS (
  SELECT user_id, 1 AS half, payout_on_16th AS amount,
         'Salary received — ' || strftime(CAST('${month}-01' AS DATE), '%b') || ' 1–15 '
           || year(CAST('${month}-01' AS DATE)) AS description FROM p
  UNION ALL
  SELECT user_id, 2, payout_on_1st_next_month,
         'Salary received — ' || strftime(CAST('${month}-01' AS DATE), '%b') || ' 16–'
           || day(last_day(CAST('${month}-01' AS DATE))) || ' ' || year(CAST('${month}-01' AS DATE)) FROM p)
SELECT user_id || '|' || '${month}' || '|' || half AS dedupe_key, user_id, CAST(half AS INTEGER) AS half,
       amount, 'income' AS type, CAST(NULL AS BIGINT) AS category_id, DATE '${as_of}' AS transaction_date, description
FROM h WHERE amount > 0
