-- Display fields of each user's newest entries at the moment 'now'.
WITH r AS (${recent_transactions}),
a AS (
  SELECT *, CAST(floor(epoch_us(TIMESTAMP '${now}' - coalesce(created_at, CAST(transaction_date AS TIMESTAMP))) / 1000000.0) AS BIGINT) AS s
  FROM r)
SELECT user_id, id,
       CASE WHEN length(description) > 0 THEN description
            WHEN type = 'income' THEN 'Income'
            WHEN length(category_name) > 0 THEN category_name
            ELSE 'Expense' END AS title,
       CASE WHEN length(category_name) > 0 THEN category_name
            WHEN type = 'income' THEN 'Income' ELSE 'Expense' END AS label,
       CASE WHEN type = 'income' THEN '+' ELSE '' END || CAST(amount AS VARCHAR) AS amount_text,
       CASE WHEN s < 60 THEN s || ' sec ago'
            WHEN s < 3600 THEN (s // 60) || ' min ago'
            WHEN s < 86400 THEN (s // 3600) || ' hours ago'
            WHEN s // 86400 = 1 THEN '1 day ago'
            ELSE (s // 86400) || ' days ago' END AS age,
       position
FROM a
