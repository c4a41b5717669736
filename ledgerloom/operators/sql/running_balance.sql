-- Each entry with the user's cumulative net balance after it.
SELECT id, user_id, created_at,
       CAST(CASE WHEN type = 'income' THEN amount WHEN type = 'expense' THEN -amount END AS DECIMAL(13,2)) AS signed_amount,
       CAST(sum(CASE WHEN type = 'income' THEN amount WHEN type = 'expense' THEN -amount END)
            OVER (PARTITION BY user_id ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(23,2)) AS balance_after,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS entry_number
FROM ledger_entries WHERE created_at IS NOT NULL
