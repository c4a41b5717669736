-- Salary entries of the month not yet posted (same user, income, same description).
WITH s AS (${salary_entries})
SELECT dedupe_key, user_id, amount, description, transaction_date
FROM s
WHERE NOT EXISTS (SELECT 1 FROM ledger_entries l
                  WHERE l.user_id = s.user_id AND l.type = 'income' AND l.description = s.description)
