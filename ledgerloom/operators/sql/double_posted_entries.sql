-- Entries repeating the previous identical entry within the gap; runs point at their first entry.
WITH e AS (SELECT *, epoch_us(created_at) AS us FROM ledger_entries WHERE created_at IS NOT NULL),
m AS (SELECT *, coalesce(us - lag(us) OVER (PARTITION BY user_id, type, amount, category_id, description, transaction_date
                                            ORDER BY created_at, id) <= ${gap_seconds} * 1000000, false) AS rep FROM e),
r AS (SELECT *, sum(CASE WHEN rep THEN 0 ELSE 1 END) OVER (PARTITION BY user_id, type, amount, category_id, description, transaction_date
                                                          ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS run FROM m),
o AS (SELECT *, first_value(id) OVER w AS oid, first_value(us) OVER w AS ous FROM r
      WINDOW w AS (PARTITION BY user_id, type, amount, category_id, description, transaction_date, run ORDER BY created_at, id))
SELECT id, oid AS original_id, user_id, amount, CAST(floor((us - ous) / 1000000) AS BIGINT) AS seconds_after
FROM o WHERE rep
