-- Entries whose category is unknown, foreign or of the other type.
WITH j AS (SELECT l.id, l.user_id, l.category_id, l.type, c.id AS cid, c.user_id AS owner, c.type AS ctype
           FROM ledger_entries l LEFT JOIN categories c ON c.id = l.category_id
           WHERE l.category_id IS NOT NULL)
SELECT id, 'unknown_category' AS issue, user_id, category_id, owner AS category_owner FROM j WHERE cid IS NULL
UNION ALL SELECT id, 'foreign_owner', user_id, category_id, owner FROM j WHERE cid IS NOT NULL AND owner <> user_id
UNION ALL SELECT id, 'type_mismatch', user_id, category_id, owner FROM j WHERE cid IS NOT NULL AND ctype <> type
