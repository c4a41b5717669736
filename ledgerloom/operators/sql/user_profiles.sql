-- Profile of every account id seen on the request feed.
WITH ids AS (SELECT DISTINCT user_id AS uid FROM api_requests WHERE user_id IS NOT NULL)
SELECT ids.uid, u.uid IS NOT NULL AS found, u.email, u.display_name, u.created_at,
       CASE WHEN u.uid IS NULL THEN NULL
            WHEN length(u.display_name) > 0 THEN u.display_name
            WHEN length(u.email) > 0 THEN u.email
            ELSE 'User' END AS shown_name
FROM ids LEFT JOIN users u ON u.uid = ids.uid
