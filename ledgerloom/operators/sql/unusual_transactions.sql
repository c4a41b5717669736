-- Robust z-scores from exact medians per user and category (null category is one group).
WITH e AS (SELECT id, user_id, category_id, amount FROM ledger_entries WHERE type = 'expense'),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id ORDER BY amount) AS rn,
             count(*) OVER (PARTITION BY user_id, category_id) AS n FROM e),
m AS (SELECT user_id, category_id, any_value(n) AS n,
             (min(amount) FILTER (WHERE rn = (n + 1) // 2) + min(amount) FILTER (WHERE rn = n // 2 + 1)) * 0.5 AS m
      FROM r GROUP BY user_id, category_id),
d AS (SELECT e.user_id, e.category_id, abs(e.amount - m.m) AS dev
      FROM e JOIN m ON e.user_id = m.user_id AND e.category_id IS NOT DISTINCT FROM m.category_id WHERE m.n >= 5),
dr AS (SELECT *, row_number() OVER (PARTITION BY user_id, category_id ORDER BY dev) AS rn,
              count(*) OVER (PARTITION BY user_id, category_id) AS n FROM d),
mad AS (SELECT user_id, category_id,
               (min(dev) FILTER (WHERE rn = (n + 1) // 2) + min(dev) FILTER (WHERE rn = n // 2 + 1)) * 0.5 AS mad
        FROM dr GROUP BY user_id, category_id),
s AS (SELECT e.id, e.user_id, e.category_id, e.amount, CAST(m.m AS DOUBLE) AS median, CAST(mad.mad AS DOUBLE) AS mad,
             0.6745 * CAST(e.amount - m.m AS DOUBLE) / CAST(mad.mad AS DOUBLE) AS score
      FROM e JOIN m ON e.user_id = m.user_id AND e.category_id IS NOT DISTINCT FROM m.category_id
      JOIN mad ON e.user_id = mad.user_id AND e.category_id IS NOT DISTINCT FROM mad.category_id
      WHERE m.n >= 5 AND mad.mad <> 0)
SELECT * FROM s WHERE abs(score) > 3.5
