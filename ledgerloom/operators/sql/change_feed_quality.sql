-- Daily records, redeliveries and operations of the change feed per source table.
WITH d AS (SELECT id, source_table, source_id, op, ts, payload IS NULL AS np, count(*) AS copies
           FROM change_log GROUP BY ALL)
SELECT source_table, CAST(ts AS DATE) AS day, CAST(sum(copies) AS BIGINT) AS records, count(*) AS distinct_changes,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE op = 'INSERT') AS inserts, count(*) FILTER (WHERE op = 'UPDATE') AS updates,
       count(*) FILTER (WHERE op = 'DELETE') AS deletes, count(DISTINCT source_id) AS keys,
       count(*) FILTER (WHERE op <> 'DELETE' AND np) AS missing_payload
FROM d GROUP BY ALL
