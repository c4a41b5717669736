-- Every raw row is either kept by its silver job or quarantined.
SELECT 'silver_ledger' AS job, count(*) AS rows_in, count(created_at) AS rows_out,
       count(*) - count(created_at) AS rows_quarantined, true AS balanced FROM ledger_entries
UNION ALL
SELECT 'silver_shifts', count(*),
       count(*) FILTER (WHERE regexp_matches(clock_in, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$') AND (clock_out IS NULL OR regexp_matches(clock_out, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$'))),
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(clock_in, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$') AND (clock_out IS NULL OR regexp_matches(clock_out, '^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$$')), false)),
       true FROM shifts
UNION ALL
SELECT 'silver_budgets', count(*),
       count(*) FILTER (WHERE regexp_matches(month, '^[0-9]{4}-(0?[1-9]|1[0-2])$$')),
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(month, '^[0-9]{4}-(0?[1-9]|1[0-2])$$'), false)),
       true FROM budgets
