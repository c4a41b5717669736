-- Income, expenses and savings in each cycle of the pay-cycle calendar.
WITH cal AS (${pay_cycle_calendar})
SELECT cal.user_id, cal.start_date, cal.cycle_label,
       CAST(coalesce(sum(CASE WHEN l.type = 'income' THEN l.amount END), 0) AS DECIMAL(22,2)) AS income_amount,
       CAST(coalesce(sum(CASE WHEN l.type = 'expense' THEN l.amount END), 0) AS DECIMAL(22,2)) AS expenses,
       CAST(coalesce(sum(CASE WHEN l.type = 'income' THEN l.amount END), 0)
            - coalesce(sum(CASE WHEN l.type = 'expense' THEN l.amount END), 0) AS DECIMAL(23,2)) AS savings,
       cal.position
FROM cal LEFT JOIN ledger_entries l
  ON l.user_id = cal.user_id AND CAST(l.created_at AS DATE) BETWEEN cal.start_date AND cal.end_date
GROUP BY cal.user_id, cal.start_date, cal.cycle_label, cal.position
