-- The month's shifts with a known job, priced.
SELECT * FROM (${shift_pay})
WHERE shift_date BETWEEN CAST('${month}-01' AS DATE) AND last_day(CAST('${month}-01' AS DATE))
