-- The prepay debit table after 2025-06.
-- after: discounted_lines
,
gs AS (
  SELECT k AS group_name, CAST(sum(applied) AS DECIMAL(21,2)) AS spent FROM pp_a GROUP BY k HAVING sum(applied) > 0
), inmonth AS (
  SELECT DISTINCT group_name FROM prepay_debits WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) = DATE '2025-06-01'
)
SELECT d.line_no, d.month, d.group_name,
  CAST(CASE WHEN gs.group_name IS NOT NULL AND CAST(try_strptime(d.month, '%Y-%m') AS DATE) = DATE '2025-06-01' THEN gs.spent ELSE d.debit END AS DECIMAL(21,2)) AS debit
FROM prepay_debits d LEFT JOIN gs ON d.group_name = gs.group_name
UNION ALL
SELECT (SELECT coalesce(max(line_no), 0) FROM prepay_debits) + row_number() OVER (ORDER BY gs.group_name), '2025-06', gs.group_name, gs.spent
FROM gs WHERE gs.group_name NOT IN (SELECT group_name FROM inmonth)
