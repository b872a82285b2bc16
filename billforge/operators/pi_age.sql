-- Months since first invoice of every named PI of 2025-06.
-- after: discounted_lines
SELECT p.pi, l.first_invoice_month,
  CAST(CASE WHEN l.pi IS NULL THEN 0 ELSE (2025 * 12 + 6) - (year(try_strptime(l.first_invoice_month, '%Y-%m')) * 12
    + month(try_strptime(l.first_invoice_month, '%Y-%m'))) END AS INTEGER) AS age
FROM (SELECT DISTINCT pi FROM res WHERE pi IS NOT NULL) p LEFT JOIN credit_ledger l ON p.pi = l.pi
