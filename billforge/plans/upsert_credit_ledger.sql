-- The new-PI credit ledger after 2025-06.
-- after: discounted_lines
,
spent AS (
  SELECT k AS pi, CAST(sum(applied) AS DECIMAL(21,2)) AS spent FROM np_a GROUP BY k
)
SELECT coalesce(l.pi, b.k) AS pi,
  CASE WHEN b.age = 0 THEN '2025-06' ELSE coalesce(strftime(try_strptime(l.first_invoice_month, '%Y-%m'), '%Y-%m'), l.first_invoice_month) END AS first_invoice_month,
  CAST(CASE WHEN b.age = 0 AND b.has_eligible THEN CAST((SELECT value FROM rates_now WHERE name = 'New PI Credit') AS DECIMAL(21,2))
    WHEN b.age = 0 THEN 0 ELSE l.initial_credits END AS DECIMAL(21,2)) AS initial_credits,
  CAST(CASE WHEN b.age = 0 AND b.has_eligible THEN coalesce(s.spent, 0) WHEN b.age = 0 THEN 0 ELSE l.used_1 END AS DECIMAL(21,2)) AS used_1,
  CAST(CASE WHEN b.age = 0 THEN 0 WHEN b.age = 1 THEN coalesce(s.spent, 0) ELSE l.used_2 END AS DECIMAL(21,2)) AS used_2
FROM credit_ledger l FULL OUTER JOIN bnew b ON l.pi = b.k LEFT JOIN spent s ON coalesce(l.pi, b.k) = s.pi
