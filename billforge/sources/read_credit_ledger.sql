-- The credit ledger with first-of-month dates.
SELECT pi, CAST(try_strptime(first_invoice_month, '%Y-%m') AS DATE) AS first_invoice_month,
  initial_credits, used_1, used_2
FROM credit_ledger
