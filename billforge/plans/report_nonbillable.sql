-- Nonbillable report of 2025-06.
-- after: closed_lines
SELECT invoice_month, allocation, allocation_id, pi, cluster, invoice_email, invoice_address, institution, institution_code, su_hours, su_type, rate, cost FROM closed WHERE NOT is_billable
