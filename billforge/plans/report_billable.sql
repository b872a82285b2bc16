-- Billable report of 2025-06.
-- after: closed_lines
SELECT invoice_month, allocation, allocation_id, pi, cluster, invoice_email, invoice_address, institution, institution_code, su_hours, su_type, rate, group_name, group_institution, group_balance, cost, group_used, credit, credit_code, balance FROM closed WHERE is_billable AND NOT missing_pi
