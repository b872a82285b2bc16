-- The closed 2025-06 billing lines after every enrichment, classification and discount step.
-- after: closed_lines
SELECT source_file, line_no, invoice_month, allocation, allocation_id, pi, cluster, invoice_email, invoice_address, institution, institution_code, su_hours, su_type, rate, cost, is_course, CAST(vendor_rate AS DECIMAL(21,2)) AS vendor_rate, CAST(vendor_charge AS DECIMAL(21,2)) AS vendor_charge, is_billable, missing_pi, credit, credit_code, balance, pi_balance, project, subsidy, group_name, group_institution, group_managed, group_used, group_balance FROM closed
