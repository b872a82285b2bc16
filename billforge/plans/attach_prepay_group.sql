-- Prepaid group of each 2025-06 line by its project.
-- after: discounted_lines
SELECT source_file, line_no, project, group_name, group_institution, group_managed, invoice_email FROM s4
