-- Canonical PI of each 2025-06 line, alias chains followed forwards in file order.
-- after: discounted_lines
SELECT source_file, line_no, pi_in, pi FROM res
