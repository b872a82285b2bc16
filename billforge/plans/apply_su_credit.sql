-- Lines of 2025-06 after the SU-type credit.
-- after: discounted_lines
SELECT source_file, line_no, pi, su_type, credit, credit_code, balance, pi_balance FROM s1
