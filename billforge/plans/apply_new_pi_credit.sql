-- Lines of 2025-06 after the new-PI credit.
-- after: discounted_lines
SELECT source_file, line_no, pi, credit, credit_code, balance, pi_balance FROM s2
