-- Lines of 2025-06 after the prepaid group drawdown.
-- after: discounted_lines
SELECT source_file, line_no, group_name, group_used, group_balance, balance, pi_balance FROM facts
