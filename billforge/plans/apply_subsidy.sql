-- Lines of 2025-06 after the sponsor subsidy.
-- after: discounted_lines
SELECT source_file, line_no, pi, project, subsidy, balance, pi_balance FROM s3
