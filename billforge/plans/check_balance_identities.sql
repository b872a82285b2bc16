-- Closed 2025-06 lines breaking the balance identities.
-- after: closed_lines
SELECT source_file, line_no,
  CAST(coalesce(balance, 0) - (coalesce(cost, 0) - coalesce(credit, 0) - coalesce(group_used, 0)) AS DECIMAL(21,2)) AS balance_gap,
  CAST(coalesce(pi_balance, 0) - (coalesce(balance, 0) - coalesce(subsidy, 0)) AS DECIMAL(21,2)) AS pi_balance_gap
FROM closed WHERE coalesce(balance, 0) <> coalesce(cost, 0) - coalesce(credit, 0) - coalesce(group_used, 0)
  OR coalesce(pi_balance, 0) <> coalesce(balance, 0) - coalesce(subsidy, 0)
