-- The sponsor's payable 2025-06 lines summed per project.
-- after: closed_lines
SELECT project, count(*) AS lines,
  CAST(sum(coalesce(cost, 0)) AS DECIMAL(21,2)) AS cost, CAST(sum(coalesce(credit, 0)) AS DECIMAL(21,2)) AS credit,
  CAST(sum(coalesce(subsidy, 0)) AS DECIMAL(21,2)) AS subsidy, CAST(sum(coalesce(pi_balance, 0)) AS DECIMAL(21,2)) AS pi_balance,
  arg_min(source_file, rid) AS first_file, arg_min(line_no, rid) AS first_line
FROM closed WHERE is_billable AND NOT missing_pi AND institution = 'Bayview University' GROUP BY project
