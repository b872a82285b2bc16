-- Per institution, the payable lines of 2025-06: lines, PIs, and summed cost, credit, group draw, subsidy and PI balance.
-- after: closed_lines
SELECT institution, count(*) AS lines, count(DISTINCT pi) AS pis,
  CAST(sum(coalesce(cost, 0)) AS DECIMAL(21,2)) AS cost, CAST(sum(coalesce(credit, 0)) AS DECIMAL(21,2)) AS credit,
  CAST(sum(coalesce(group_used, 0)) AS DECIMAL(21,2)) AS group_used, CAST(sum(coalesce(subsidy, 0)) AS DECIMAL(21,2)) AS subsidy,
  CAST(sum(coalesce(pi_balance, 0)) AS DECIMAL(21,2)) AS amount_payable
FROM closed WHERE is_billable AND NOT missing_pi GROUP BY institution
