-- Sponsor report of 2025-06.
-- after: closed_lines
SELECT arg_min(invoice_month, rid) AS invoice_month, arg_min(pi, rid) AS pi,
  arg_min(cluster, rid) AS cluster, project, arg_min(group_name, rid) AS group_name, arg_min(group_institution, rid) AS group_institution,
  arg_min(group_balance, rid) AS group_balance, CAST(sum(coalesce(cost, 0)) AS DECIMAL(21,2)) AS cost,
  arg_min(group_used, rid) AS group_used, CAST(sum(coalesce(credit, 0)) AS DECIMAL(21,2)) AS credit,
  CAST(sum(coalesce(subsidy, 0)) AS DECIMAL(21,2)) AS subsidy, CAST(sum(coalesce(pi_balance, 0)) AS DECIMAL(21,2)) AS balance
FROM closed WHERE is_billable AND NOT missing_pi AND institution = 'Bayview University' GROUP BY project
