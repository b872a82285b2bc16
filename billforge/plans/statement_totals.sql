-- Per payable PI of 2025-06: lines and summed cost, credit and balance.
-- after: closed_lines
SELECT pi, count(*) AS lines,
  CAST(sum(coalesce(cost, 0)) AS DECIMAL(21,2)) AS cost, CAST(sum(coalesce(credit, 0)) AS DECIMAL(21,2)) AS credit,
  CAST(sum(coalesce(balance, 0)) AS DECIMAL(21,2)) AS balance FROM closed WHERE is_billable AND NOT missing_pi GROUP BY pi
