-- Prepay memberships in force in 2025-06.
SELECT DISTINCT group_name, project FROM prepay_projects
WHERE CAST(try_strptime(start_date, '%Y-%m') AS DATE) <= DATE '2025-06-01'
  AND DATE '2025-06-01' <= CAST(try_strptime(end_date, '%Y-%m') AS DATE)
