-- In-scope prepay entries for 2025-12 whose group has no contact.
SELECT DISTINCT group_name, kind FROM (
  SELECT group_name, 'credit' AS kind FROM prepay_credits
  WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) <= DATE '2025-12-01'
  UNION ALL
  SELECT group_name, 'debit' FROM prepay_debits
  WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) < DATE '2025-12-01'
  UNION ALL
  SELECT group_name, 'membership' FROM prepay_projects
  WHERE CAST(try_strptime(start_date, '%Y-%m') AS DATE) <= DATE '2025-12-01'
    AND DATE '2025-12-01' <= CAST(try_strptime(end_date, '%Y-%m') AS DATE)
) s
WHERE group_name NOT IN (SELECT group_name FROM prepay_contacts)
