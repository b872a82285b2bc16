-- The four prepay tables as one typed table of entries.
SELECT 'credit' AS kind, group_name, CAST(try_strptime(month, '%Y-%m') AS DATE) AS month, CAST(NULL AS DATE) AS end_month,
  CAST(credit AS DECIMAL(21,2)) AS amount, CAST(NULL AS VARCHAR) AS project, CAST(NULL AS VARCHAR) AS contact_email,
  CAST(NULL AS BOOLEAN) AS managed, CAST(NULL AS BIGINT) AS line_no FROM prepay_credits
UNION ALL
SELECT 'debit', group_name, CAST(try_strptime(month, '%Y-%m') AS DATE), NULL, debit, NULL, NULL, NULL, line_no FROM prepay_debits
UNION ALL
SELECT 'membership', group_name, CAST(try_strptime(start_date, '%Y-%m') AS DATE), CAST(try_strptime(end_date, '%Y-%m') AS DATE),
  NULL, project, NULL, NULL, NULL FROM prepay_projects
UNION ALL
SELECT 'contact', group_name, NULL, NULL, NULL, NULL, contact_email, coalesce(lower(managed) = 'yes', false), line_no FROM prepay_contacts
