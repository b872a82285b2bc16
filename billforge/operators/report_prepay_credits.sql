-- Payments dated 2025-06 for managed groups.
SELECT month, group_name, credit FROM prepay_credits
WHERE CAST(try_strptime(month, '%Y-%m') AS DATE) = DATE '2025-06-01'
  AND group_name IN (SELECT group_name FROM prepay_contacts WHERE lower(managed) = 'yes')
