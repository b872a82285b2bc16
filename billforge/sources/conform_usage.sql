-- The 2025-06 lines with the 13 usage columns typed.
SELECT source_file, line_no, feed_month, invoice_month, allocation, allocation_id, pi, cluster,
  invoice_email, invoice_address, institution, institution_code, CAST(su_hours AS BIGINT) AS su_hours,
  su_type, CAST(rate AS DECIMAL(21,13)) AS rate, CAST(cost AS DECIMAL(21,2)) AS cost
FROM usage_lines WHERE feed_month = '2025-06'
