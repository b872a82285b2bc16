-- The 2025-06 lines numbered 1..n by feed rank, then line number.
WITH feeds(feed_rank, feed) AS (
  VALUES (0, 'ktest'), (1, 'kprod'), (2, 'kedu'), (3, 'kbcn'), (4, 'VM Compute'), (5, 'VM Storage')
), ranked AS (
  SELECT u.*, coalesce(f.feed_rank, 6) AS r
  FROM usage_lines u LEFT JOIN feeds f ON regexp_extract(u.source_file, '([^/]*) [^ /]*\.csv$', 1) = f.feed
  WHERE u.feed_month = '2025-06'
)
SELECT row_number() OVER (ORDER BY r, source_file, line_no) AS row_seq, source_file, line_no,
  invoice_month, allocation, allocation_id, pi, cluster, invoice_email, invoice_address, institution,
  institution_code, su_hours, su_type, rate, cost
FROM ranked
