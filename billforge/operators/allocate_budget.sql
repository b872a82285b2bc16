-- A 500.00 budget per allocation id spent over its 2025-06 lines in input order.
WITH feeds(feed_rank, feed) AS (
  VALUES (0, 'ktest'), (1, 'kprod'), (2, 'kedu'), (3, 'kbcn'), (4, 'VM Compute'), (5, 'VM Storage')
), l AS (
  SELECT u.source_file, u.line_no, u.allocation_id, u.cost AS b, coalesce(f.feed_rank, 6) AS r
  FROM usage_lines u LEFT JOIN feeds f ON regexp_extract(u.source_file, '([^/]*) [^ /]*\.csv$', 1) = f.feed
  WHERE u.feed_month = '2025-06'
), w AS (
  SELECT *, sum(b) OVER (PARTITION BY allocation_id ORDER BY r, source_file, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM l
), p AS (
  SELECT *, max(run) OVER (PARTITION BY allocation_id ORDER BY r, source_file, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
  FROM w
)
SELECT source_file, line_no, allocation_id,
  (peak IS NULL OR peak < 500.00) AS touched,
  CASE WHEN peak IS NULL OR peak < 500.00 THEN CAST(least(b, 500.00 - (run - b)) AS DECIMAL(21,2)) END AS applied
FROM p
