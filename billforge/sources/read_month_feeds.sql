-- The 2025-06 feed files in rank order with their line counts.
WITH feeds(feed_rank, feed) AS (
  VALUES (0, 'ktest'), (1, 'kprod'), (2, 'kedu'), (3, 'kbcn'), (4, 'VM Compute'), (5, 'VM Storage')
)
SELECT CAST(f.feed_rank AS INTEGER) AS feed_rank, u.source_file, count(*) AS lines
FROM usage_lines u JOIN feeds f ON u.source_file = 'usage/2025-06/feeds/' || f.feed || ' 2025-06.csv'
WHERE u.feed_month = '2025-06'
GROUP BY f.feed_rank, u.source_file
