-- Display names or domains listed more than once.
SELECT kind, value, count(*) AS occurrences FROM (
  SELECT 'display_name' AS kind, display_name AS value FROM institutions
  UNION ALL
  SELECT 'domain', unnest(domains) FROM institutions
) s WHERE value IS NOT NULL GROUP BY kind, value HAVING count(*) > 1
