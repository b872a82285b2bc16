-- Nonbillable project rules in force in 2025-06, flattened to (name, cluster, timed, override).
WITH r AS (
  SELECT name, start_month, end_month, coalesce(is_billable, false) AS override, clusters,
    start_month IS NOT NULL AND start_month <> '' AS has_start,
    clusters IS NOT NULL AND len(clusters) > 0 AS has_clusters
  FROM project_rules
), m AS (SELECT DATE '2025-06-01' AS m),
timed AS (
  SELECT r.* FROM r, m WHERE has_start
    AND CAST(try_strptime(start_month, '%Y-%m') AS DATE) <= m.m
    AND (end_month IS NULL OR m.m <= CAST(try_strptime(end_month, '%Y-%m') AS DATE))
),
per_cluster AS (
  SELECT name, override, unnest(clusters) AS c FROM r WHERE NOT has_start AND has_clusters
)
SELECT DISTINCT * FROM (
  SELECT name, unnest(clusters).name AS cluster, true AS timed, override FROM timed WHERE has_clusters
  UNION ALL
  SELECT name, NULL, true, override FROM timed WHERE NOT has_clusters
  UNION ALL
  SELECT name, c.name, true, override FROM per_cluster, m
  WHERE c.start_month IS NOT NULL AND c.start_month <> ''
    AND CAST(try_strptime(c.start_month, '%Y-%m') AS DATE) <= m.m
    AND (c.end_month IS NULL OR m.m <= CAST(try_strptime(c.end_month, '%Y-%m') AS DATE))
  UNION ALL
  SELECT name, c.name, false, override FROM per_cluster WHERE c.start_month IS NULL OR c.start_month = ''
  UNION ALL
  SELECT name, NULL, false, override FROM r WHERE NOT has_start AND NOT has_clusters
)
